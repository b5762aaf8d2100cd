"""Caption language detection with character n-grams and naive Bayes.

A caption's language is predicted from the character trigrams of its whole
lower-cased text (padded with a space at both ends), hashed into a fixed
number of buckets and classified by multinomial naive Bayes (after Lui and
Baldwin's n-gram identifiers).  The detector learns from captions whose
declared language is one of ``languages``; declared languages are noisy, but
the majority of each language's captions carry its n-grams.  A caption whose
best posterior probability is below ``threshold`` is marked ``NA``.

The model's size is fixed by the hash width, whatever the corpus size, and
scoring is a narrow map with the model shipped to each task: no shuffle.
N-grams are cut and hashed for many captions at once, as arrays of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETECTED_LANGS = ("de", "en", "es", "fr", "it")
THRESHOLD = 0.5
NGRAM = 3
NUM_FEATURES = 1 << 18
UNDETECTED = "NA"
#: Bytes of captions whose n-grams a task holds at once, but for single long captions.
CHUNK_BYTES = 1 << 20


def _padded(text: str) -> Column:
    return F.concat(F.lit(" "), F.lower(F.col(text)), F.lit(" "))


def with_char_ngrams(df: DataFrame, text: str, output: str, n: int = NGRAM) -> DataFrame:
    """Add ``output``: all character n-grams of the space-padded, lower-cased text.

    One pass of a pattern that looks ahead at every position, so the time grows
    with the caption's length.
    """
    grams = F.regexp_extract_all(_padded(text), F.lit("(?s)(?=(" + "." * n + "))."), F.lit(1))
    return df.withColumn(output, F.coalesce(grams, F.array().cast("array<string>")))


def _spread(block: np.ndarray) -> np.ndarray:
    block = block * np.uint32(0xCC9E2D51)
    return (block << np.uint32(15) | block >> np.uint32(17)) * np.uint32(0x1B873593)


def _murmur3(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The 32-bit hashes (seed 42) of runs of bytes, as Spark ML's ``HashingTF`` takes of strings."""
    wide = np.r_[data, np.zeros(4, np.uint8)].astype(np.uint32)
    blocks = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    whole = lengths // 4
    value = np.full(len(begins), 42, np.uint32)
    for i in range(int(whole.max(initial=0))):
        some = np.flatnonzero(whole > i)
        mixed = value[some] ^ _spread(blocks[begins[some] + 4 * i])
        value[some] = (mixed << np.uint32(13) | mixed >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
    rest = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)[lengths % 4]
    value ^= _spread(blocks[begins + 4 * whole] & rest) ^ lengths.astype(np.uint32)
    value = (value ^ value >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    value = (value ^ value >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return value ^ value >> np.uint32(16)


def gram_buckets(padded: pa.Array, size: int, n: int = NGRAM) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash buckets of all character n-grams, and how many each row has, for runs of rows."""
    padded = padded.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset: padded.offset + len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(padded):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        some, edges = data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        characters = np.r_[np.flatnonzero(some & 0xC0 != 0x80), len(some)]
        edges = np.searchsorted(characters, edges)
        at = np.arange(len(characters) - 1)
        at = at[at + n <= np.repeat(edges[1:], np.diff(edges))]
        begins = characters[at]
        yield (_murmur3(some, begins, characters[at + n] - begins).astype(np.int32) % size,
               np.maximum(np.diff(edges) - n + 1, 0))
        first = last


@dataclass
class LanguageDetector:
    priors: np.ndarray       # log share of each language
    weights: np.ndarray      # log likelihood of each bucket, by language
    languages: list          # language of each row of the weights
    threshold: float

    def best(self, padded: pa.Array) -> pa.Array:
        """The most likely language of each padded caption."""
        found = []
        for buckets, counts in gram_buckets(padded, self.weights.shape[1]):
            scores = np.repeat(self.priors[:, None], len(counts), 1)
            some = np.flatnonzero(counts)
            if len(some):
                starts = (np.cumsum(counts) - counts)[some]
                for score, weights in zip(scores, self.weights, strict=True):
                    score[some] += np.add.reduceat(weights[buckets], starts)
            likely = 1 / np.exp(scores - scores.max(0)).sum(0) >= self.threshold
            found.append(np.where(likely, scores.argmax(0), len(self.languages)))
        names = np.array([*self.languages, UNDETECTED], object)
        return pa.array(names[np.concatenate(found)] if found else [], pa.string())

    def detect(self, df: DataFrame, text: str = "text", output: str = "detected") -> DataFrame:
        """Add ``output``, the language of ``text``."""
        detector = df.sparkSession.sparkContext.broadcast(self)

        def best(padded: pa.Array) -> pa.Array:
            return detector.value.best(padded)

        # else a filter on the language would detect it once more
        return df.withColumn(output, F.arrow_udf(best, "string").asNondeterministic()(_padded(text)))


def fit_language_detector(df: DataFrame, text: str = "text", lang: str = "lang",
                          languages=DETECTED_LANGS, threshold: float = THRESHOLD,
                          num_features: int = NUM_FEATURES) -> LanguageDetector:
    """Fit on rows whose declared ``lang`` is one of ``languages``.

    Every task adds up its captions' n-grams by language and bucket, so what is
    shuffled and what reaches the driver is bounded by the hash width.
    """
    languages = sorted(set(languages))
    index = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col(lang)) - 1
    labelled = df.where(F.col(lang).isin(*languages) & F.col(text).isNotNull() & (F.length(text) > 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = num_features + 1  # the last place counts the captions themselves
        total = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            language, first = batch.column(0).to_numpy(), 0
            for buckets, counts in gram_buckets(batch.column(1), num_features):
                own = language[first: first + len(counts)] * width
                total += np.bincount(np.r_[np.repeat(own, counts) + buckets, own + num_features], minlength=len(total))
                first += len(counts)
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array(place), pa.array(total[place])], ["place", "n"])

    found = (labelled.select(index.cast("long"), _padded(text)).mapInArrow(count, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(len(languages) * (num_features + 1))
    total[found.column("place").to_numpy()] = found.column("n").to_numpy()
    total = total.reshape(len(languages), -1)
    present = np.flatnonzero(total[:, -1])
    if not len(present):
        raise ValueError("no captions with a declared language to learn from")
    captions, grams = total[present, -1], total[present, :-1]
    # multinomial naive Bayes; every count is one more than seen
    return LanguageDetector(priors=np.log(captions + 1) - np.log(captions.sum() + len(present)),
                            weights=np.log(grams + 1) - np.log(grams.sum(1, keepdims=True) + num_features),
                            languages=[languages[i] for i in present], threshold=threshold)
