"""Language of whole texts by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound into one
vector: the letters' vectors, rotated by their place, multiplied entry by entry.  A
language's prototype bundles (sums) the vectors of all runs in its texts, and so does a
document's.  The language whose prototype has the largest cosine with the document wins.

A document's vector is never written out.  Its product with a prototype is the sum of the
products of its runs, which one small table holds for every possible run; its length
follows from the run counts, as vectors of different runs are all but orthogonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm.batches import bound_batches, extended, slices

#: Letter codes: 0 for all that is no letter, a to z, and shared codes for other letters.
CODES = 64
DIMENSIONS = 2048
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """The code of every Unicode code point; upper and lower case share one."""
    codes = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low * 31 % (CODES - 27)
    return codes


def run_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, run of three codes and count, for every distinct run of every text."""
    found = [t or "" for t in texts.to_pylist()]
    codes = letter_codes()[np.frombuffer("".join(found).encode("utf-32-le", "surrogatepass"), np.uint32)]
    row = np.repeat(np.arange(len(found)), [len(t) for t in found])
    # runs of other characters count as one gap, and every text begins and ends with one
    keep = (codes > 0) | np.r_[True, codes[:-1] > 0][: len(codes)]
    codes, row = codes[keep], row[keep]
    first = np.searchsorted(row, np.arange(len(found)))
    gap = np.insert(np.arange(len(codes) + 0), first, -1)
    codes, row = np.where(gap < 0, 0, codes[gap]) if len(codes) else np.zeros(len(gap), int), np.insert(row, first, np.arange(len(found)))
    codes, row = np.r_[codes, 0, 0], np.r_[row, -1, -1]
    runs = (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:] * (row[2:] == row[:-2])
    good = (row[1:-1] == row[:-2]) & (codes[1:-1] > 0)
    keys, counts = np.unique(row[:-2][good] * CODES**3 + runs[good], return_counts=True)
    return keys // CODES**3, keys % CODES**3, counts


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    letters = np.random.RandomState(97).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))
    first, second, third = runs // CODES**2, runs // CODES % CODES, runs % CODES
    return np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]


def fit_profiles(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and for every run its product with each language's unit prototype.

    Counts the runs of all rows of ``texts`` (``text``, ``lang``); rows without a language
    or a letter add nothing.  The counts that reach the driver are at most 64**3 a language.
    """
    bound_batches(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), object)
            row, runs, counts = run_counts(batch.column("text"))
            for lang in set(langs):
                mine = langs[row] == lang
                if lang not in totals:
                    totals[lang] = np.zeros(CODES**3, np.int64)
                totals[lang] += np.bincount(runs[mine], counts[mine], CODES**3).astype(np.int64)
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(total[some])], ["lang", "run", "n"])

    rows = (texts.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(count, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    products = np.zeros((CODES**3, max(1, len(langs))), np.float32)
    prototypes = np.zeros((len(langs), DIMENSIONS), np.float32)
    for lang, prototype in zip(langs, prototypes, strict=True):
        mine = rows[rows["lang"] == lang]
        for start in range(0, len(mine), 8192):
            part = mine.iloc[start: start + 8192]
            prototype += part["n"].to_numpy(np.float32) @ _run_vectors(part["run"].to_numpy()).astype(np.float32)
        prototype /= np.linalg.norm(prototype) or 1
    if langs:
        for start in range(0, CODES**3, 8192):
            products[start: start + 8192] = _run_vectors(np.arange(start, start + 8192)).astype(np.float32) @ prototypes.T
    return langs, products


def identify(docs: DataFrame, profiles: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to ``docs`` by their ``text``.

    A null text, one without a letter, or one that meets no profile is ``und`` with score 0.
    Equal cosines go to the language first in order.  All rows stay.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    langs = profiles[0]
    table = docs.sparkSession.sparkContext.broadcast(profiles[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, runs, counts = run_counts(batch.column("text"))
            dot = np.stack([np.bincount(row, counts * column[runs], len(batch)) for column in table.value.T], 1)
            length = np.sqrt(DIMENSIONS * np.bincount(row, counts.astype(float) ** 2, len(batch)))
            best = dot.argmax(1)
            score = np.clip(dot[np.arange(len(batch)), best] / np.maximum(length, 1e-9), 0, 1)
            known = (length > 0) & bool(langs)
            names = [langs[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                                  [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, extended(docs.schema, "lang_pred string, score double"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them teaches nothing."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = fit_profiles(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")
