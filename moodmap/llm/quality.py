"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and its two neighbours: case,
symbols, digits, repeated words, word length and how it ends.  The chain also learns how
readily quality changes from line to line.  A document's score is the mean probability of
its lines being good, weighted by their lengths and calibrated on the training sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm.batches import bound_batches, extended, lists, slices
from moodmap.llm.shingles import word_hashes

#: Labelled documents of each label that a model is fitted on, at most; the choice is by hash.
SAMPLE = 1500
#: A document is good from this score on.
GOOD = 0.3

_KINDS = np.zeros(256, np.int64)
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58] = 1, 2, 3
_KINDS[[ord(c) for c in "!?"]] = 4
_KINDS[[ord(c) for c in "#$%&*+=<>[]{}\\^_`~@|"]] = 5
_KINDS[[32, *range(9, 14)]] = 6
_KINDS[[ord(c) for c in ".,;:"]] = 7
_KINDS[128:] = 8
FEATURES = 11


def line_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: lines per row, line lengths in bytes, and a row of features per line."""
    for run in word_hashes(texts):
        data, edges = run.data, run.edges
        breaks = np.flatnonzero(data == 10) + 1
        breaks = breaks[~np.isin(breaks, edges)]
        starts = np.sort(np.r_[edges[:-1], breaks])
        lines = 1 + np.diff(np.searchsorted(breaks, edges))
        length = np.diff(np.r_[starts, len(data)])
        line = np.repeat(np.arange(len(starts)), length)
        kinds = np.bincount(line * 9 + _KINDS[data], minlength=9 * len(starts)).reshape(-1, 9)
        owner = line[run.begins] if len(data) else line
        again = np.zeros(len(owner), bool)
        again[1:] = (run.hashes[1:] == run.hashes[:-1]) & (owner[1:] == owner[:-1])
        words = np.bincount(owner, minlength=len(starts))
        repeats = np.bincount(owner, again, len(starts))
        some = np.maximum(length, 1)
        letters = np.maximum(kinds[:, 1] + kinds[:, 2], 1)
        own = np.stack([np.log1p(length) / 5, kinds[:, 1] / letters, kinds[:, 3] / some * 5, kinds[:, 4] / some * 10,
                        kinds[:, 5] / some * 10, kinds[:, 7] / some * 10, repeats / np.maximum(words, 1),
                        np.log1p(length / np.maximum(words, 1)) / 2, kinds[:, 5] > 0, kinds[:, 1] > letters * 0.6,
                        repeats > words * 0.3], 1).astype(np.float32)
        yield lines, length, own


def with_neighbours(lines: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Features of each line, of the line before and after it in the document, and a constant."""
    first = np.cumsum(np.r_[0, lines])
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], 1)


class LineField:
    """Weights of the two-state chain and the calibration of its document scores."""

    def __init__(self) -> None:
        self.weights = np.zeros(3 * FEATURES + 1)
        self.stay = 0.0
        self.scale, self.shift = 1.0, 0.0

    def marginals(self, lines: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, float]:
        """Probability of each line being good, and the expected number of equal neighbours."""
        score = features @ self.weights
        first = np.cumsum(np.r_[0, lines[:-1]])
        order = np.argsort(-lines, kind="stable")
        depth = -lines[order]
        a, b = np.exp(self.stay), 1.0
        # odds of good over bad, from the lines before and from the lines after
        odds = np.exp(np.clip(score, -30, 30))
        ahead, behind = np.ones(len(score)), np.ones(len(score))
        for step in range(1, int(lines.max(initial=0))):
            now = order[: np.searchsorted(depth, -step, "left")]
            at = first[now] + step
            r = ahead[at - 1] * odds[at - 1]
            ahead[at] = (a * r + b) / (b * r + a)
            at = first[now] + lines[now] - 1 - step
            r = behind[at + 1] * odds[at + 1]
            behind[at] = (a * r + b) / (b * r + a)
        total = ahead * odds * behind
        inner = np.ones(len(score), bool)
        inner[first] = False
        at = np.flatnonzero(inner)
        left, right = ahead[at - 1] * odds[at - 1], behind[at] * odds[at]
        same = a * (left * right + 1)
        return total / (1 + total), float((same / (same + b * (left + right))).sum())

    def fit(self, lines: np.ndarray, features: np.ndarray, good: np.ndarray, weight: np.ndarray) -> LineField:
        """Climb the likelihood of line labels that repeat each document's label."""
        truth = np.repeat(good, lines)
        per_line = np.repeat(1 / lines, lines) * len(lines) / len(features)
        pairs = max(1, len(features) - len(lines))
        step = np.zeros((2, len(self.weights) + 1))
        for i in range(1, 251):
            found, same = self.marginals(lines, features)
            slope = np.r_[((truth - found) * per_line) @ features / len(lines) * (len(features) / len(lines)), (pairs - same) / pairs * 0.1]
            slope -= 1e-4 * np.r_[self.weights, 5 * self.stay]
            step = np.stack([0.9 * step[0] + 0.1 * slope, 0.99 * step[1] + 0.01 * slope**2])
            move = 0.15 * step[0] / (1 - 0.9**i) / (np.sqrt(step[1] / (1 - 0.99**i)) + 1e-8)
            self.weights += move[:-1]
            self.stay = min(max(self.stay + move[-1], 0.0), 3.0)
        raw = np.clip(self.raw(lines, features, weight), 1e-4, 1 - 1e-4)
        odds = np.log(raw / (1 - raw))
        for _ in range(500):
            p = 1 / (1 + np.exp(-(self.scale * odds + self.shift)))
            self.scale = max(0.05, self.scale + 0.2 * np.mean((good - p) * odds) / max(1.0, np.mean(odds**2) / 4))
            self.shift += 0.5 * np.mean(good - p)
        return self

    def raw(self, lines: np.ndarray, features: np.ndarray, length: np.ndarray) -> np.ndarray:
        found, _ = self.marginals(lines, features)
        weight, row = np.maximum(length, 1), np.repeat(np.arange(len(lines)), lines)
        return np.bincount(row, found * weight, len(lines)) / np.bincount(row, weight, len(lines))

    def score(self, lines: np.ndarray, features: np.ndarray, length: np.ndarray) -> np.ndarray:
        raw = np.clip(self.raw(lines, features, length), 1e-4, 1 - 1e-4)
        return 1 / (1 + np.exp(-(self.scale * np.log(raw / (1 - raw)) + self.shift)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        parts = list(line_features(batch.column("text")))
        lines, length, own = (np.concatenate([p[i] for p in parts]) for i in range(3))
        yield pa.record_batch([batch.column("quality"), lists(length.astype(np.int64), lines), lists(own.ravel(), lines * FEATURES)],
                              ["quality", "length", "own"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit on ``docs`` (``doc_id``, ``text``) whose ``labels`` (``doc_id``, ``quality`` 0 or 1) are known.

    At most ``sample`` documents of each label take part, those first by a hash of their
    id; only their line features reach the driver.  Without labels every line scores alike.
    """
    bound_batches(docs.sparkSession)
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    chosen = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("quality", "text")
            .mapInArrow(_features, "quality int, length array<long>, own array<float>").toArrow())
    field = LineField()
    if not len(rows):
        return field
    lines = np.array(pc.list_value_length(rows["length"]), np.int64)
    length = rows["length"].combine_chunks().flatten().to_numpy()
    own = rows["own"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return field.fit(lines, with_neighbours(lines, own), rows["quality"].to_numpy(), length)


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1) to ``docs``.

    Reads only ``text``, whole.  A null or empty text counts as one empty line.  All rows
    and other columns stay.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = np.concatenate([field.score(lines, with_neighbours(lines, own), length)
                                    for lines, length, own in line_features(batch.column("text"))])
            yield pa.record_batch([*batch.columns, pa.array(score), pa.array((score >= GOOD).astype(np.int32))],
                                  [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(run, extended(docs.schema, "score double, predicted int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of them teaches nothing."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), field).drop("text")
