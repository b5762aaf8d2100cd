"""Secrets in whole texts: fixed patterns, and a character network for what they miss.

Patterns find assigned passwords and tokens, access keys and long hexadecimal runs.  Every
other long token that holds a digit is a candidate.  A convolutional network reads its
characters and those around it.  It is trained on the candidates of all documents, labelled
by whether a pattern finds them: every task learns from its own share, and what they learnt
is averaged after each round.  The threshold is the highest one that keeps nearly all
labelled findings of a part set aside.
"""

from __future__ import annotations

import copy
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm.batches import bound_batches, extended, slices
from moodmap.session import shared_dir

KINDS = ("assign", "access", "hex", "other")
#: Times that the network goes through all candidates, and the fewest steps of a task in each.
ROUNDS, LEAST_STEPS = 4, 100
#: Documents whose candidates one task learns from, about.
SHARE = 50_000
#: Examples of each label in a step, and those that a task remembers for steps that would lack them.
EXAMPLES, REMEMBERED = 64, 2048
#: Share of labelled findings set aside that the threshold must keep, and the fineness it is counted with.
RECALL, FINENESS = 0.98, 100_000

_WORDS = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns by start, then kind."""
    found = []
    low = text.lower()
    if any(word in low for word in _WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def candidates(text: str) -> list[tuple[int, int]]:
    """Tokens of 16 or more characters, at least one of them a digit."""
    return [m.span() for m in _TOKEN.finditer(text) if _DIGIT.search(m[0])] if _DIGIT.search(text) else []


class Network:
    """Two regions, the candidate and its surroundings, each read by filters of five characters.

    The largest response of every filter in either region feeds a logistic output.
    """

    BEFORE, INSIDE, AFTER, WIDTH, FILTERS = 20, 48, 12, 5, 16

    def __init__(self) -> None:
        random = np.random.RandomState(5)
        self.filters = random.randn(self.WIDTH, 128, self.FILTERS) * 0.1
        self.output = random.randn(2 * self.FILTERS + 1) * 0.1
        self.threshold = 1.0

    def window(self, text: str, start: int, end: int) -> bytes:
        """Characters in fixed places, the middle of a very long candidate left out."""
        inside = text[start:end] if end - start <= self.INSIDE else text[start: start + self.INSIDE // 2] + text[end - self.INSIDE // 2: end]
        whole = text[max(0, start - self.BEFORE): start].rjust(self.BEFORE, "\0") + inside.ljust(self.INSIDE, "\0") + text[end: end + self.AFTER].ljust(self.AFTER, "\0")
        return whole.encode("latin-1", "replace").translate(bytes([*range(128), *[127] * 128]))

    def respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, pooled responses and where each filter responded most."""
        size = windows.shape[1] - self.WIDTH + 1
        response = sum(self.filters[k][windows[:, k: k + size]] for k in range(self.WIDTH))
        inner = slice(self.BEFORE, self.BEFORE + self.INSIDE - self.WIDTH + 1)
        outer = response.copy()
        outer[:, inner] = -1e9
        where = np.concatenate([response[:, inner].argmax(1) + self.BEFORE, outer.argmax(1)], 1)
        rows, filters = np.arange(len(windows))[:, None], np.tile(np.arange(self.FILTERS), 2)
        pooled = np.maximum(response[rows, where, filters], 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30))), pooled, where

    def score(self, windows: list[bytes]) -> np.ndarray:
        data = self.array(windows)
        return np.concatenate([self.respond(data[i: i + 1024])[0] for i in range(0, len(data), 1024)]) if len(data) else np.zeros(0)

    def array(self, windows: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), self.BEFORE + self.INSIDE + self.AFTER)

    def step(self, windows: np.ndarray, secret: np.ndarray, hidden: np.ndarray, pace: float = 1.0) -> None:
        """Learn from a few labelled windows; the surroundings of the ``hidden`` ones don't count."""
        windows = windows.copy()
        windows[hidden, : self.BEFORE] = 0
        windows[hidden, self.BEFORE + self.INSIDE:] = 0
        score, pooled, where = self.respond(windows)
        error = (secret - score) / len(windows)
        back = error[:, None] * self.output[:-1] * (pooled > 0)
        self.output += pace * np.r_[error @ pooled, error.sum()]
        filters = np.tile(np.arange(self.FILTERS), 2)
        for k in range(self.WIDTH):
            np.add.at(self.filters[k], (np.take_along_axis(windows, where + k, 1), filters), pace * back)

    def learn(self, groups: Iterator[list[np.ndarray]], known: list[np.ndarray]) -> None:
        """Go through groups of windows, each as those without and with a secret; the fewer ones are repeated.

        ``known`` has some of either label, for groups that hold one label only.
        """
        random = np.random.RandomState(6)
        secret = np.repeat([0.0, 1.0], EXAMPLES)
        steps, group = 0, None

        def study(group: list[np.ndarray]) -> int:
            count = -(-max(map(len, group)) // EXAMPLES)
            pools, rows = [np.concatenate(pair) for pair in zip(group, known, strict=True)], []
            for pool, new in zip(pools, group, strict=True):
                more = random.randint(0, len(pool), count * EXAMPLES - len(new))
                rows.append(random.permutation(np.r_[np.arange(len(new)), more]))
            for i in range(0, count * EXAMPLES, EXAMPLES):
                some = np.concatenate([pool[r[i: i + EXAMPLES]] for pool, r in zip(pools, rows, strict=True)])
                # half of the examples without surroundings, so that the token itself counts too
                self.step(some, secret, random.rand(len(secret)) < 0.5)
            known[:] = [pool[:REMEMBERED] for pool in pools]
            return count

        for group in groups:
            steps += study(group)
        while group is not None and steps < LEAST_STEPS:
            steps += study(group)


def _labelled(network: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            windows, secret = [], []
            for text in filter(None, batch.column("text").to_pylist()):
                if spans := candidates(text):
                    base = pattern_spans(text)
                    windows += [network.window(text, a, b) for a, b in spans]
                    secret += [any(s < b and a < e for _, s, e in base) for a, b in spans]
            yield pa.record_batch([pa.array(windows, pa.binary()), pa.array(secret, pa.bool_())], ["window", "secret"])

    return run


def fit_network(docs: DataFrame) -> Network:
    """Train on the candidates of all rows of ``docs`` (``text``); without both labels nothing passes the threshold."""
    bound_batches(docs.sparkSession)
    shared_dir(docs.sparkSession)
    network = Network()
    order = F.xxhash64("window")
    rows = (docs.select("text").mapInArrow(_labelled(network), "window binary, secret boolean")
            .repartition(docs.count() // SHARE + 1, "window").dropDuplicates(["window", "secret"])
            .withColumn("aside", F.pmod(order, F.lit(5)) == 0).sortWithinPartitions(order, "secret").checkpoint())
    counts = {(r.aside, r.secret): r["count"] for r in rows.groupBy("aside", "secret").count().collect()}
    if len({secret for _, secret in counts}) < 2:
        return network
    split = (False, False) in counts and (False, True) in counts
    taught = rows.where(~F.col("aside")) if split else rows
    known = [network.array([bytes(r.window) for r in taught.where(F.col("secret") == s).orderBy(order).limit(EXAMPLES).collect()])
             for s in (False, True)]
    unit = 2.0**32  # whole numbers add up to the same in any order

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(network)

        def groups() -> Iterator[list[np.ndarray]]:
            for batch in batches:
                if len(batch):
                    data, secret = own.array(batch.column(0).to_pylist()), batch.column(1).to_numpy(zero_copy_only=False)
                    yield [data[~secret], data[secret]]

        first = next(found := groups(), None)
        if first is not None:
            own.learn(itertools.chain([first], found), list(known))
            values = np.rint(np.r_[own.filters.ravel(), own.output] * unit).astype(np.int64)
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    for _ in range(ROUNDS):
        learnt = (taught.select("window", "secret").mapInArrow(learn, "place long, value long").groupBy("place")
                  .agg((F.sum(F.col("value").cast("decimal(38,0)")).cast("double") / F.count("*")).alias("value")).toArrow())
        values = np.zeros(learnt.num_rows)
        values[learnt.column("place").to_numpy()] = learnt.column("value").to_numpy() / unit
        network.filters, network.output = values[: network.filters.size].reshape(network.filters.shape), values[network.filters.size:]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(np.floor(network.score(batch.column(0).to_pylist()) * FINENESS).astype(np.int64))], ["score"])

    judged = rows.where("secret AND aside" if (True, True) in counts else "secret").select("window")
    found = sorted((r.score, r["count"]) for r in judged.mapInArrow(score, "score long").groupBy("score").count().collect())
    ends = np.cumsum([n for _, n in found])
    network.threshold = max(0.5, found[int(np.searchsorted(ends, int(ends[-1] * (1 - RECALL)), "right"))][0] / FINENESS)
    return network


def find_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of ``kind, start, end`` by start, then kind.

    Positions count code points of the whole ``text``, ends exclusive.  Findings of the
    network that touch no pattern's finding have the kind ``other``.  A null or empty text
    has none.  All rows and other columns stay.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, open_ = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found.append(pattern_spans(text) if text else [])
                if text:
                    open_ += [(i, a, b, network.window(text, a, b)) for a, b in candidates(text)
                              if not any(s < b and a < e for _, s, e in found[i])]
            for (i, a, b, _), score in zip(open_, network.score([w for *_, w in open_]), strict=True):
                if score > network.threshold:
                    found[i].append(("other", a, b))
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in in_order(spans)] for spans in found]
            yield pa.record_batch([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, extended(docs.schema, "secrets array<struct<kind: string, start: bigint, end: bigint>>"))


def span_text(spans: str, kinds: tuple[str, ...] | None = None):
    """The spans of an array column as ``kind:start:end``, comma-joined; of some kinds only, if given."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.concat_ws(",", F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def span_counts(spans: str, kinds: tuple[str, ...]) -> list:
    """A count column ``n_kind`` for each kind."""
    return [F.expr(f"cast(size(filter({spans}, s -> s.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in kinds]


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, counted by pattern and listed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_network(docs)).drop("text")
    return found.select("doc_id", *span_counts("secrets", KINDS[:3]),
                        F.sha2(span_text("secrets", KINDS[:3]), 256).alias("base_sha256"), span_text("secrets").alias("spans"))
