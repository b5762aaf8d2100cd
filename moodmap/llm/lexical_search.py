"""Ranked search of all documents for a set of items, by dense matrix products.

The terms of the items make a compact vocabulary.  One pass over the documents counts these
terms; a second multiplies tiles of documents (a row each, with the impact of every term)
by tiles of the vocabulary (a column for each item, with its terms' weights).  Weights and
impacts are whole numbers, and a vocabulary tile is cut so that no sum can reach 2**53, so
products in double precision are exact and equal scores are really equal.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower
case.  Rare terms weigh more, repeats add less each time, and long documents count less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmap.llm.batches import bound_batches, lists, slices
from moodmap.session import shared_dir

#: Items that one pass over the documents serves; more take further passes.
ITEMS = 2000
#: Documents and vocabulary terms that are multiplied at once.
TILE_DOCS, TILE_TERMS = 256, 4096
#: No impact of a term exceeds this, whatever the document.
MOST_IMPACT = 1_000_000
#: Whole numbers below this are exact in double precision.
EXACT = 1 << 53

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """All terms of a text in UTF-8, repeats included."""
    return text.translate(_TABLE).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What terms add to a score for each unit of their weight; ``length`` is in percent of the mean."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * (10 + length))


def _term_counts(vocabulary):
    """For each document its length in terms, and how often it holds each vocabulary term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(vocabulary.value)}
        for batch in slices(batches, "text"):
            sizes, held, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms(text)
                sizes.append(len(words))
                own, times = np.unique(np.array([number[w] for w in words if w in number], np.int32), return_counts=True)
                held.append(own)
                counts.append(times)
            lengths = [len(own) for own in held]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                   lists(np.concatenate(held), lengths), lists(np.concatenate(counts), lengths)],
                                  ["doc_id", "size", "terms", "tf"])

    return run


class Best:
    """The ``k`` best documents of each item so far; equal scores go to the smaller ``doc_id``."""

    def __init__(self, items: int, k: int) -> None:
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take a tile of scores, a row for each document.  All that tie with an item's last place compete."""
        at, item = np.nonzero(scores >= self.least)
        if not len(at):
            return
        item, doc = np.r_[self.item, item], np.r_[self.doc, docs[at]]
        score = np.r_[self.score, scores[at, item[len(self.item):]]]
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.least[item[last]] = score[last]
        best = place < self.k
        self.item, self.doc, self.score = item[best], doc[best], score[best]


def _rank(query, k: int):
    """The best documents of each item within one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, columns, items, documents, total = query.value
        tiles, first = [], 0
        while first < len(weights):
            room = np.cumsum(weights[first: first + TILE_TERMS]) * MOST_IMPACT < EXACT
            last = first + max(1, int(room.sum()))
            tile = np.zeros((last - first, items))
            for term in range(first, last):
                tile[term - first, columns[term]] = weights[term]
            tiles.append((first, last, tile))
            first = last
        best = Best(items, k)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                held = part.column("terms")
                row = np.repeat(np.arange(len(part)), held.value_lengths().to_numpy(zero_copy_only=False))
                # lengths are multiplied in Python, whose whole numbers cannot overflow
                length = np.array([90 * n * documents // total for n in part.column("size").to_pylist()], np.int64)
                term, tf = held.flatten().to_numpy(), part.column("tf").flatten().to_numpy()
                impact = impacts(tf, length[row])
                scores = np.zeros((len(part), items), np.int64)
                for first, last, tile in tiles:
                    inside = (term >= first) & (term < last)
                    dense = np.zeros((len(part), last - first))
                    dense[row[inside], term[inside] - first] = impact[inside]
                    scores += (dense @ tile).astype(np.int64)
                best.add(part.column("doc_id").to_numpy(), scores)
        yield pa.record_batch([pa.array(best.item), pa.array(best.doc), pa.array(best.score)], ["item", "doc_id", "score"])

    return run


def _search(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """The best documents of some items, as ``item`` (position in the list), ``doc_id`` and ``score``."""
    context = docs.sparkSession.sparkContext
    vocabulary = sorted({term for _, own in items for term in own})
    counted = docs.mapInArrow(_term_counts(context.broadcast(vocabulary)),
                              "doc_id long, size long, terms array<int>, tf array<long>").checkpoint()
    documents, total = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the vocabulary
    number = {term: i for i, term in enumerate(vocabulary)}
    columns: list[list[int]] = [[] for _ in vocabulary]
    for item, (_, own) in enumerate(items):
        for term in own:
            columns[number[term]].append(item)
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    query = context.broadcast((weights, columns, len(items), documents, total))
    return (counted.where("doc_id IS NOT NULL AND size(terms) > 0")
            .mapInArrow(_rank(query, k), "item long, doc_id long, score long"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    Reads whole texts of ``docs`` (``doc_id``, ``text``) and all of ``items`` (``item_id``,
    ``text``).  ``rank`` counts from 1; equal scores are ordered by ``doc_id``.  Only scores above
    0 count, so an item may have fewer rows or none.  Null and wordless texts hold no terms.
    Texts that share an ``item_id`` are one item.  A repeated ``doc_id`` is ranked once for each
    row; rows without one count in the statistics but are not returned.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    bound_batches(spark)
    docs = docs.select("doc_id", "text")
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.encode("text", "utf-8").alias("text"))
    blocks = max(1, -(-items.count() // ITEMS))
    found = None
    for block in range(blocks):
        own: dict[int | None, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(item_id, set()).update(terms(text))
        listed = [(item_id, sorted(words)) for item_id, words in own.items() if words]
        if not listed:
            continue
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(listed)], "item long, item_id long")
        ranked = _search(docs, listed, k).join(F.broadcast(names), "item").drop("item")
        found = ranked if found is None else found.union(ranked)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
