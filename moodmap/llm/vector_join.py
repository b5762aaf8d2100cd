"""Near-duplicate vectors by cosine, through learned binary codes.

Iterative quantisation learns a rotation that spreads the vectors' variance evenly over
the bits of a code.  Codes are cut into short keys, one for each table, and vectors that agree
in a key meet in that table.  The original vectors then decide in double precision.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm.batches import bound_batches, lists
from moodmap.llm.components import components
from moodmap.llm.shingles import mix
from moodmap.session import shared_dir

LEAST_COSINE = 0.95
#: Vectors that the rotations are fitted on, at most, chosen by a hash.
SAMPLE = 10_000
#: Least share of the links at the very threshold that the tables are to find.
RECALL = 0.97
#: Vectors that tasks compare together, about; groups with more are compared block by block.
GROUP = 2_000


def table_sizes(vectors: int, least: float) -> tuple[int, int]:
    """Tables and bits of their keys for so many vectors.

    Keys grow with the logarithm of the number of vectors, so that few unrelated ones meet,
    and tables are added until a pair at the threshold meets in one with probability RECALL.
    """
    bits = max(6, int(np.ceil(np.log2(max(vectors, 1) / 8))) if vectors > 8 else 6)
    agree = (1 - np.arccos(min(1.0, least)) / np.pi) ** bits
    return max(1, int(np.ceil(np.log(1 - RECALL) / np.log(1 - min(agree, 0.999))))), bits


def fit_rotations(sample: np.ndarray, bits: int) -> np.ndarray:
    """Rotations, one column for each bit of the code, fitted on a matrix of unit vectors.

    A code with more bits than dimensions takes further rotations from other starts.
    """
    size, random, found = sample.shape[1], np.random.RandomState(11), []
    while size * len(found) < bits:
        turn = np.linalg.qr(random.randn(size, size))[0]
        for _ in range(20 if len(sample) else 0):
            left, _, right = np.linalg.svd(np.where(sample @ turn >= 0, 1.0, -1.0).T @ sample)
            turn = (left @ right).T
        found.append(turn)
    return np.concatenate(found, 1)[:, :bits]


def _unit(values) -> np.ndarray | None:
    """A usable vector at length 1, or None."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    top = np.abs(vector).max()
    if not np.isfinite(top) or top == 0:
        return None
    vector = vector / top
    return vector / np.sqrt(vector @ vector)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [_unit(v) for v in batch.column("embedding").to_pylist()]
        nodes = [None if u is None else int(mix(mix((u + 0.0).view(np.uint64) + np.arange(len(u), dtype=np.uint64)).sum(keepdims=True)).view(np.int64)[0]) for u in units]
        yield pa.record_batch([batch.column("vec_id"), pa.array(nodes, pa.int64()), pa.array([None if u is None else u.tobytes() for u in units], pa.binary())],
                              ["vec_id", "node", "unit"])


def _compare(least: float):
    """Links between the vectors of one group that agree in its table's key."""

    def run(table: pa.Table) -> pa.Table:
        node, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        at, a, b = (table.column(c)[0].as_py() for c in ("at", "a", "b"))
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.int64).reshape(len(node), -1)
        units = table.column("unit").to_pylist()
        order = np.argsort(codes[:, at], kind="stable")
        cuts = np.flatnonzero(np.diff(codes[order, at])) + 1
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for run in np.split(order, cuts):
            if len(run) < 2:
                continue
            vectors = np.array([np.frombuffer(units[i]) for i in run])
            linked = vectors @ vectors.T >= least
            np.fill_diagonal(linked, False)
            if a != b:
                linked &= block[run][:, None] != block[run][None]
            if not linked.any():
                continue
            # a pair that agreed in an earlier table was counted there
            x, y = np.nonzero(linked)
            new = ~(codes[run[x], :at] == codes[run[y], :at]).any(1)
            links = np.bincount(x[new], copies[run[y[new]]], len(run)).astype(np.int64)
            label = np.arange(len(run))
            while True:
                lower = label.copy()
                np.minimum.at(lower, x, label[y])
                if (lower == label).all():
                    break
                label = lower
            some = np.flatnonzero(linked.any(1))
            out.append((node[run[some]], links[some], node[run[label[some]]]))
        parts = [np.concatenate(p) for p in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("node", "links", "root"), parts, strict=True)))

    return run


def vector_links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable by links, itself included, and ``kept`` tells whether that is the row's
    own.  Null, empty and zero vectors and those with null or non-finite entries link with
    nothing; neither do vectors of different lengths.  Rows that repeat a ``vec_id`` stay and
    count as rows.  Other columns are ignored.
    """
    bound_batches(vectors.sparkSession)
    spark = vectors.sparkSession
    shared_dir(spark)
    described = vectors.select("vec_id", "embedding").mapInArrow(_describe, "vec_id long, node long, unit binary").checkpoint()
    distinct = described.where("node IS NOT NULL").groupBy("node").agg(F.first("unit").alias("unit"), F.count("*").alias("copies")).checkpoint()
    count = distinct.count()
    tables, bits = table_sizes(count, least)
    groups = max(1, min(2**bits, count // GROUP))
    sample = [np.frombuffer(r.unit) for r in distinct.orderBy(F.xxhash64("node")).limit(SAMPLE).select("unit").collect()]
    turns = {size: fit_rotations(np.array([v for v in sample if len(v) == size]), tables * bits) for size in {len(v) for v in sample}}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [np.frombuffer(u) for u in batch.column("unit").to_pylist()]
            for size in {len(u) for u in units}:
                mine = [i for i, u in enumerate(units) if len(u) == size]
                if size not in turns:
                    turns[size] = fit_rotations(np.zeros((0, size)), tables * bits)
                signs = (np.array([units[i] for i in mine]) @ turns[size] >= 0).reshape(len(mine), tables, bits)
                codes = signs @ (1 << np.arange(bits)) + size * 2**bits
                group = mix(codes.astype(np.uint64)) % np.uint64(groups)
                part = batch.take(pa.array(mine))
                yield pa.record_batch([*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()),
                                       lists(group.astype(np.int32).ravel(), [tables] * len(mine))], ["node", "unit", "copies", "codes", "groups"])

    placed = (distinct.mapInArrow(keys, "node long, unit binary, copies long, codes binary, groups array<int>")
              .select("node", "unit", "copies", "codes", F.posexplode("groups").alias("at", "group")))
    large = (placed.groupBy("at", "group").count().where(F.col("count") > 4 * GROUP)
             .select("at", "group", F.ceil(F.col("count") / (2 * GROUP)).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    found = (placed.join(large, ["at", "group"], "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")})
             .select("at", "group", "a", "b", "block", "node", "copies", "codes", "unit")
             .groupBy("at", "group", "a", "b").applyInArrow(_compare(least), "node long, links long, root long").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (described.select("vec_id", "node").join(distinct.select("node", "copies"), "node", "left")
             .join(links, "node", "left").join(components(found.select("node", "root")), "node", "left")
             .withColumn("group", F.coalesce("component", "node")))
    first = named.where("node IS NOT NULL").groupBy("group").agg(F.min("vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return named.join(first, "group", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return vector_links(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
