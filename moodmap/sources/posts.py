"""The raw post dump and the post stages.

The dump holds one harvested snapshot per row with the post document nested in
``_source``.  It is always read with a declared schema: inference would scan
the whole dump first, and a field missing from every sampled record would be
dropped from the schema instead of reading as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_SCHEMA = T.StructType([
    T.StructField("main", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("date_found", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("likes", T.LongType()),
])

RAW_POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("_index", T.StringType()),
    T.StructField("harvested_at", T.TimestampType()),
    T.StructField("_source", SOURCE_SCHEMA),
])

# Columns of the flattened post stage, in order.
POST_COLUMNS = ["post_id", "harvested_at", "text", "sentiment", "lang", "tags", "date_found"]

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("harvested_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("date_found", T.StringType()),
])


def read_raw_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw dump (Parquet or JSON Lines; ``path`` may be a glob)."""
    reader = spark.read.schema(RAW_POST_SCHEMA)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores.

    A dump stored as one large row group is read by a single task, which then
    runs all the per-row work (caption cleaning, n-grams) alone.  Such an input
    is redistributed round-robin; a dump with enough splits (any large one) is
    left as it is, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def source_field(name: str) -> Column:
    return F.col("_source").getField(name)


def flatten_posts(raw: DataFrame, *further: str) -> DataFrame:
    """Lift the five document fields used by the jobs to top-level columns.

    Values are copied as they are: no trimming, case change or null filling;
    tag order and repeated tags are kept.  ``further`` names more document fields to keep.
    """
    return raw.select(
        "post_id",
        "harvested_at",
        source_field("main").alias("text"),
        source_field("sentiment").alias("sentiment"),
        source_field("lang").alias("lang"),
        source_field("tags").alias("tags"),
        source_field("date_found").alias("date_found"),
        *[source_field(name).alias(name) for name in further],
    )


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage or report as Parquet, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stage written by :func:`write_stage`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
