"""Streaming jobs over a folder that harvest dumps arrive in as Parquet files.

Every job declares the dump's schema, records its progress in a checkpoint
folder, and writes exactly once:

* stateless jobs (ingest, cleaning) append to a Parquet sink, whose commit
  log makes a replayed micro-batch invisible until it commits;
* jobs that need a whole micro-batch at once (placing posts, scoring with a
  fitted model, keyed merges) use ``foreachBatch`` and write each batch to a
  location named by its batch id, or merge idempotently, so a replay after a
  failure rewrites the same result;
* running tag counts use Spark's state store and emit updated counts per
  micro-batch.

Jobs return the started :class:`StreamingQuery`; :func:`run_available` drives
one to the end of the data present, :func:`stop_after` stops one after some
micro-batches have committed.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmap.functions.labels import extract_month
from moodmap.operators import geo, selection
from moodmap.operators.cleaning import clean_posts
from moodmap.operators.reports import tag_uses
from moodmap.operators.sentiment import SentimentModel, predict
from moodmap.sources.keyed import KeyedPostTable
from moodmap.sources.posts import POST_COLUMNS, RAW_POST_SCHEMA, flatten_posts


def post_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The flattened posts of the Parquet dumps arriving in ``source_dir``."""
    raw = (spark.readStream.schema(RAW_POST_SCHEMA)
           .option("maxFilesPerTrigger", files_per_batch)
           .parquet(source_dir))
    return flatten_posts(raw)


def with_trigger(writer, continuous: bool):
    return writer.trigger(processingTime="0 seconds") if continuous else writer.trigger(availableNow=True)


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything present."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_after(query: StreamingQuery, batches: int, timeout: float = 600.0) -> None:
    """Stop a running query once ``batches`` micro-batches have committed."""
    deadline = time.time() + timeout
    while time.time() < deadline:
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) >= batches - 1:
            break
        if not query.isActive:
            break
        time.sleep(0.2)
    query.stop()


def ingest_posts_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1, continuous: bool = False) -> StreamingQuery:
    """Append the flattened posts to a Parquet stage, exactly once."""
    writer = (post_stream(spark, source_dir, files_per_batch).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return with_trigger(writer, continuous).start()


def clean_captions_stream(spark: SparkSession, source_dir: str, stops: list[str], sink_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1,
                          continuous: bool = False) -> StreamingQuery:
    """Append cleaned, non-empty captions to the clean stage, exactly once."""
    cleaned = clean_posts(post_stream(spark, source_dir, files_per_batch), stops)
    writer = (cleaned.select(*POST_COLUMNS).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return with_trigger(writer, continuous).start()


def latest_snapshots_stream(spark: SparkSession, source_dir: str, table: KeyedPostTable,
                            checkpoint_dir: str, files_per_batch: int = 1,
                            continuous: bool = False) -> StreamingQuery:
    """Merge every micro-batch into a keyed table; newest snapshot per post wins."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = (post_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, continuous).start()


def add_to_totals(table_dir: str, keys: list[str], counted: DataFrame, batch_id: int,
                      finish: Callable[[DataFrame], DataFrame] = lambda totals: totals) -> None:
    """Add a micro-batch's counts to the running totals, as version ``batch_id``.

    All columns of ``counted`` but its keys are counts; ``finish`` may drop rows or add columns.

    Version ``n`` is version ``n - 1`` plus the counts of batch ``n``, written to
    its own folder, so a replayed batch rewrites the same version.
    """
    spark = counted.sparkSession
    counts = [name for name in counted.columns if name not in keys]
    previous = None
    try:
        table = spark.read.parquet(table_dir)
        newest = table.where(F.col("version") < batch_id).agg(F.max("version")).first()[0]
        if newest is not None:
            previous = table.where(F.col("version") == newest).select(*keys, *counts)
    except AnalysisException as error:
        # no version has been written yet; any other failure must not restart the totals
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    totals = counted if previous is None else (
        previous.unionByName(counted).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts]))
    (finish(totals.select(*keys, *[F.col(name).cast("bigint") for name in counts]))
     .write.mode("overwrite").parquet(os.path.join(table_dir, f"version={batch_id}")))


def read_latest_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running totals of the newest committed version."""
    table = spark.read.parquet(table_dir)
    newest = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == newest).drop("version")


def region_month_counts_stream(spark: SparkSession, source_dir: str, gazetteer: DataFrame,
                               table_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                               continuous: bool = False) -> StreamingQuery:
    """Running counts of placed posts per region and month, late posts included."""
    gazetteer = gazetteer.cache()

    def update(batch: DataFrame, batch_id: int) -> None:
        placed = geo.locate_by_tags(batch, gazetteer, how="inner")
        counted = (placed.withColumn("month", extract_month(F.col("date_found")))
                   .where(F.col("month").isNotNull())
                   .groupBy("canton", "month").agg(F.count(F.lit(1)).alias("posts")))
        add_to_totals(table_dir, ["canton", "month"], counted, batch_id)

    writer = (post_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(update).option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, continuous).start()


def tag_counts_by_month_stream(spark: SparkSession, source_dir: str, changes_dir: str,
                               checkpoint_dir: str, files_per_batch: int = 1,
                               continuous: bool = False) -> StreamingQuery:
    """Running tag uses per month in Spark's state store; updated counts per batch.

    Each micro-batch's updated ``month, tag, uses`` rows are written to a
    folder named by the batch id; the current count of a key is the one from
    its latest batch (see :func:`read_latest_tag_counts`).
    """
    posts = post_stream(spark, source_dir, files_per_batch) \
        .withColumn("month", extract_month(F.col("date_found"))) \
        .where(F.col("month").isNotNull())
    counts = (tag_uses(posts, "month").where(F.col("tag").isNotNull())
              .groupBy("month", "tag").agg(F.count(F.lit(1)).alias("uses")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("uses", F.col("uses").cast("bigint")) \
            .write.mode("overwrite").parquet(os.path.join(changes_dir, f"batch={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, continuous).start()


def read_latest_tag_counts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Current ``month, tag, uses``: each key's count from its latest update."""
    changes = spark.read.parquet(changes_dir)
    return (changes.groupBy("month", "tag")
            .agg(F.max_by("uses", "batch").alias("uses"))
            .select("month", "tag", F.col("uses").cast("bigint")))


def score_posts_stream(spark: SparkSession, source_dir: str, model: SentimentModel, stops: list[str],
                       sink_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                       continuous: bool = False) -> StreamingQuery:
    """Clean arriving posts and label the eligible unlabelled ones with a fitted model."""
    cleaned = clean_posts(post_stream(spark, source_dir, files_per_batch), stops)
    to_score = cleaned.where(selection.is_scoring())

    def score(batch: DataFrame, batch_id: int) -> None:
        predict(model, batch, output="label").select("post_id", "harvested_at", "label") \
            .write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch={batch_id}"))

    writer = to_score.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, continuous).start()
