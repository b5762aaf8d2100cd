"""Alerts for regions that fall silent, kept right as harvests stream in, in any order.

What has been seen is kept as the first and last time of a placed post by region and stretch of
time, no longer than the silence looked for.  That is enough to find every silence exactly, stays
small however many posts arrive, and does not change when rows come twice or late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmap.operators import geo
from moodmap.streaming.jobs import post_stream, with_trigger

HOURS = 72


def merge_seen(seen: DataFrame) -> DataFrame:
    return seen.groupBy("canton", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def seen_times(placed: DataFrame, hours: int = HOURS) -> DataFrame:
    """First and last harvest by region and stretch of ``hours``; unplaced posts have no region."""
    at = F.col("harvested_at")
    return merge_seen(placed.select("canton", F.floor(F.unix_micros(at) / (hours * 3_600_000_000)).alias("stretch"),
                                    at.alias("first"), at.alias("last")))


def silences(seen: DataFrame, hours: int = HOURS) -> DataFrame:
    """``canton, silent_since, silent_until`` of every silence of more than ``hours``.

    A silence that lasts has no end; it counts once the newest post of any kind is that much later.
    """
    newest = seen.agg(F.max("last")).first()[0]
    by_time = Window.partitionBy("canton").orderBy("stretch")
    gaps = seen.where("canton IS NOT NULL").select("canton", F.col("last").alias("silent_since"), F.lead("first").over(by_time).alias("silent_until"))
    until = F.coalesce("silent_until", F.lit(newest).cast("timestamp"))
    return gaps.where(F.unix_micros(until) - F.unix_micros("silent_since") > hours * 3_600_000_000)


def silence_alerts_stream(spark: SparkSession, source_dir: str, gazetteer: DataFrame, out_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1, continuous: bool = False, hours: int = HOURS) -> StreamingQuery:
    """Write all alerts anew after each increment, as a version named by its batch id.

    A late post shortens, splits or withdraws an alert in the next version.  Version ``n`` rests on
    what version ``n - 1`` had seen, so a repeated increment writes the same again.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        seen = seen_times(geo.locate_by_tags(batch, gazetteer), hours)
        if batch_id:
            seen = merge_seen(seen.unionByName(spark.read.parquet(os.path.join(out_dir, "seen", f"version={batch_id - 1}"))))
        stored = os.path.join(out_dir, "seen", f"version={batch_id}")
        seen.write.mode("overwrite").parquet(stored)
        silences(spark.read.parquet(stored), hours).write.mode("overwrite").parquet(os.path.join(out_dir, "alerts", f"version={batch_id}"))

    writer = post_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(update)
    return with_trigger(writer.option("checkpointLocation", checkpoint_dir), continuous).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts as they stand after the newest increment, which may have none."""
    newest = spark.read.parquet(os.path.join(out_dir, "seen")).agg(F.max("version")).first()[0]
    return spark.read.parquet(os.path.join(out_dir, "alerts", f"version={newest}"))
