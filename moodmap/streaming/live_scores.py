"""Region mood scores that stay current as harvests stream in.

Each post counts once, by its newest snapshot.  Where every post counts is stored next to the
stream's progress; a newer snapshot withdraws that and counts anew.  An increment reads the stored
places of posts, but changes only the totals of regions that its own posts leave or enter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmap.functions.labels import NEUTRAL, POSITIVE, encode_sentiment, extract_month, is_calendar_month
from moodmap.operators import geo
from moodmap.operators.regions import weighted_score
from moodmap.operators.snapshots import latest_snapshots
from moodmap.streaming.jobs import add_to_totals, post_stream, read_latest_counts, with_trigger

PLACE = "at: bigint, canton: string, month: string, happy: int, neutral: int"
#: Where a post counts since an increment, and where it did before.
MOVES_SCHEMA = f"post_id long, now struct<{PLACE}>, before struct<{PLACE}>, version int"


def counted_places(posts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``post_id, now``: where the newest snapshot of each post counts; ``canton`` is null if nowhere."""
    label, month = encode_sentiment(F.col("sentiment")), extract_month(F.col("date_found"))
    newest = latest_snapshots(posts.select("post_id", "harvested_at", "tags", "sentiment", "date_found"))
    counts = label.isNotNull() & is_calendar_month(month)
    return geo.locate_by_tags(newest, gazetteer).select("post_id", F.struct(
        F.unix_micros("harvested_at").alias("at"), F.when(counts, F.col("canton")).alias("canton"), month.alias("month"),
        F.coalesce((label == POSITIVE).cast("int"), F.lit(0)).alias("happy"),
        F.coalesce((label == NEUTRAL).cast("int"), F.lit(0)).alias("neutral")).alias("now"))


def moves(places: DataFrame, stored: DataFrame) -> DataFrame:
    """``post_id, now, before`` of the posts whose snapshot is newer than all stored ones."""
    known = stored.select(F.col("post_id").alias("known"), F.col("now").alias("before"))
    return (places.join(known, F.col("post_id").eqNullSafe(F.col("known")), "left")
            .groupBy("post_id").agg(F.max("now").alias("now"), F.max_by("before", "before.at").alias("before"))
            .where("before IS NULL OR now.at > before.at"))


def region_scores_stream(spark: SparkSession, source_dir: str, gazetteer: DataFrame, table_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1, continuous: bool = False) -> StreamingQuery:
    """Write the current score table after each increment, as a version named by its batch id.

    The places of posts are stored under ``checkpoint_dir``.  Increment ``n`` rests on those before it, so
    a repeated one writes the same again.
    """
    stored = os.path.join(checkpoint_dir, "places")

    def scored(totals: DataFrame) -> DataFrame:
        score = weighted_score(F.col("happy"), F.col("neutral"), F.col("total"))
        # a region and month without posts stays in the table, so that a version always has rows
        return totals.withColumn("score", score)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = (session.read.schema(MOVES_SCHEMA).parquet(stored).where(F.col("version") < batch_id) if batch_id
                   else session.createDataFrame([], MOVES_SCHEMA))
        written = os.path.join(stored, f"version={batch_id}")
        moves(counted_places(batch, gazetteer), earlier).write.mode("overwrite").parquet(written)
        changes = session.read.parquet(written).select(F.inline(F.array(
            F.struct(F.lit(-1).alias("sign"), F.col("before").alias("place")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("place")))))
        summed = changes.where("place.canton IS NOT NULL").groupBy("place.canton", "place.month").agg(
            F.sum(F.col("sign") * F.col("place.happy")).alias("happy"), F.sum(F.col("sign") * F.col("place.neutral")).alias("neutral"),
            F.sum("sign").alias("total"))
        add_to_totals(table_dir, ["canton", "month"], summed, batch_id, scored)

    writer = (post_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(update)
              .option("checkpointLocation", checkpoint_dir))
    return with_trigger(writer, continuous).start()


def read_region_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current scores of regions and months that have posts."""
    return read_latest_counts(spark, table_dir).where("total > 0")
