"""Harvest quality: what each harvest month brought for the first time, again, or twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def harvest_month(at: Column) -> Column:
    """Year and month of a timestamp in UTC (``2016-04``), whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86_400).cast("int"))
    return F.substring(day.cast("string"), 1, 7)


def duplicate_report(posts: DataFrame) -> DataFrame:
    """Rows per harvest month: first harvests, re-harvests of known posts and exact repeats.

    A post's first harvest is its smallest ``harvested_at``, so first harvests are counted by
    post and the rest by subtraction; no post's snapshots are gathered in one place.
    """
    snapshots = posts.groupBy("post_id", "harvested_at").agg(F.count(F.lit(1)).alias("rows"))
    months = (snapshots.groupBy(harvest_month(F.col("harvested_at")).alias("harvest_month"))
              .agg(F.sum("rows").alias("harvested"), F.count(F.lit(1)).alias("snapshots")))
    firsts = (posts.groupBy("post_id").agg(F.min("harvested_at").alias("first"))
              .groupBy(harvest_month(F.col("first")).alias("harvest_month"))
              .agg(F.count(F.lit(1)).alias("first_harvests")))
    first = F.coalesce("first_harvests", F.lit(0))
    return (months.join(firsts, "harvest_month", "left")
            .select("harvest_month", "harvested", first.alias("first_harvests"),
                    (F.col("snapshots") - first).alias("reharvests"),
                    (F.col("harvested") - F.col("snapshots")).alias("repeats")))
