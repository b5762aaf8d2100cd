"""Routes between municipalities that several accounts travel.

An account's posts are brought into order day by day, so an account that posts all the time is
spread over as many tasks as it has days.  Routes then grow by one stop at a time: a longer
route can only be common if its first and its last part are, so each pass joins neighbouring
parts that are and drops the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmap.session import shared_dir


def trip_stops(timeline: DataFrame, hours: int) -> DataFrame:
    """Every stop of every trip: ``author, trip, at, place``, where ``at`` counts up without gaps.

    A trip ends where an account is silent for more than ``hours`` (24 at least).  Posts from one
    place in a row are one stop.
    """
    posts = timeline.where("author IS NOT NULL AND posted_at IS NOT NULL AND commune_id IS NOT NULL").select(
        "author", "post_id", F.unix_micros("posted_at").alias("at"), F.col("commune_id").alias("place"))
    posts = posts.withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    within = Window.partitionBy("author", "day").orderBy("at", "post_id")
    stops = (posts.withColumn("before", F.lag("place").over(within))
             .where("before IS NULL OR before != place")
             .withColumn("nth", F.row_number().over(within)))
    # one row per account and active day; days without posts between two rows may end a trip
    ends = posts.groupBy("author", "day").agg(
        F.min("at").alias("from"), F.max("at").alias("to"),
        F.min_by("place", F.struct("at", "post_id")).alias("first"), F.max_by("place", F.struct("at", "post_id")).alias("last"))
    days = stops.groupBy("author", "day").agg(F.count(F.lit(1)).alias("stops")).join(ends, ["author", "day"])
    by_day = Window.partitionBy("author").orderBy("day")
    new_trip = F.coalesce(F.col("from") - F.lag("to").over(by_day) > hours * 3_600_000_000, F.lit(True))
    days = days.withColumn("new", new_trip).withColumn("goes_on", ~F.col("new") & (F.lag("last").over(by_day) == F.col("first")))
    days = days.withColumn("own", F.col("stops") - F.col("goes_on").cast("int"))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("author", "day", "goes_on", F.sum(F.col("new").cast("int")).over(so_far).alias("trip"),
                       (F.sum("own").over(so_far) - F.col("stops")).alias("offset"))
    return (stops.join(days, ["author", "day"]).where("NOT goes_on OR nth > 1")
            .select("author", "trip", (F.col("offset") + F.col("nth")).alias("at"), "place"))


def account_routes(timeline: DataFrame, accounts: int = 2, hours: int = 24) -> DataFrame:
    """Routes of two or more stops that at least ``accounts`` accounts took: ``route, accounts, times``."""
    shared_dir(timeline.sparkSession)
    stops = trip_stops(timeline, hours).checkpoint()
    key = ["author", "trip", "at"]
    # the route that starts at each stop, and the one that starts at the next
    parts = stops.select(*key, F.array("place").alias("route"))
    found = None
    while True:
        after = parts.select("author", "trip", (F.col("at") - 1).alias("at"), F.element_at("route", -1).alias("end"))
        longer = parts.join(after, key).select(*key, F.concat("route", F.array("end")).alias("route")).checkpoint()
        common = (longer.groupBy("route").agg(F.count_distinct("author").alias("accounts"), F.count(F.lit(1)).alias("times"))
                  .where(F.col("accounts") >= accounts).checkpoint())
        found = common if found is None else found.union(common)
        if common.isEmpty():
            return found
        parts = longer.join(common.select("route"), "route").select(*key, "route").checkpoint()
