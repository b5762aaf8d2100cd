"""Region and municipality reports over placed posts.

Happy, neutral and total counts come from one aggregation with conditional
counts, not from three aggregates joined together.  Grids of regions, months
and labels are generated from the region table with literal arrays, then
left-joined to the counts.  Dimension tables (region sites, map points) are
small and fixed, and joined by broadcast when their size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmap.functions.labels import (NEUTRAL, POSITIVE, is_calendar_month, label_values,
                                      month_values)

HAPPY_WEIGHT = 0.7
NEUTRAL_WEIGHT = 0.3
SCORE_THRESHOLDS = (0.35, 0.5, 0.53, 0.54, 0.55, 0.56)
PLACE_COUNT_THRESHOLDS = (0, 30, 60, 90)

# Dimension tables up to this many rows are broadcast to the joins.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count shows it is small enough."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def weighted_score(happy: Column, neutral: Column, total: Column,
                   happy_weight: float = HAPPY_WEIGHT,
                   neutral_weight: float = NEUTRAL_WEIGHT) -> Column:
    return (F.try_divide(happy, total) * happy_weight
            + F.try_divide(neutral, total) * neutral_weight).cast("double")


def bucket(value: Column, thresholds) -> Column:
    """How many thresholds are at or below ``value``."""
    out = F.lit(0)
    for t in thresholds:
        out = out + F.when(value >= F.lit(t), 1).otherwise(0)
    return out.cast("int")


def region_counts(located: DataFrame) -> DataFrame:
    return (located.where(F.col("canton").isNotNull())
            .groupBy("canton").agg(F.count(F.lit(1)).alias("posts")))


def region_sentiment_counts(located: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Happy, neutral and total labelled posts per region.

    By default only regions with at least one happy and one neutral post are
    kept; ``keep_empty=True`` keeps every region with a labelled post.
    """
    counts = (located.where(F.col("canton").isNotNull() & F.col("label").isNotNull())
              .groupBy("canton")
              .agg(F.count_if(F.col("label") == POSITIVE).alias("happy"),
                   F.count_if(F.col("label") == NEUTRAL).alias("neutral"),
                   F.count(F.lit(1)).alias("total")))
    if not keep_empty:
        counts = counts.where((F.col("happy") > 0) & (F.col("neutral") > 0))
    return counts.select("canton", F.col("happy").cast("bigint"),
                         F.col("neutral").cast("bigint"), F.col("total").cast("bigint"))


def region_sentiment_score(located: DataFrame, keep_empty: bool = True,
                           happy_weight: float = HAPPY_WEIGHT,
                           neutral_weight: float = NEUTRAL_WEIGHT) -> DataFrame:
    """``score = happy/total * 0.7 + neutral/total * 0.3`` per region."""
    counts = region_sentiment_counts(located, keep_empty=keep_empty)
    return counts.withColumn("score", weighted_score(F.col("happy"), F.col("neutral"), F.col("total"),
                                                     happy_weight, neutral_weight))


def region_score_buckets(scores: DataFrame, thresholds=SCORE_THRESHOLDS) -> DataFrame:
    return scores.select("canton", "score", bucket(F.col("score"), thresholds).alias("bucket"))


def region_volume_ranking(counts: DataFrame) -> DataFrame:
    """Regions by ascending post count, with the natural log of the count.

    There is one row per region, a small fixed set, so one ordered window is fine.
    """
    rank = F.row_number().over(Window.orderBy("posts", "canton"))
    return counts.select(rank.cast("int").alias("rank"), "canton", "posts",
                         F.ln(F.col("posts").cast("double")).alias("log_posts"))


def attach_geo_attributes(scores: DataFrame, sites: DataFrame) -> DataFrame:
    """Region display names and marker positions, matched on the region code."""
    site_cols = sites.select("canton", "canton_name", "lat", "lon", F.col("list_pos").cast("int"))
    return (scores.join(small_side(site_cols), "canton", "left")
            .select("canton", "canton_name", "lat", "lon", "list_pos", "score", "total"))


def place_density(located: DataFrame, points: DataFrame) -> DataFrame:
    """Placed posts per municipality, with its map point where one exists."""
    counts = (located.where(F.col("commune_id").isNotNull())
              .groupBy("commune_id").agg(F.count(F.lit(1)).alias("posts")))
    return (counts.join(small_side(points.select("commune_id", "lat", "lon")), "commune_id", "left")
            .select("commune_id", "posts", "lat", "lon"))


def place_count_buckets(density: DataFrame, points: DataFrame,
                        thresholds=PLACE_COUNT_THRESHOLDS) -> DataFrame:
    """One row per map point: its post count (0 when none) and count bucket."""
    counts = density.select("commune_id", "posts")
    joined = points.select("commune_id").join(counts, "commune_id", "left")
    posts = F.coalesce("posts", F.lit(0)).cast("bigint")
    return joined.select("commune_id", posts.alias("posts"), bucket(posts, thresholds).alias("bucket"))


def region_by_month(located: DataFrame, sites: DataFrame) -> DataFrame:
    """Counts per label, region and calendar month over the full grid.

    The grid is every region of ``sites`` x months 01-12 x the three labels;
    placed regions missing from ``sites`` are left out.
    """
    counts = (located.where(F.col("canton").isNotNull() & F.col("label").isNotNull()
                            & is_calendar_month(F.col("month")))
              .groupBy("label", "canton", "month").agg(F.count(F.lit(1)).alias("posts")))
    grid = (sites.select("canton")
            .select("canton", F.explode(month_values()).alias("month"))
            .select(F.explode(label_values()).alias("label"), "canton", "month"))
    return (grid.join(counts, ["label", "canton", "month"], "left")
            .select("label", "canton", "month",
                    F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))


def region_month_share(grid: DataFrame) -> DataFrame:
    """Each label's share of its region and month; 0 for empty cells."""
    total = F.sum("posts").over(Window.partitionBy("canton", "month"))
    return grid.select("label", "canton", "month", "posts",
                       F.coalesce(F.try_divide(F.col("posts"), total), F.lit(0.0))
                       .cast("double").alias("share"))


def region_month_score(grid: DataFrame) -> DataFrame:
    """Weighted score per region and month; null when the cell has no posts."""
    per_cell = (grid.groupBy("canton", "month")
                .agg(F.sum(F.when(F.col("label") == POSITIVE, F.col("posts"))).alias("happy"),
                     F.sum(F.when(F.col("label") == NEUTRAL, F.col("posts"))).alias("neutral"),
                     F.sum("posts").alias("total")))
    return per_cell.select("canton", "month", F.col("total").cast("bigint"),
                           F.when(F.col("total") > 0,
                                  weighted_score(F.col("happy"), F.col("neutral"), F.col("total")))
                           .alias("score"))


def region_month_score_trend(monthly: DataFrame) -> DataFrame:
    """Change of each region's score since the month before, from a full grid of months.

    Null for January, as years are merged, and next to a month without a score.
    """
    before = F.lag("score").over(Window.partitionBy("canton").orderBy("month"))
    return monthly.select("canton", "month", "total", "score", (F.col("score") - before).alias("change"))


def place_conflicts(posts: DataFrame, entries: DataFrame, tags: str = "tags") -> DataFrame:
    """Placed posts per region and how many of them also name a place elsewhere.

    ``entries`` holds one row per place name.  Posts are counted per tag list before the
    list's places are looked up.  ``other_canton`` is the region named most often beside this one.
    """
    lists = (posts.select(F.transform(tags, F.lower).alias("tags")).where(F.size("tags") > 0)
             .groupBy("tags").agg(F.count(F.lit(1)).alias("posts")))
    placed = (lists.select("tags", "posts", F.posexplode("tags").alias("at", "name"))
              .join(small_side(entries.select("name", "canton")), "name")
              .groupBy("tags", "posts")
              .agg(F.min(F.struct("at", "canton")).getField("canton").alias("canton"),
                   F.collect_set("canton").alias("named")))
    # One row per other region, at least one per list; the first stands for the list's posts.
    others = placed.select("canton", "posts", F.posexplode_outer(F.array_remove("named", F.col("canton")))
                           .alias("nth", "other"))
    counts = (others.groupBy("canton", "other")
              .agg(F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, F.col("posts")).otherwise(0)).alias("posts"),
                   F.sum(F.when(F.col("nth") == 0, F.col("posts")).otherwise(0)).alias("conflicting"),
                   F.sum("posts").alias("named")))
    most = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("named")).alias("order"), "other")))
    return (counts.groupBy("canton")
            .agg(F.sum("posts").alias("posts"), F.sum("conflicting").alias("conflicting"),
                 most.getField("other").alias("other_canton"))
            .select("canton", "posts", "conflicting", (F.col("conflicting") / F.col("posts")).alias("share"),
                    "other_canton"))
