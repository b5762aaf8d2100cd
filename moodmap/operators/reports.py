"""Sentiment, month and tag reports.

Counts are grouped once (hash aggregation with a map-side partial step), and
full grids of labels and months are built from literal arrays with a generator
and left-joined to the counts, so empty cells read 0 instead of missing.
Window functions only run over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmap.functions.labels import (LABELS, is_calendar_month, label_name, label_values,
                                      month_name, month_values)


def _grid(df: DataFrame) -> DataFrame:
    """One row per label and calendar month (36 rows), from a one-row input."""
    return df.select(F.explode(label_values()).alias("label")) \
        .select("label", F.explode(month_values()).alias("month"))


def _one_row(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1)


def sentiment_counts(labelled: DataFrame) -> DataFrame:
    """Posts per label; labels without posts are absent."""
    return (labelled.where(F.col("label").isNotNull())
            .groupBy("label").agg(F.count(F.lit(1)).alias("posts")))


def sentiment_by_month(labelled: DataFrame) -> DataFrame:
    """Label-by-month counts with all 3 x 12 cells present; other months dropped."""
    counts = (labelled.where(F.col("label").isNotNull() & is_calendar_month(F.col("month")))
              .groupBy("label", "month").agg(F.count(F.lit(1)).alias("posts")))
    grid = _grid(_one_row(labelled))
    return (grid.join(F.broadcast(counts), ["label", "month"], "left")
            .select("label", "month", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))


def monthly_sentiment_share(by_month: DataFrame) -> DataFrame:
    """Each label's share of its month; 0 when the month has no labelled posts."""
    total = F.sum("posts").over(Window.partitionBy("month"))
    return by_month.select("label", "month", "posts",
                           F.coalesce(F.try_divide(F.col("posts"), total), F.lit(0.0))
                           .cast("double").alias("share"))


def name_labels_months(by_month: DataFrame) -> DataFrame:
    return by_month.select("label", label_name(F.col("label")).alias("label_name"),
                           "month", month_name(F.col("month")).alias("month_name"), "posts")


def monthly_volume(posts: DataFrame) -> DataFrame:
    """Posts per calendar month (12 rows), also in millions."""
    counts = (posts.where(is_calendar_month(F.col("month")))
              .groupBy("month").agg(F.count(F.lit(1)).alias("posts")))
    months = _one_row(posts).select(F.explode(month_values()).alias("month"))
    return (months.join(F.broadcast(counts), "month", "left")
            .select("month", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
            .withColumn("millions", F.col("posts") / F.lit(1_000_000.0)))


def tag_uses(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per tag element, lower-cased; null or empty lists give none."""
    return posts.select(*keep, F.explode("tags").alias("tag")) \
        .select(*keep, F.lower("tag").alias("tag"))


def tag_counts(posts: DataFrame) -> DataFrame:
    """Uses of each lower-case tag, repeats within a post counted."""
    return (tag_uses(posts).where(F.col("tag").isNotNull())
            .groupBy("tag").agg(F.count(F.lit(1)).alias("uses")))


def tag_count_summary(counts: DataFrame) -> DataFrame:
    """Number of tags and mean, sample standard deviation, min and max of uses."""
    return counts.agg(F.count("uses").alias("tags"),
                      F.avg("uses").cast("double").alias("mean_uses"),
                      F.stddev_samp("uses").cast("double").alias("stddev_uses"),
                      F.min("uses").cast("bigint").alias("min_uses"),
                      F.max("uses").cast("bigint").alias("max_uses"))


def tag_counts_by_sentiment(labelled: DataFrame) -> DataFrame:
    return (tag_uses(labelled.where(F.col("label").isNotNull()), "label")
            .where(F.col("tag").isNotNull())
            .groupBy("label", "tag").agg(F.count(F.lit(1)).alias("uses")))


def top_tags(by_sentiment: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` most used tags per label, ties broken by tag; ranked from 1.

    The rank filter is planned as a group limit, so each task keeps at most
    ``k`` rows per label before the window sees them.
    """
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("uses"), F.asc("tag")))
    return (by_sentiment.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "tag", "uses"))


def unmatched_place_tags(located: DataFrame, k: int = 100) -> DataFrame:
    """Most used tags among posts with tags that no gazetteer entry places.

    ``uses`` counts tag elements; ``posts`` counts rows holding the tag at
    least once, by the tag's first place in each row.
    """
    counts = (located.where(F.col("commune_id").isNull() & (F.size("tags") > 0))
              .select(F.transform("tags", F.lower).alias("tags"))
              .select("tags", F.posexplode("tags").alias("at", "tag"))
              .where(F.col("tag").isNotNull())
              .select("tag", (F.array_position("tags", F.col("tag")) == F.col("at") + 1).alias("first"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("uses"), F.count_if("first").alias("posts")))
    order = [F.desc("uses"), F.asc("tag")]
    return (counts.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select(F.col("rank").cast("int"), "tag", "uses", "posts"))


def sentiment_marker_tags(labelled: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` tags per label that lean towards it most strongly, by log-likelihood ratio.

    A tag marks a label if the label's share of the tag's posts exceeds its share of all
    posts, compared in whole numbers.  A tag counts once per post, whatever its case.
    """
    labelled = labelled.where(F.col("label").isNotNull())
    sizes = {r["label"]: r["posts"] for r in sentiment_counts(labelled).collect()}
    every = sum(sizes.values())
    counts = (labelled.select("label", F.explode(F.array_distinct(F.transform("tags", F.lower))).alias("tag"))
              .where(F.col("tag").isNotNull())
              .groupBy("tag").agg(F.count(F.lit(1)).alias("tag_posts"),
                                  *[F.count_if(F.col("label") == c).alias(f"posts_{int(c)}") for c in LABELS]))
    per_label = counts.select("tag", "tag_posts", F.explode(F.array(
        *[F.struct(F.lit(c).alias("label"), F.col(f"posts_{int(c)}").alias("posts"),
                   F.lit(sizes.get(c, 0)).cast("bigint").alias("size")) for c in LABELS])).alias("of")) \
        .select("of.*", "tag", "tag_posts")

    def whole(c):
        return c.cast("decimal(18,0)")

    n, rest, share = F.col("tag_posts"), F.col("tag_posts") - F.col("posts"), F.col("size") / F.lit(float(every))
    strength = 2 * (F.col("posts") * F.ln(F.col("posts") / (n * share))
                    + F.when(rest == 0, 0.0).otherwise(rest * F.ln(rest / (n * (1 - share)))))
    marking = (per_label.where(whole(F.col("posts")) * whole(F.lit(every)) > whole(n) * whole(F.col("size")))
               .withColumn("strength", strength))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("strength"), F.asc("tag")))
    return (marking.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("label", "rank", "tag", "posts", "tag_posts", "strength"))
