"""Approximate tag statistics in one distributed pass.

* ``approx_top_tags`` uses a frequent-items sketch (``approx_top_k``) of fixed
  size, merged across tasks.
* ``approx_distinct_tags_by_region`` uses HyperLogLog++
  (``approx_count_distinct``), whose per-region state is a fixed-size sketch
  merged across tasks, so a region holding a third of all posts costs no more
  memory than a small one.
* ``approx_tag_use_quantiles`` uses ``percentile_approx`` (Greenwald-Khanna
  summaries merged across tasks) with a rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.operators.reports import tag_uses

DISTINCT_RSD = 0.01
TRACKED_TAGS = 100_000
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_top_tags(posts: DataFrame, k: int = 100, tracked: int = TRACKED_TAGS) -> DataFrame:
    """The ``k`` most used tags and their estimated uses, from a sketch that tracks ``tracked`` tags."""
    top = tag_uses(posts).where(F.col("tag").isNotNull()).agg(F.expr(f"approx_top_k(tag, {k}, {tracked})").alias("top"))
    return (top.select(F.inline("top")).select(F.col("item").alias("tag"), F.col("count").cast("bigint").alias("est_uses"))
            .orderBy(F.desc("est_uses"), F.asc("tag")))


def approx_distinct_tags_by_region(located: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    placed = located.where(F.col("canton").isNotNull())
    return (tag_uses(placed, "canton")
            .groupBy("canton")
            .agg(F.approx_count_distinct("tag", rsd).cast("bigint").alias("est_tags")))


def approx_tag_use_quantiles(counts: DataFrame, quantiles=QUANTILES,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = F.percentile_approx("uses", qs, accuracy)
    return (counts.agg(values.alias("v"))
            .select(F.posexplode("v").alias("i", "value"))
            .select(F.get(qs, F.col("i")).alias("q"), F.col("value").cast("bigint")))
