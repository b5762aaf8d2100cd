"""Approximate tag statistics over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmap.operators import sketches
from moodmap.operators.reports import tag_counts
from moodmap.plans import inputs
from moodmap.plans.place_jobs import located_posts


def approx_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most used tags with their counts."""
    return sketches.approx_top_tags(inputs.posts(spark, folder), 100)


def approx_distinct_tags_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tags of each region's placed rows."""
    return sketches.approx_distinct_tags_by_region(located_posts(spark, folder))


def approx_tag_use_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of tag use counts."""
    return sketches.approx_tag_use_quantiles(tag_counts(inputs.posts(spark, folder)))
