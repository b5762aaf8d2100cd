"""Sentiment, month and tag reports over the raw dump with its given labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmap.operators import geo, reports
from moodmap.plans import inputs


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per given label."""
    return reports.sentiment_counts(inputs.labelled_posts(spark, folder))


def sentiment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Label-by-month counts, all 36 cells present."""
    return reports.sentiment_by_month(inputs.labelled_posts(spark, folder))


def monthly_sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's share of a month's labelled rows."""
    return reports.monthly_sentiment_share(sentiment_by_month(spark, folder))


def name_labels_months(spark: SparkSession, folder: str) -> DataFrame:
    """The label-by-month table with display names."""
    return reports.name_labels_months(sentiment_by_month(spark, folder))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per calendar month, also in millions."""
    return reports.monthly_volume(inputs.labelled_posts(spark, folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of each lower-case tag."""
    return reports.tag_counts(inputs.posts(spark, folder))


def tag_count_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of tag uses."""
    return reports.tag_count_summary(tag_counts(spark, folder))


def tag_counts_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Tag uses per given label."""
    return reports.tag_counts_by_sentiment(inputs.labelled_posts(spark, folder))


def top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,000 most used tags per label, ranked."""
    return reports.top_tags(tag_counts_by_sentiment(spark, folder), 1000)


def unmatched_place_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Most used tags of unplaced rows: candidates for missing names and aliases."""
    located = geo.locate_by_tags(inputs.posts(spark, folder), inputs.gazetteer(spark, folder))
    return reports.unmatched_place_tags(located, 100)


def sentiment_marker_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,000 tags per label that lean towards it most strongly."""
    return reports.sentiment_marker_tags(inputs.labelled_posts(spark, folder), 1000)
