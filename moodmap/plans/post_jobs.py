"""Jobs on the raw dump itself: labels, months, selections, checks, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.functions.labels import encode_sentiment as encode_expr
from moodmap.functions.labels import extract_month as month_expr
from moodmap.operators import harvests, selection, snapshots
from moodmap.plans import inputs
from moodmap.session import new_work_dir
from moodmap.sources.posts import POST_COLUMNS, read_stage, write_stage


def encode_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric label of every row: 0 positive, 1 neutral, 2 negative, else null."""
    return inputs.posts(spark, folder).select(
        "post_id", "harvested_at", encode_expr(F.col("sentiment")).alias("label"))


def extract_month(spark: SparkSession, folder: str) -> DataFrame:
    """Two-character month of every row's date text, years merged."""
    return inputs.posts(spark, folder).select(
        "post_id", "harvested_at", month_expr(F.col("date_found")).alias("month"))


def training_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a model may learn from: valid given sentiment, declared English."""
    return selection.training_posts(inputs.posts(spark, folder)) \
        .select("post_id", "harvested_at", "text", "label")


def unlabelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows needing a predicted label: no sentiment, English or unknown language."""
    return selection.unlabelled_posts(inputs.posts(spark, folder)) \
        .select("post_id", "harvested_at", "text", "lang")


def latest_post_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post: its newest harvested snapshot."""
    return snapshots.latest_snapshots(inputs.posts(spark, folder)).select(*POST_COLUMNS)


def quarantine_invalid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Write usable rows unchanged and, beside them, one row per reason for each of the others.

    Returns the latter.
    """
    out = new_work_dir(spark, "quarantine")
    checked = snapshots.with_problems(inputs.posts(spark, folder))
    write_stage(snapshots.passed(checked), f"{out}/passed")
    write_stage(snapshots.quarantined(checked), f"{out}/quarantined")
    return read_stage(spark, f"{out}/quarantined")


def write_posts_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Write labelled rows once, one Parquet folder per label, and read them back."""
    out = new_work_dir(spark, "posts-by-label")
    labelled = (inputs.posts(spark, folder)
                .select("post_id", encode_expr(F.col("sentiment")).alias("label"), "tags")
                .where(F.col("label").isNotNull()))
    write_stage(labelled, out, partition_by=["label"])
    return read_stage(spark, out).select("post_id", F.col("label").cast("double"), "tags")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """First harvests, re-harvests and exact repeats per harvest month."""
    return harvests.duplicate_report(inputs.posts(spark, folder))
