"""Snapshots of posts: newest per post, keyed merges, validation.

A post can be harvested several times; rows equal in ``post_id`` and
``harvested_at`` are copies.  The newest snapshot of a post is picked with an
aggregation (``max_by`` over ``harvested_at``), which combines map-side, so a
post harvested very many times never lands whole in one task the way a
window over ``post_id`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.functions.labels import SENTIMENT_LABELS, is_calendar_month

KEY = "post_id"
VERSION = "harvested_at"


def latest_snapshots(posts: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``."""
    others = [c for c in posts.columns if c != key]
    return (posts.groupBy(key)
            .agg(F.max_by(F.struct(*others), F.col(version)).alias("row"))
            .select(key, *[F.col("row").getField(c).alias(c) for c in others]))


# Reasons a row cannot be used, with the condition that flags it.
def problem_checks():
    month = F.get(F.split(F.col("date_found"), "-"), 1)
    return [
        ("no_text", F.col("text").isNull()),
        ("bad_sentiment", F.col("sentiment").isNotNull()
         & ~F.col("sentiment").isin(*SENTIMENT_LABELS)),
        ("no_month", F.col("date_found").isNull() | month.isNull()
         | ~is_calendar_month(month)),
    ]


def with_problems(posts: DataFrame) -> DataFrame:
    """Add ``problems``: the array of reasons that apply (empty when none)."""
    reasons = [F.when(cond, F.lit(name)) for name, cond in problem_checks()]
    return posts.withColumn("problems", F.filter(F.array(*reasons), lambda r: r.isNotNull()))


def quarantined(checked: DataFrame) -> DataFrame:
    """One row per failing row and reason."""
    return checked.select("post_id", "harvested_at", F.explode("problems").alias("reason"))


def passed(checked: DataFrame) -> DataFrame:
    """Rows with no problem, unchanged."""
    return checked.where(F.size("problems") == 0).drop("problems")
