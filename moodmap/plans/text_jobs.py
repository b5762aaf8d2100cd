"""Each caption-cleaning rule on its own, over every non-null caption.

These jobs expose one rule at a time so that a rule can be inspected or
reused; :func:`moodmap.plans.stage_jobs.clean_caption_stage` chains them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.functions import text as tx
from moodmap.functions.accents import accent_steps
from moodmap.plans import inputs


def _each_caption(spark: SparkSession, folder: str, rule: Column) -> DataFrame:
    return (inputs.posts(spark, folder).where(F.col("text").isNotNull())
            .select("post_id", "harvested_at", rule.alias("text")))


def strip_mentions_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case and drop words holding @ or # (mentions, hashtags, e-mails)."""
    return _each_caption(spark, folder, tx.strip_mentions_hashtags(F.col("text")))


def strip_accents(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical decomposition with nonspacing marks deleted."""
    captions = inputs.posts(spark, folder).where(F.col("text").isNotNull()) \
        .select("post_id", "harvested_at", "text")
    return tx.apply_steps(captions, "text", accent_steps())


def remove_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Link-like spans, bare host names included, become one space."""
    return _each_caption(spark, folder, tx.remove_urls(F.col("text")))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Whole tokens equal to a stop word are removed."""
    return _each_caption(spark, folder, tx.remove_stopwords(F.col("text"), inputs.stops(spark, folder)))


def keep_words_emoticons(spark: SparkSession, folder: str) -> DataFrame:
    """Only tokens starting like a word of 3+ letters or an emoticon stay."""
    return _each_caption(spark, folder, tx.keep_words_emoticons(F.col("text")))


def normalize_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuation runs inside tokens become spaces; one trailing colon goes."""
    return _each_caption(spark, folder, tx.normalize_punctuation(F.col("text")))


def min_length_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Captions of 7 characters or fewer become ''; double spaces collapse."""
    return _each_caption(spark, folder, tx.min_length_gate(F.col("text")))
