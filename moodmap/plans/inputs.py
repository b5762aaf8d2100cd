"""Inputs shared by the jobs, built from a data folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.functions.labels import encode_sentiment, extract_month
from moodmap.operators.cleaning import clean_posts, stop_list
from moodmap.operators.geo import build_gazetteer
from moodmap.sources import tables
from moodmap.sources.posts import flatten_posts


def posts(spark: SparkSession, folder: str, *further: str) -> DataFrame:
    """The flattened dump: every row, repeats included, with ``further`` document fields."""
    return flatten_posts(tables.raw_posts(spark, folder), *further)


def labelled_posts(spark: SparkSession, folder: str, *further: str) -> DataFrame:
    """The dump with its given ``label`` (null when not a valid label) and ``month``."""
    return posts(spark, folder, *further).select(
        "*", encode_sentiment(F.col("sentiment")).alias("label"),
        extract_month(F.col("date_found")).alias("month"))


def gazetteer(spark: SparkSession, folder: str, register_file: str | None = None) -> DataFrame:
    """The place names of the register table, or of a tab-separated register file instead."""
    register = tables.read_register_tsv(spark, register_file) if register_file else tables.register(spark, folder)
    return build_gazetteer(register, tables.corrections(spark, folder), tables.aliases(spark, folder))


def stops(spark: SparkSession, folder: str) -> list[str]:
    return stop_list(tables.stop_words(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean post stage, computed (not read back)."""
    return clean_posts(posts(spark, folder), stops(spark, folder))
