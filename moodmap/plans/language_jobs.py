"""Caption language jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators.language import DETECTED_LANGS, UNDETECTED, fit_language_detector
from moodmap.plans import inputs


def _captions(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty captions."""
    return inputs.posts(spark, folder).where(F.col("text").isNotNull() & (F.length("text") > 0)) \
        .select("post_id", "harvested_at", "text", "lang")


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely language of every non-empty caption, or NA."""
    captions = _captions(spark, folder)
    detector = fit_language_detector(captions)
    return detector.detect(captions).select("post_id", "harvested_at", "detected")


def language_detector_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of detected and declared language, per declared language."""
    captions = _captions(spark, folder)
    detected = fit_language_detector(captions).detect(
        captions.where(F.col("lang").isin(*DETECTED_LANGS)))
    return (detected.groupBy("lang")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg((F.col("detected") == F.col("lang")).cast("double")).alias("agree"),
                 F.avg((F.col("detected") == F.lit(UNDETECTED)).cast("double")).alias("undetected"))
            .select("lang", F.col("posts").cast("bigint"), "agree", "undetected"))
