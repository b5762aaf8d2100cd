"""The one-session variant of the run.

It differs from the staged run in two ways: the posts to score are the
unlabelled clean posts whose *cleaned* caption is detected as English (the
declared language is replaced by the detected one), and the model that scores
them is the one fitted on the 60% training part of the evaluation split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators import evaluation, regions
from moodmap.operators.language import fit_language_detector
from moodmap.operators.sentiment import fit_sentiment
from moodmap.plans import inputs
from moodmap.plans.stages import (StagePaths, clean_stage, complete_labels, locate_stage,
                                  training_rows)
from moodmap.session import new_work_dir, shared_dir
from moodmap.sources.posts import POST_COLUMNS


def english_by_detection(clean: DataFrame) -> DataFrame:
    """Unlabelled clean posts detected as English, with ``lang`` set to the detection.

    The detector learns from the clean captions of declared languages, since
    it is applied to clean captions.
    """
    detector = fit_language_detector(clean)
    unlabelled = clean.where(F.col("sentiment").isNull())
    detected = detector.detect(unlabelled, output="detected")
    return (detected.where(F.col("detected") == "en")
            .withColumn("lang", F.col("detected")).select(*POST_COLUMNS))


def detected_english_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled clean posts whose caption is detected as English; captions are cleaned once for all passes."""
    shared_dir(spark)
    return english_by_detection(inputs.clean(spark, folder).checkpoint())


def single_session_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, detect language, score detected-English posts with the 60% model,
    locate, and score regions; the stages and region scores are written."""
    paths = StagePaths(new_work_dir(spark, "one-session"))
    clean = clean_stage(inputs.posts(spark, folder), inputs.stops(spark, folder), paths)
    split = evaluation.train_test_split(training_rows(clean))
    model = fit_sentiment(split.where(F.col("part") == "train"))
    # scoring reads its posts twice
    scored = complete_labels(clean, model, to_score=english_by_detection(clean).checkpoint())
    scored.write.mode("overwrite").parquet(paths.scored)
    scored = spark.read.parquet(paths.scored)
    located = locate_stage(scored, inputs.gazetteer(spark, folder), paths)
    scores = regions.region_sentiment_score(located, keep_empty=False)
    scores.write.mode("overwrite").parquet(paths.report("region_scores"))
    return spark.read.parquet(paths.report("region_scores"))
