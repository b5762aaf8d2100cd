"""Stage-writing jobs: each reads a data folder and writes its stages under
the session's shared folder, returning the stage it was asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators import geo, regions, selection
from moodmap.plans import inputs
from moodmap.plans.stages import (StagePaths, clean_stage, ingest, locate_stage, map_reports,
                                  region_reports, score_stage, sentiment_tag_reports)
from moodmap.session import new_work_dir
from moodmap.sources import tables


def _paths(spark: SparkSession, name: str) -> StagePaths:
    return StagePaths(new_work_dir(spark, name))


def ingest_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the raw dump (declared schema) and write the post stage."""
    return ingest(tables.raw_posts(spark, folder), _paths(spark, "ingest"))


def clean_caption_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every caption, drop the empty ones, write the clean stage."""
    return clean_stage(inputs.posts(spark, folder), inputs.stops(spark, folder),
                       _paths(spark, "clean"))


def _scored(spark: SparkSession, folder: str, paths: StagePaths) -> DataFrame:
    clean = clean_stage(inputs.posts(spark, folder), inputs.stops(spark, folder), paths)
    return score_stage(clean, paths)


def score_sentiment_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model on clean labelled English rows, label the eligible rest, write."""
    return _scored(spark, folder, _paths(spark, "score"))


def _located(spark: SparkSession, folder: str, paths: StagePaths) -> DataFrame:
    return locate_stage(_scored(spark, folder, paths), inputs.gazetteer(spark, folder), paths)


def locate_posts_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Place scored posts by their first place tag, drop the rest, write."""
    return _located(spark, folder, _paths(spark, "locate"))


def happiest_region_full(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: clean, complete labels, locate, then score each region."""
    paths = _paths(spark, "happiest")
    located = _located(spark, folder, paths)
    scores = regions.region_sentiment_score(located, keep_empty=False)
    scores.write.mode("overwrite").parquet(paths.report("region_scores"))
    return spark.read.parquet(paths.report("region_scores")) \
        .select("canton", "happy", "neutral", "total", "score")


def sentiment_tag_report_stage(spark: SparkSession, folder: str) -> DataFrame:
    """From the scored stage: label counts, label-by-month, tag summary, top tags."""
    paths = _paths(spark, "sentiment-reports")
    return sentiment_tag_reports(_scored(spark, folder, paths), paths)


def region_report_stage(spark: SparkSession, folder: str) -> DataFrame:
    """From the located stage: region counts, grids, happy/neutral/total, place counts."""
    paths = _paths(spark, "region-reports")
    return region_reports(_located(spark, folder, paths), tables.region_sites(spark, folder), paths)


def map_report_data(spark: SparkSession, folder: str) -> DataFrame:
    """Data behind the charts and maps, from the scored and located stages."""
    paths = _paths(spark, "map-data")
    scored = _scored(spark, folder, paths)
    located = locate_stage(scored, inputs.gazetteer(spark, folder), paths)
    return map_reports(scored, located, tables.region_sites(spark, folder),
                       tables.commune_points(spark, folder), paths)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage: input, clean eligible, and eligible placed."""
    posts = inputs.posts(spark, folder)
    eligible = selection.eligible_posts(inputs.clean(spark, folder))
    placed = geo.locate_by_tags(eligible.select("tags"), inputs.gazetteer(spark, folder))
    input_rows = posts.agg(F.lit("input").alias("stage"), F.count(F.lit(1)).alias("posts"))
    later = placed.agg(F.count(F.lit(1)).alias("eligible"), F.count("canton").alias("located"))
    later = later.select(F.explode(F.array(
        F.struct(F.lit("eligible").alias("stage"), F.col("eligible").alias("posts")),
        F.struct(F.lit("located").alias("stage"), F.col("located").alias("posts")))).alias("s")) \
        .select("s.stage", "s.posts")
    return input_rows.unionByName(later).select("stage", F.col("posts").cast("bigint"))
