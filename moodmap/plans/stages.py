"""The staged run: raw dump -> clean -> scored -> located -> reports.

Each stage is written as Parquet and read back by the next one, as a data
team would run them: a failed later stage restarts from the last written
stage, and re-reading cuts the lineage so no stage recomputes its inputs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.functions.labels import encode_sentiment, extract_month
from moodmap.operators import geo, regions, reports, selection
from moodmap.operators.cleaning import clean_posts
from moodmap.operators.sentiment import SentimentModel, fit_sentiment, predict, tokenize
from moodmap.sources.posts import POST_COLUMNS, flatten_posts, read_stage, write_stage

SCORED_COLUMNS = ["post_id", "text", "label", "month", "tags"]
LOCATED_COLUMNS = SCORED_COLUMNS + ["commune_id", "canton"]


@dataclass
class StagePaths:
    """Where a run writes its stages and reports."""

    root: str

    @property
    def flat(self) -> str:
        return os.path.join(self.root, "posts")

    @property
    def clean(self) -> str:
        return os.path.join(self.root, "clean_posts")

    @property
    def scored(self) -> str:
        return os.path.join(self.root, "scored_posts")

    @property
    def located(self) -> str:
        return os.path.join(self.root, "located_posts")

    def report(self, name: str) -> str:
        return os.path.join(self.root, "reports", name)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    write_stage(df, path, partition_by)
    return read_stage(df.sparkSession, path)


def ingest(raw: DataFrame, paths: StagePaths) -> DataFrame:
    """Flatten the raw dump and write the post stage."""
    return write_and_read(flatten_posts(raw), paths.flat).select(*POST_COLUMNS)


def clean_stage(posts: DataFrame, stops: list[str], paths: StagePaths) -> DataFrame:
    return write_and_read(clean_posts(posts, stops), paths.clean).select(*POST_COLUMNS)


def training_rows(clean: DataFrame) -> DataFrame:
    """Clean training rows with ``label`` and tokenised ``words``."""
    return (clean.where(selection.is_training())
            .withColumn("label", encode_sentiment(F.col("sentiment")))
            .withColumn("words", tokenize(F.col("text"))))


def fit_on_clean(clean: DataFrame) -> SentimentModel:
    return fit_sentiment(training_rows(clean))


def complete_labels(clean: DataFrame, model: SentimentModel,
                    to_score: DataFrame | None = None) -> DataFrame:
    """Training rows with their given label plus scoring rows with a predicted one."""
    given = training_rows(clean)
    if to_score is None:
        to_score = clean.where(selection.is_scoring())
    predicted = predict(model, to_score, output="label")
    month = extract_month(F.col("date_found")).alias("month")
    return (given.select("post_id", "text", "label", month, "tags")
            .unionByName(predicted.select("post_id", "text", "label", month, "tags")))


def score_stage(clean: DataFrame, paths: StagePaths, model: SentimentModel | None = None) -> DataFrame:
    model = model or fit_on_clean(clean)
    return write_and_read(complete_labels(clean, model), paths.scored).select(*SCORED_COLUMNS)


def locate_stage(scored: DataFrame, gazetteer: DataFrame, paths: StagePaths) -> DataFrame:
    located = geo.locate_by_tags(scored, gazetteer, how="inner").select(*LOCATED_COLUMNS)
    return write_and_read(located, paths.located).select(*LOCATED_COLUMNS)


def _written(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    """``report, path, rows`` for reports just written (row counts from Parquet footers)."""
    out = None
    for name, path in entries:
        row = read_stage(spark, path).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def sentiment_tag_reports(scored: DataFrame, paths: StagePaths, top_k: int = 1000) -> DataFrame:
    """Label counts, label-by-month table, tag count summary and top tags per label."""
    spark = scored.sparkSession
    by_sentiment = reports.tag_counts_by_sentiment(scored)
    items = {
        "sentiment_counts": reports.sentiment_counts(scored),
        "sentiment_by_month": reports.sentiment_by_month(scored),
        "tag_count_summary": reports.tag_count_summary(reports.tag_counts(scored)),
        "top_tags": reports.top_tags(by_sentiment, top_k),
    }
    entries = []
    for name, df in items.items():
        write_stage(df, paths.report(name))
        entries.append((name, paths.report(name)))
    return _written(spark, entries)


def region_reports(located: DataFrame, sites: DataFrame, paths: StagePaths) -> DataFrame:
    """Posts per region, region-by-month grids per label, happy/neutral/total, posts per place."""
    spark = located.sparkSession
    items = {
        "region_counts": regions.region_counts(located),
        "region_by_month": regions.region_by_month(located, sites),
        "region_sentiment_counts": regions.region_sentiment_counts(located),
        "place_counts": located.where(F.col("commune_id").isNotNull())
        .groupBy("commune_id").agg(F.count(F.lit(1)).alias("posts")),
    }
    entries = []
    for name, df in items.items():
        partition = ["label"] if name == "region_by_month" else None
        write_stage(df, paths.report(name), partition)
        entries.append((name, paths.report(name)))
    return _written(spark, entries)


def map_reports(scored: DataFrame, located: DataFrame, sites: DataFrame, points: DataFrame,
                paths: StagePaths) -> DataFrame:
    """Data behind the charts and maps: shares, grids, scores with positions, buckets."""
    spark = scored.sparkSession
    by_month = reports.sentiment_by_month(scored)
    grid = regions.region_by_month(located, sites)
    scores = regions.region_sentiment_score(located, keep_empty=False)
    density = regions.place_density(located, points)
    items = {
        "monthly_sentiment_share": reports.monthly_sentiment_share(by_month),
        "named_sentiment_by_month": reports.name_labels_months(by_month),
        "monthly_volume": reports.monthly_volume(scored),
        "region_month_share": regions.region_month_share(grid),
        "region_volume_ranking": regions.region_volume_ranking(regions.region_counts(located)),
        "region_scores_mapped": regions.attach_geo_attributes(scores, sites),
        "region_score_buckets": regions.region_score_buckets(scores),
        "place_count_buckets": regions.place_count_buckets(density, points),
    }
    entries = []
    for name, df in items.items():
        write_stage(df, paths.report(name))
        entries.append((name, paths.report(name)))
    return _written(spark, entries)
