"""Gazetteer and place jobs over the raw dump with its given labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators import accounts, alias_suggestions, geo, regions
from moodmap.plans import inputs
from moodmap.sources import tables


def normalize_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup form of each register name."""
    return geo.normalize_place_names(tables.register(spark, folder))


def build_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered place-name table: register names, corrected numbers, then aliases."""
    return inputs.gazetteer(spark, folder).select("name", "commune_id", "canton", "priority")


def gazetteer_ambiguous_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names shared by different places, with the entry that wins the tie."""
    return geo.ambiguous_names(inputs.gazetteer(spark, folder))


def located_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its given label, month and place (null when unplaced)."""
    return geo.locate_by_tags(inputs.labelled_posts(spark, folder), inputs.gazetteer(spark, folder))


def locate_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality and region of each row's first tag naming a place."""
    return located_posts(spark, folder).select("post_id", "harvested_at", "commune_id", "canton")


def region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Placed rows per region."""
    return regions.region_counts(located_posts(spark, folder))


def region_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Happy, neutral and total per region, for regions with both happy and neutral rows."""
    return regions.region_sentiment_counts(located_posts(spark, folder), keep_empty=False)


def region_sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted happiness score of every region with a labelled placed row."""
    return regions.region_sentiment_score(located_posts(spark, folder), keep_empty=True)


def happiest_region_given_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which region is happiest, from given labels of declared-English rows."""
    english = located_posts(spark, folder).where(F.col("lang") == "en")
    return regions.region_sentiment_score(english, keep_empty=False)


def region_score_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Map colour bucket of each region's score."""
    return regions.region_score_buckets(region_sentiment_score(spark, folder))


def region_volume_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Regions by ascending placed post count, with its natural log."""
    return regions.region_volume_ranking(region_counts(spark, folder))


def attach_geo_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Region scores with display names and marker positions."""
    return regions.attach_geo_attributes(region_sentiment_score(spark, folder),
                                         tables.region_sites(spark, folder))


def place_density(spark: SparkSession, folder: str) -> DataFrame:
    """Placed rows per municipality with its map point."""
    return regions.place_density(located_posts(spark, folder), tables.commune_points(spark, folder))


def place_count_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Map bucket of each municipality's post count."""
    points = tables.commune_points(spark, folder)
    return regions.place_count_buckets(regions.place_density(located_posts(spark, folder), points),
                                       points)


def region_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Full grid of labelled placed rows by label, region and month."""
    return regions.region_by_month(located_posts(spark, folder), tables.region_sites(spark, folder))


def region_month_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's share of a region's month."""
    return regions.region_month_share(region_by_month(spark, folder))


def region_month_score(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted score per region and month."""
    return regions.region_month_score(region_by_month(spark, folder))


def region_month_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each region's weighted score since the month before."""
    return regions.region_month_score_trend(region_month_score(spark, folder))


def place_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Placed rows per region, and those that also name a place in another region."""
    return regions.place_conflicts(inputs.posts(spark, folder), geo.first_entries(inputs.gazetteer(spark, folder)))


def suggest_place_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Tags of unplaced rows that nearly equal a place name, with the rows each would place."""
    names = inputs.gazetteer(spark, folder)
    return alias_suggestions.suggest_place_aliases(geo.locate_by_tags(inputs.posts(spark, folder), names), names)


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, labelled rows and rows in region scores per account."""
    return accounts.author_activity(_authored(spark, folder))


def region_author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's score with and without its busiest account."""
    return accounts.region_author_influence(_authored(spark, folder))


def _authored(spark: SparkSession, folder: str) -> DataFrame:
    return geo.locate_by_tags(inputs.labelled_posts(spark, folder, "author"), inputs.gazetteer(spark, folder))
