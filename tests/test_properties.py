"""Laws that hold whatever the data: partitioning independence and totals."""

from pyspark.sql import functions as F

from moodmap.operators import geo, regions, reports
from moodmap.plans import inputs
from moodmap.sources import tables
from tests.compare import spark_bag


def test_lookup_does_not_depend_on_partitioning(spark, odd):
    posts = inputs.labelled_posts(spark, odd)
    gazetteer = inputs.gazetteer(spark, odd)
    one = geo.locate_by_tags(posts.coalesce(1), gazetteer).select("post_id", "harvested_at", "canton")
    many = geo.locate_by_tags(posts.repartition(13), gazetteer).select("post_id", "harvested_at", "canton")
    assert spark_bag(one) == spark_bag(many)
    assert one.count() == posts.count()


def test_grids_sum_to_counted_rows(spark, sf001):
    located = geo.locate_by_tags(inputs.labelled_posts(spark, sf001), inputs.gazetteer(spark, sf001))
    sites = tables.region_sites(spark, sf001)
    grid = regions.region_by_month(located, sites)
    counted = located.where(F.col("canton").isNotNull() & F.col("label").isNotNull()
                            & F.col("month").isin(*[f"{m:02d}" for m in range(1, 13)])).count()
    assert grid.agg(F.sum("posts")).first()[0] == counted
    by_month = reports.sentiment_by_month(located)
    kept = located.where(F.col("label").isNotNull()
                         & F.col("month").isin(*[f"{m:02d}" for m in range(1, 13)])).count()
    assert by_month.agg(F.sum("posts")).first()[0] == kept
    shares = regions.region_month_share(grid).groupBy("canton", "month").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 or r.s == 0.0 for r in shares.collect())
    scores = regions.region_sentiment_score(located).collect()
    assert all(0.0 <= r.score <= 0.7 for r in scores)


def test_stage_counts_laws(spark, odd):
    from moodmap.operators import selection
    from moodmap.plans import stage_jobs

    counts = {r.stage: r.posts for r in stage_jobs.stage_counts(spark, odd).collect()}
    assert counts["input"] == inputs.posts(spark, odd).count()
    assert counts["eligible"] == selection.eligible_posts(inputs.clean(spark, odd)).count()
    assert 0 < counts["located"] <= counts["eligible"] <= counts["input"]
