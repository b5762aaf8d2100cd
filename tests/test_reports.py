import math

import pytest

from moodmap.operators import regions, reports

POSTS = "post_id long, harvested_at timestamp, label double, month string, tags array<string>, " \
        "commune_id string, canton string"


def test_tag_counts_and_summary(spark):
    df = spark.createDataFrame([(1, ["Lake", "lake", "sun"]), (2, None), (3, [])],
                               "post_id long, tags array<string>")
    assert {(r.tag, r.uses) for r in reports.tag_counts(df).collect()} == {("lake", 2), ("sun", 1)}
    counts = spark.createDataFrame([("a", 1), ("b", 3)], "tag string, uses long")
    s = reports.tag_count_summary(counts).first()
    assert (s.tags, s.mean_uses, s.min_uses, s.max_uses) == (2, 2.0, 1, 3)
    assert s.stddev_uses == pytest.approx(math.sqrt(2))


def test_top_tags_breaks_ties_by_tag(spark):
    df = spark.createDataFrame([(0.0, "sun", 5), (0.0, "lake", 5), (0.0, "art", 1), (2.0, "rain", 2)],
                               "label double, tag string, uses long")
    got = [(r.label, r.rank, r.tag) for r in reports.top_tags(df, 1).orderBy("label").collect()]
    assert got == [(0.0, 1, "lake"), (2.0, 1, "rain")]


def test_region_score_and_bucket(spark):
    rows = [(i, None, 0.0, "04", None, "1", "ZH") for i in range(6)] + \
           [(10 + i, None, 1.0, "04", None, "1", "ZH") for i in range(3)] + \
           [(20, None, 2.0, "04", None, "1", "ZH"), (30, None, 2.0, "04", None, "2", "JU")]
    located = spark.createDataFrame(rows, POSTS)
    scores = {r.canton: r for r in regions.region_sentiment_score(located).collect()}
    assert scores["ZH"].score == pytest.approx(0.51)
    assert scores["JU"].score == 0.0 and scores["JU"].total == 1
    kept = {r.canton for r in regions.region_sentiment_counts(located).collect()}
    assert kept == {"ZH"}
    buckets = {r.canton: r.bucket for r in regions.region_score_buckets(
        regions.region_sentiment_score(located)).collect()}
    assert buckets == {"ZH": 2, "JU": 0}


def test_region_month_grid_and_shares(spark):
    located = spark.createDataFrame([(1, None, 0.0, "04", None, "1", "ZH"),
                                     (2, None, 1.0, "04", None, "1", "ZH"),
                                     (3, None, 1.0, "13", None, "1", "ZH")], POSTS)
    sites = spark.createDataFrame([("ZH",), ("JU",)], "canton string")
    grid = regions.region_by_month(located, sites)
    assert grid.count() == 2 * 12 * 3 and sum(r.posts for r in grid.collect()) == 2
    shares = regions.region_month_share(grid).collect()
    by_cell = {}
    for r in shares:
        by_cell.setdefault((r.canton, r.month), 0.0)
        by_cell[(r.canton, r.month)] += r.share
    assert by_cell[("ZH", "04")] == pytest.approx(1.0)
    assert by_cell[("JU", "04")] == 0.0
    score = {(r.canton, r.month): r.score for r in regions.region_month_score(grid).collect()}
    assert score[("ZH", "04")] == pytest.approx(0.5) and score[("JU", "04")] is None


def test_monthly_share_sums(spark):
    df = spark.createDataFrame([(0.0, "01"), (1.0, "01"), (1.0, "01"), (2.0, "03"), (None, "02")],
                               "label double, month string")
    by_month = reports.sentiment_by_month(df)
    assert by_month.count() == 36
    shares = reports.monthly_sentiment_share(by_month).collect()
    jan = sorted(r.share for r in shares if r.month == "01")
    assert jan == pytest.approx([0.0, 1 / 3, 2 / 3])
    assert all(r.share == 0.0 for r in shares if r.month == "02")
