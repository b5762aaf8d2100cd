"""Reports on accounts, harvests, aliases, conflicts and model age, against values worked out apart from the jobs."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from moodmap.operators import accounts, backtest, harvests, regions, reports
from moodmap.operators.alias_suggestions import suggest_place_aliases
from moodmap.operators.sentiment import fit_sentiment, predict

LOCATED = "author string, canton string, label double"


def rounded(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()}


def test_author_activity_shares(spark):
    # Made-up accounts: one differs from another in case only.
    rows = [("ann", "ZH", 0.0), ("ann", None, 1.0), ("ann", "ZH", None), ("Ann", "VD", 2.0), (None, "VD", None)]
    got = rounded(accounts.author_activity(spark.createDataFrame(rows, LOCATED)))
    assert got == {("ann", 3, 2, round(2 / 3, 9), 1, 0.5), ("Ann", 1, 1, 1.0, 1, 0.5), (None, 1, 0, 0.0, 0, 0.0)}
    none = accounts.author_activity(spark.createDataFrame([("ann", None, 0.0)], LOCATED))
    assert rounded(none) == {("ann", 1, 1, 1.0, 0, 0.0)}


def test_region_score_without_its_busiest_account(spark):
    rows = [("b", "ZH", 0.0), ("a", "ZH", 1.0), (None, "ZH", 2.0), (None, "ZH", 2.0),  # tie of a and b: a
            ("c", "VD", 0.0), ("c", "VD", 0.0),  # nobody else
            (None, "GE", 1.0)]
    got = rounded(accounts.region_author_influence(spark.createDataFrame(rows, LOCATED)))
    assert got == {("ZH", 4, 0.25, "a", 1, 0.25, round(0.7 / 3, 9)), ("VD", 2, 0.7, "c", 2, 1.0, None),
                   ("GE", 1, 0.3, None, 0, 0.0, 0.3)}


def test_duplicate_report_in_any_time_zone(spark):
    posts = spark.createDataFrame(
        [(1, "2016-04-30 23:30:00"), (1, "2016-04-30 23:30:00"), (1, "2016-05-01 00:30:00"),
         (2, "2016-05-02 00:00:00"), (2, "2016-05-03 00:00:00")], "post_id long, at string")
    posts = posts.select("post_id", F.to_timestamp(F.concat("at", F.lit("+00:00"))).alias("harvested_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert rounded(harvests.duplicate_report(posts)) == {("2016-04", 2, 1, 0, 1), ("2016-05", 3, 1, 2, 0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_alias_suggestions_allow_one_edit_of_long_names(spark):
    names = spark.createDataFrame(
        [("zürich", "261", "ZH", 0), ("zürick", "1", "AA", 1), ("chur", "2", "GR", 2), ("genève", "3", "GE", 3), ("", "4", "XX", 4)],
        "name string, commune_id string, canton string, priority long")
    rows = [(None, ["Zurich", "zurich"]), (None, ["zurih", "geneva", None]), (None, ["churr", "", "genevre"]),
            (None, ["zzurich", "xgeneve", "izurich", "zruich"]), ("261", ["zurich"]), (None, None)]
    got = rounded(suggest_place_aliases(spark.createDataFrame(rows, "commune_id string, tags array<string>"), names))
    assert got == {("zurich", "zürich", "261", "ZH", 0, 1), ("zurih", "zürich", "261", "ZH", 1, 1),
                   ("geneva", "genève", "3", "GE", 1, 1), ("genevre", "genève", "3", "GE", 1, 1),
                   ("zzurich", "zürich", "261", "ZH", 1, 1), ("izurich", "zürich", "261", "ZH", 1, 1),
                   ("xgeneve", "genève", "3", "GE", 1, 1)}


def test_place_conflicts_count_a_post_once(spark):
    entries = spark.createDataFrame([("a", "1", "ZH"), ("b", "2", "VD"), ("c", "3", "GE"), ("d", "4", "ZH")],
                                    "name string, commune_id string, canton string")
    posts = spark.createDataFrame([(["A", "b", "c", "B"],), (["a", "B"],), (["a", "d"],), (["x", "c"],), (["x"],), (None,)],
                                  "tags array<string>")
    assert rounded(regions.place_conflicts(posts, entries)) == {("ZH", 3, 2, round(2 / 3, 9), "VD"), ("GE", 1, 0, 0.0, None)}


def test_score_trend_never_bridges_an_empty_month(spark):
    monthly = spark.createDataFrame([("ZH", "01", 2, 0.5), ("ZH", "02", 3, 0.7), ("ZH", "03", 0, None), ("ZH", "04", 1, 0.3)],
                                    "canton string, month string, total long, score double")
    got = {r.month: r.change for r in regions.region_month_score_trend(monthly).collect()}
    assert math.isclose(got.pop("02"), 0.2) and got == {"01": None, "03": None, "04": None}


def test_marker_tags_against_plain_counting(spark):
    draw = random.Random(3)
    rows = [(float(draw.choice([0, 0, 1, 2])), [draw.choice("aAbBcdefg") for _ in range(draw.randrange(4))])
            for _ in range(400)] + [(None, ["a"]), (1.0, None), (1.0, [None])]
    got = rounded(reports.sentiment_marker_tags(spark.createDataFrame(rows, "label double, tags array<string>"), 3))
    posts = [(label, {t.lower() for t in tags or [] if t}) for label, tags in rows if label is not None]
    sizes, holding = Counter(label for label, _ in posts), Counter(t for _, tags in posts for t in tags)
    want = set()
    for label in sizes:
        found, p = [], sizes[label] / len(posts)
        for tag, n in holding.items():
            k = sum(tag in tags for other, tags in posts if other == label)
            if k * len(posts) > n * sizes[label]:
                rest = 0 if k == n else (n - k) * math.log((n - k) / (n * (1 - p)))
                found.append((-2 * (k * math.log(k / (n * p)) + rest), tag, k, n))
        want |= {(label, rank, tag, k, n, round(-s, 9)) for rank, (s, tag, k, n) in enumerate(sorted(found)[:3], 1)}
    assert got == want and got


def test_backtest_equals_one_model_per_month(spark):
    draw = random.Random(5)
    rows = []
    for i in range(300):
        month = draw.randrange(5)
        label = float(draw.choice([0, 1] if month < 2 else [0, 1, 2]))  # one label appears late
        words = [draw.choice(["sun", "rain", "sea", f"w{draw.randrange(40)}", f"l{int(label)}"]) for _ in range(draw.randrange(6))]
        rows.append((i, f"2016-0{month + 1}", label, " ".join(words), words))
    posts = spark.createDataFrame(rows, "post_id long, harvest_month string, label double, text string, words array<string>")
    got = {r.harvest_month: r for r in backtest.sentiment_backtest(posts).collect()}
    assert sorted(got) == ["2016-02", "2016-03", "2016-04", "2016-05"]
    for month, row in got.items():
        before = posts.where(F.col("harvest_month") < month)
        said = predict(fit_sentiment(before), posts.where(F.col("harvest_month") == month)).select("label", "prediction").collect()
        usual = min(Counter(r[2] for r in rows if r[1] < month).items(), key=lambda c: (-c[1], c[0]))[0]
        assert (row.trained, row.tested) == (before.count(), len(said))
        assert math.isclose(row.accuracy, sum(a == b for a, b in said) / len(said))
        assert math.isclose(row.baseline, sum(a == usual for a, _ in said) / len(said))
