"""Small results worked out by hand.  All posts are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from moodmap.operators import regions, reports
from moodmap.operators.hashing import hashed_term_counts
from moodmap.operators.sentiment import document_terms, fit_sentiment
from moodmap.plans import stages
from moodmap.plans.session_jobs import english_by_detection
from moodmap.sources.posts import POST_COLUMNS

CLEAN = "post_id long, harvested_at timestamp, text string, sentiment string, lang string, tags array<string>, date_found string"


def bag(df):
    return sorted(map(tuple, df.collect()))


def test_geo_attributes_keep_regions_without_a_site(spark):
    scores = spark.createDataFrame([("ZH", 0.5, 4), ("XX", 0.1, 1)], "canton string, score double, total long")
    sites = spark.createDataFrame([("ZH", "Zurich", 47.4, 8.5, 3), ("BE", "Bern", 46.9, 7.4, 1)],
                                  "canton string, canton_name string, lat double, lon double, list_pos int")
    got = regions.attach_geo_attributes(scores, sites)
    assert got.columns == ["canton", "canton_name", "lat", "lon", "list_pos", "score", "total"]
    assert {r.canton: tuple(r)[1:] for r in got.collect()} == {
        "ZH": ("Zurich", 47.4, 8.5, 3, 0.5, 4), "XX": (None, None, None, None, 0.1, 1)}


def test_volume_ranking_breaks_ties_by_code(spark):
    counts = spark.createDataFrame([("ZH", 9), ("BE", 2), ("AG", 2)], "canton string, posts long")
    assert bag(regions.region_volume_ranking(counts)) == [
        (1, "AG", 2, math.log(2)), (2, "BE", 2, math.log(2)), (3, "ZH", 9, pytest.approx(math.log(9)))]


def test_place_buckets_at_their_edges(spark):
    points = spark.createDataFrame([(str(n),) for n in (0, 1, 29, 30, 60, 89, 90)], "commune_id string")
    density = spark.createDataFrame([(str(n), n) for n in (1, 29, 30, 60, 89, 90)] + [("elsewhere", 5)], "commune_id string, posts long")
    assert {r.posts: r.bucket for r in regions.place_count_buckets(density, points).collect()} == {
        0: 1, 1: 1, 29: 1, 30: 2, 60: 3, 89: 3, 90: 4}


def test_display_names(spark):
    table = spark.createDataFrame([(0.0, "01", 3), (1.0, "12", 0), (2.0, "09", 1)], "label double, month string, posts long")
    assert bag(reports.name_labels_months(table)) == [
        (0.0, "Positive", "01", "january", 3), (1.0, "Neutral", "12", "december", 0), (2.0, "Negative", "09", "september", 1)]


def murmur3(data: bytes) -> int:
    """The 32-bit hash that term vectors are defined by, with seed 42."""
    def turn(x, r):
        return (x << r | x >> 32 - r) & 0xFFFFFFFF

    h = 42
    for i in range(0, len(data), 4):
        block = data[i: i + 4]
        h ^= turn(int.from_bytes(block, "little") * 0xCC9E2D51 & 0xFFFFFFFF, 15) * 0x1B873593 & 0xFFFFFFFF
        if len(block) == 4:
            h = (turn(h, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        h = (h ^ h >> shift) * factor & 0xFFFFFFFF
    return h - (h >> 31 << 32)


def test_term_counts_by_hash(spark):
    words = ["lake", "sun", "lake", "straße", "a", ""]
    vector = hashed_term_counts(spark.createDataFrame([(words,)], "words array<string>")).first().features
    want = {}
    for word in words:
        want[murmur3(word.encode()) % 2**18] = want.get(murmur3(word.encode()) % 2**18, 0) + 1
    assert dict(zip(vector.indices.tolist(), vector.values.tolist(), strict=True)) == want


def test_term_weights(spark):
    docs = [(1, ["lake", "lake", "sun"], 0.0), (2, ["lake"], 2.0), (3, ["rain"], 2.0)]
    rows = spark.createDataFrame(docs, "post_id long, words array<string>, label double")
    idf = {r.term: r.idf for r in fit_sentiment(rows).terms.collect()}
    assert idf == pytest.approx({"lake": math.log(4 / 3), "sun": math.log(2), "rain": math.log(2)})
    assert {(r.post_id, r.term): r.tf for r in document_terms(rows, "words", "post_id").collect()} == {
        (1, "lake"): 2, (1, "sun"): 1, (2, "lake"): 1, (3, "rain"): 1}


def test_completed_labels_keep_given_ones_and_drop_other_languages(spark):
    rows = [(1, "happy lake", "POSITIVE", "en", "2016-04-01"), (2, "awful rain", "NEGATIVE", "en", "2015-12-31"),
            (3, "happy happy", None, "en", "2016-05-01"), (4, "awful awful", None, "U", "7/4/2016"), (5, "happy", None, "de", "2016-05-01"),
            (6, "awful", "POSITIVE", "de", "2016-05-01"), (7, "awful rain", "POSITIVE", "en", None), (8, "happy", "positive", "en", "2016-01-01")]
    clean = spark.createDataFrame([(i, None, t, s, lang, ["x"], d) for i, t, s, lang, d in rows], CLEAN)
    model = fit_sentiment(stages.training_rows(clean.where("post_id < 3")))
    got = {r.post_id: (r.label, r.month) for r in stages.complete_labels(clean, model).collect()}
    assert got == {1: (0.0, "04"), 2: (2.0, "12"), 3: (0.0, "05"), 4: (2.0, None), 7: (0.0, None)}


def test_english_is_taken_from_the_caption(spark):
    english, german = "the weather and the mountains are wonderful this morning", "das wetter und die berge sind heute morgen wunderbar"
    rows = [(i, None, t, "NEUTRAL", lang, None, None) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 5)]
    rows += [(20, None, english, None, "de", None, None), (21, None, german, None, "en", None, None), (22, None, english, "POSITIVE", "en", None, None)]
    found = english_by_detection(spark.createDataFrame(rows, CLEAN))
    assert found.columns == POST_COLUMNS
    assert [(r.post_id, r.lang) for r in found.where(F.col("post_id") >= 20).collect()] == [(20, "en")]
