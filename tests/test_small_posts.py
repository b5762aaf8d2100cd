"""Values computed by hand for jobs on small made-up posts."""

from pyspark.sql import functions as F

from moodmap.functions import text as tx
from moodmap.operators import geo, reports, sketches
from moodmap.operators.cleaning import clean_posts, stop_list
from moodmap.operators.language import with_char_ngrams


def test_long_stop_lists_are_used_whole(spark):
    words = spark.range(60_000).select(F.concat(F.lit("word"), "id").alias("word"))
    stops = stop_list(words)
    assert len(stops) == 60_000
    posts = spark.createDataFrame([(1, "word59999 lovely harbour")], "post_id long, text string")
    assert [r.text for r in clean_posts(posts, stops).collect()] == ["lovely harbour"]


def test_any_character_may_follow_www(spark):
    df = spark.createDataFrame([("see www\nexample.com now",)], "t string")
    assert df.select(tx.remove_urls(F.col("t"))).first()[0] == "see   now"


def test_placing_posts_does_not_shuffle_them(spark):
    posts = spark.createDataFrame([(1, ["x", "Lake"]), (2, None)], "post_id long, tags array<string>")
    names = spark.createDataFrame([("lake", "7", "ZH", 0)], "name string, commune_id string, canton string, priority long")
    located = geo.locate_by_tags(posts, names)
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert {r.post_id: r.canton for r in located.collect()} == {1: "ZH", 2: None}


def test_unmatched_tags_count_uses_and_posts(spark):
    rows = [(None, ["Sun", "sun", "sea"]), (None, ["SUN", None]), (None, None), ("7", ["sun"])]
    located = spark.createDataFrame(rows, "commune_id string, tags array<string>")
    got = [tuple(r) for r in reports.unmatched_place_tags(located).collect()]
    assert got == [(1, "sun", 3, 2), (2, "sea", 1, 1)]


def test_approximate_top_tags_find_frequent_ones_among_many(spark):
    rare = spark.range(30_000).select(F.array(F.concat(F.lit("t"), "id")).alias("tags"))
    often = spark.range(3_000).select(F.array(F.concat(F.lit("hot"), F.col("id") % 3)).alias("tags"))
    got = sketches.approx_top_tags(rare.union(often), 3, 1_000).collect()
    assert {r.tag for r in got} == {"hot0", "hot1", "hot2"} and all(abs(r.est_uses - 1_000) <= 150 for r in got)


def test_character_ngrams_of_short_and_long_captions(spark):
    df = spark.createDataFrame([("Ab",), ("x" * 10_000,), ("",), (None,)], "t string")
    got = [r.g for r in with_char_ngrams(df, "t", "g").collect()]
    assert got[0] == [" ab", "ab "] and len(got[1]) == 10_000 and got[2] == got[3] == []
