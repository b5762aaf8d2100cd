"""A region's live score follows the newest snapshot of every post."""

import os

from pyspark.sql import functions as F

from moodmap.session import new_work_dir
from moodmap.sources.posts import RAW_POST_SCHEMA
from moodmap.streaming import jobs, live_scores


def test_newer_snapshots_withdraw_what_older_ones_counted(spark):
    work = new_work_dir(spark, "live")
    source, scores, progress = (os.path.join(work, name) for name in ("incoming", "scores", "progress"))
    names = spark.createDataFrame([("lake", "1", "ZH", 0), ("vines", "2", "VD", 1)],
                                  "name string, commune_id string, canton string, priority long")

    def arrive(*snapshots):
        """Made-up snapshots: post, hour of harvest, sentiment, tag, month; returns the scores after them."""
        rows = [(post, "x", None, (None, sentiment, "en", [tag], f"2016-{month}-01", None, None))
                for post, _, sentiment, tag, month in snapshots]
        hours = spark.createDataFrame([(post, hour) for post, hour, *_ in snapshots], "post_id long, hour int")
        raw = spark.createDataFrame(rows, RAW_POST_SCHEMA).coalesce(1)
        stamped = raw.drop("harvested_at").join(hours, "post_id").withColumn("harvested_at", F.timestamp_seconds(F.col("hour") * 3600))
        stamped.select(*RAW_POST_SCHEMA.names).write.mode("append").parquet(source)
        jobs.run_available(live_scores.region_scores_stream(spark, source, names, scores, progress, 10))
        return {(r.canton, r.month): (r.happy, r.neutral, r.total, round(r.score, 9))
                for r in live_scores.read_region_scores(spark, scores).collect()}

    assert arrive((1, 5, "POSITIVE", "lake", "04"), (2, 5, "NEGATIVE", "Lake", "04"), (3, 5, "NEUTRAL", "sky", "04")) \
        == {("ZH", "04"): (1, 0, 2, 0.35)}
    # Older and repeated snapshots change nothing; post 1 moves away and post 3 gets a place.
    assert arrive((2, 4, "POSITIVE", "lake", "04"), (1, 6, "NEUTRAL", "vines", "05"), (3, 7, "NEUTRAL", "vines", "05")) \
        == {("ZH", "04"): (0, 0, 1, 0.0), ("VD", "05"): (0, 2, 2, 0.3)}
    # The last post of a month loses its label; a month outside the calendar counts nowhere.
    assert arrive((2, 9, None, "lake", "04"), (1, 9, "POSITIVE", "vines", "13")) == {("VD", "05"): (0, 1, 1, 0.3)}
    # When the only post left is withdrawn nothing counts, and it counts once when it comes back.
    assert arrive((3, 10, None, "vines", "05"), (1, 10, None, "vines", "05")) == {}
    assert arrive((3, 11, "POSITIVE", "vines", "05")) == {("VD", "05"): (1, 0, 1, 0.7)}


def test_moves_of_many_posts_are_found_without_a_call_for_each(spark):
    place = "struct<at: bigint, canton: string, month: string, happy: int, neutral: int>"
    places = spark.range(5000).select(F.col("id").alias("post_id"), F.expr(f"cast(struct(id % 3, 'ZH', '04', 1, 0) AS {place})").alias("now"))
    stored = spark.range(0, 5000, 2).select(F.col("id").alias("post_id"), F.expr(f"cast(struct(1, 'VD', '05', 0, 1) AS {place})").alias("now"))
    found = live_scores.moves(places, stored)
    assert "Pandas" not in found._jdf.queryExecution().toString()
    assert {r.post_id: r.before and r.before.canton for r in found.collect()} == {
        i: None if i % 2 else "VD" for i in range(5000) if i % 2 or i % 3 == 2}
