"""Streaming jobs on small dumps built here, written as separate arriving files."""

import datetime as dt
import os

from moodmap.session import new_work_dir
from moodmap.sources.keyed import KeyedPostTable
from moodmap.sources.posts import RAW_POST_SCHEMA
from moodmap.streaming import jobs


def _raw(post_id, day, text, tags, date="2016-04-15T12:00:00.000Z", sentiment=None):
    return (post_id, "social-harvest-2016.04", dt.datetime(2016, 4, day),
            (text, sentiment, "en", tags, date, "someone", 1))


# Made-up harvest snapshots, arriving in three files.
BATCHES = [
    [_raw(1, 1, "first lake", ["Lake", "lake"]), _raw(2, 2, "second", ["sun"]),
     _raw(2, 2, "second", ["sun"])],
    [_raw(1, 5, "first lake again", ["Lake", "lake", "sun"]), _raw(3, 3, "third", None, "1460000000000")],
    [_raw(4, 4, "late one", ["snow"], "2015-12-01 10:00:00"), _raw(1, 2, "older copy", ["x"])],
]


def _arrivals(spark):
    work = new_work_dir(spark, "stream-test")
    source = os.path.join(work, "incoming")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, RAW_POST_SCHEMA).coalesce(1) \
            .write.parquet(os.path.join(source, f"arrival={i}"))
    return work, source


def test_ingest_survives_stop_and_restart(spark):
    work, source = _arrivals(spark)
    sink, checkpoint = os.path.join(work, "posts"), os.path.join(work, "checkpoint")
    first = jobs.ingest_posts_stream(spark, source, sink, checkpoint, continuous=True)
    jobs.stop_after(first, 1)
    jobs.run_available(jobs.ingest_posts_stream(spark, source, sink, checkpoint))
    got = sorted((r.post_id, r.text) for r in spark.read.parquet(sink).collect())
    want = sorted((r[0], r[3][0]) for rows in BATCHES for r in rows)
    assert got == want
    jobs.run_available(jobs.ingest_posts_stream(spark, source, sink, checkpoint))
    assert spark.read.parquet(sink).count() == len(want)


def test_running_tag_counts(spark):
    work, source = _arrivals(spark)
    changes = os.path.join(work, "changes")
    jobs.run_available(jobs.tag_counts_by_month_stream(spark, source, changes,
                                                       os.path.join(work, "checkpoint")))
    got = {(r.month, r.tag): r.uses for r in jobs.read_latest_tag_counts(spark, changes).collect()}
    assert got == {("04", "lake"): 4, ("04", "sun"): 3, ("12", "snow"): 1, ("04", "x"): 1}


def test_latest_snapshots_ignore_older_arrivals(spark):
    work, source = _arrivals(spark)
    table = KeyedPostTable(spark, os.path.join(work, "latest"))
    jobs.run_available(jobs.latest_snapshots_stream(spark, source, table, os.path.join(work, "cp")))
    got = sorted((r.post_id, r.text) for r in table.read().collect())
    assert got == [(1, "first lake again"), (2, "second"), (3, "third"), (4, "late one")]
