import datetime as dt

from moodmap.operators import snapshots
from moodmap.session import new_work_dir
from moodmap.sources.keyed import KeyedPostTable
from moodmap.sources.posts import POST_SCHEMA


def _row(post_id, day, text, sentiment=None, date="2016-04-15T12:00:00.000Z"):
    return (post_id, dt.datetime(2016, 7, day), text, sentiment, "en", ["lake"], date)


def test_keyed_merge_newest_wins_and_is_idempotent(spark):
    first = spark.createDataFrame([_row(1, 1, "old"), _row(2, 5, "keep"), _row(2, 5, "keep")], POST_SCHEMA)
    batch = spark.createDataFrame([_row(1, 3, "new"), _row(2, 2, "stale"), _row(3, 1, "added"),
                                   _row(3, 1, "added")], POST_SCHEMA)
    table = KeyedPostTable(spark, new_work_dir(spark, "keyed-test"))
    table.create(first)
    table.merge(batch)
    once = sorted((r.post_id, r.text) for r in table.read().collect())
    table.merge(batch)
    twice = sorted((r.post_id, r.text) for r in table.read().collect())
    assert once == twice == [(1, "new"), (2, "keep"), (3, "added")]


def test_quarantine_reasons(spark):
    # Made-up rows with a missing caption, bad sentiment spellings and bad dates.
    rows = [
        (1, dt.datetime(2016, 1, 1), None, "positive", "en", None, "15/4/2016"),
        (2, dt.datetime(2016, 1, 1), "fine", "POSITIVE", "en", None, "2016-04-15"),
        (3, dt.datetime(2016, 1, 1), "fine", None, "en", None, "2016-13-01"),
        (3, dt.datetime(2016, 1, 1), "fine", None, "en", None, "2016-13-01"),
        (4, dt.datetime(2016, 1, 1), "x", " NEGATIVE", "en", None, None),
    ]
    checked = snapshots.with_problems(spark.createDataFrame(rows, POST_SCHEMA))
    got = sorted((r.post_id, r.reason) for r in snapshots.quarantined(checked).collect())
    assert got == [(1, "bad_sentiment"), (1, "no_month"), (1, "no_text"), (3, "no_month"),
                   (3, "no_month"), (4, "bad_sentiment"), (4, "no_month")]
    assert [r.post_id for r in snapshots.passed(checked).collect()] == [2]
