"""Silence alerts of a stream against the same posts read at once.  All posts are made up for the test."""

import datetime as dt
import random

from moodmap.streaming import jobs, silences

START = dt.datetime(2016, 3, 30, tzinfo=dt.timezone.utc)
NAMES = [("lake", "1", "AA", 1), ("alp", "2", "BB", 2)]


def write(spark, folder, rows):
    data = [(i, "harvest", at, (None, None, None, [tag], None, None, None)) for i, (at, tag) in enumerate(rows)]
    spark.createDataFrame(data, jobs.RAW_POST_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expected(rows):
    newest, out = max(at for at, _ in rows), set()
    for tag, canton in (("lake", "AA"), ("alp", "BB")):
        times = sorted({at for at, t in rows if t == tag})
        out |= {(canton, a, b) for a, b in zip(times, [*times[1:], None], strict=True) if (b or newest) - a > dt.timedelta(hours=72)}
    return out


def alerts(spark, out):
    return {(r.canton, r.silent_since.astimezone(dt.timezone.utc), r.silent_until and r.silent_until.astimezone(dt.timezone.utc))
            for r in silences.read_alerts(spark, out).collect()}


def test_alerts_follow_late_and_repeated_posts(spark, tmp_path):
    rng = random.Random(8)
    source, out, checkpoint = (str(tmp_path / n) for n in ("incoming", "out", "checkpoint"))
    gazetteer = spark.createDataFrame(NAMES, "name string, commune_id string, canton string, priority long")
    first = [(START, "lake"), (START + dt.timedelta(hours=72), "lake"), (START, "alp"), (START + dt.timedelta(hours=400), "nowhere")]
    late = [(START + dt.timedelta(hours=rng.randrange(600)), rng.choice(["lake", "alp", "nowhere"])) for _ in range(12)]
    seen = []
    for rows in (first, late, first + late):
        write(spark, source, rows)
        seen += rows
        jobs.run_available(silences.silence_alerts_stream(spark, source, gazetteer, out, checkpoint))
        assert alerts(spark, out) == expected(seen)
        if rows is first:  # both regions are silent now: the alerts have no end yet
            assert {a[2] for a in expected(seen)} == {None}
