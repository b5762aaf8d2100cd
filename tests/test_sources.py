"""Round trips of the readers and writers."""

import json
import os

from pyspark.sql import functions as F

from moodmap.session import new_work_dir
from moodmap.sources.posts import flatten_posts, read_raw_posts, read_stage, write_stage
from moodmap.sources.tables import read_register_tsv


def test_json_dump_with_missing_fields(spark):
    folder = new_work_dir(spark, "json-dump")
    os.makedirs(folder)
    # Made-up records: one complete, one without tags or date, one without a document.
    records = [
        {"post_id": 1, "_index": "social-harvest-2016.04", "harvested_at": "2016-04-15T13:00:00Z",
         "_source": {"main": "Sunny morning @anna #lake", "sentiment": "POSITIVE", "lang": "en",
                     "tags": ["lake", "Geneva", "lake"], "date_found": "2016-04-15T12:00:00Z"}},
        {"post_id": 2, "_index": "social-harvest-2016.04", "harvested_at": "2016-04-16T13:00:00Z",
         "_source": {"main": " spaced ", "lang": "U", "extra": 5}},
        {"post_id": 3, "_index": "social-harvest-2016.04", "harvested_at": "2016-04-17T13:00:00Z"},
    ]
    with open(os.path.join(folder, "part-1.json"), "w") as out:
        out.write("\n".join(json.dumps(r) for r in records))
    rows = {r.post_id: r for r in flatten_posts(read_raw_posts(spark, folder + "/*.json", "json")).collect()}
    assert rows[1].tags == ["lake", "Geneva", "lake"] and rows[1].sentiment == "POSITIVE"
    assert rows[2].text == " spaced " and rows[2].tags is None and rows[2].date_found is None
    assert rows[3].text is None and rows[3].lang is None


def test_stage_round_trip_and_partitioned_write(spark):
    df = spark.createDataFrame([(1, 0.0, ["a"]), (2, 2.0, None), (3, 0.0, [])],
                               "post_id long, label double, tags array<string>")
    path = new_work_dir(spark, "stage")
    write_stage(df, path, partition_by=["label"])
    back = read_stage(spark, path)
    assert sorted(back.select("post_id", "label").collect()) == sorted(df.select("post_id", "label").collect())
    only_zero = read_stage(spark, os.path.join(path, "label=0.0"))
    assert sorted(r.post_id for r in only_zero.collect()) == [1, 3]


def test_register_tsv_keeps_line_order(spark):
    folder = new_work_dir(spark, "register")
    os.makedirs(folder)
    lines = ["1\t10\tZH\t261\tZürich", "2\t11\tVD\t5586\tLausanne", "3\t12\tSG\t9004\tBuchs (SG)"]
    with open(os.path.join(folder, "register.txt"), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    rows = read_register_tsv(spark, os.path.join(folder, "register.txt")).orderBy("line_no").collect()
    assert [(r.line_no, r.canton, r.commune_id, r.commune_name) for r in rows] == [
        (0, "ZH", "261", "Zürich"), (1, "VD", "5586", "Lausanne"), (2, "SG", "9004", "Buchs (SG)")]
