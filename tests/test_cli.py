import os

from moodmap.__main__ import run
from moodmap.session import new_work_dir
from moodmap.sources.tables import REGISTER_FIELDS


def test_staged_run_writes_every_stage(spark, data_root):
    out = new_work_dir(spark, "cli-run")
    folder = os.path.join(data_root, "sf0.001")
    run(spark, folder, out)
    for stage in ["posts", "clean_posts", "scored_posts", "located_posts"]:
        assert spark.read.parquet(os.path.join(out, stage)).count() > 0
    posts = spark.read.parquet(os.path.join(out, "posts")).count()
    raw = spark.read.parquet(os.path.join(folder, "harvested_posts.parquet")).count()
    assert posts == raw
    reports = sorted(os.listdir(os.path.join(out, "reports")))
    assert {"region_by_month", "top_tags", "region_scores_mapped", "place_count_buckets"} <= set(reports)


def test_source_files_give_the_same_placed_posts(spark, data_root):
    folder, work = os.path.join(data_root, "sf0.001"), new_work_dir(spark, "published")
    dump = spark.read.parquet(os.path.join(folder, "harvested_posts.parquet"))
    dump.withColumn("part", dump["_index"]).write.partitionBy("part").json(f"{work}/dump")
    lines = spark.read.parquet(os.path.join(folder, "commune_register.parquet")).orderBy("line_no").collect()
    with open(f"{work}/register.txt", "w", encoding="utf-8") as out:
        out.writelines("\t".join(str(line[name]) for name in REGISTER_FIELDS) + "\n" for line in lines)
    run(spark, folder, f"{work}/files", f"{work}/dump/*/*.json", f"{work}/register.txt")
    run(spark, folder, f"{work}/tables")
    files, tables = (spark.read.parquet(f"{work}/{name}/located_posts") for name in ("files", "tables"))
    assert files.count() > 0 and files.exceptAll(tables).count() == tables.exceptAll(files).count() == 0
