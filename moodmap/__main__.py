"""Run the staged pipeline from the command line.

    python -m moodmap <tables_dir> <output_dir> [--master local[8]]
        [--json-posts '<folder>/*/*.json'] [--register-file <file>]
    spark-submit --py-files moodmap.zip moodmap/__main__.py <tables_dir> <output_dir>

Writes the post, clean, scored and located stages and every report under
``output_dir`` (a folder all executors can reach), then prints the region
scores.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from moodmap.operators import regions
from moodmap.plans import inputs
from moodmap.plans.stages import (StagePaths, clean_stage, ingest, locate_stage, map_reports,
                                  region_reports, score_stage, sentiment_tag_reports)
from moodmap.session import build_session
from moodmap.sources import tables
from moodmap.sources.posts import balanced, read_raw_posts


def run(spark, tables_dir: str, output_dir: str, json_posts: str | None = None,
        register_file: str | None = None) -> None:
    paths = StagePaths(output_dir)
    raw = balanced(read_raw_posts(spark, json_posts, "json")) if json_posts else tables.raw_posts(spark, tables_dir)
    posts = ingest(raw, paths)
    clean = clean_stage(posts, inputs.stops(spark, tables_dir), paths)
    scored = score_stage(clean, paths)
    located = locate_stage(scored, inputs.gazetteer(spark, tables_dir, register_file), paths)
    sites = tables.region_sites(spark, tables_dir)
    sentiment_tag_reports(scored, paths).show(truncate=False)
    region_reports(located, sites, paths).show(truncate=False)
    map_reports(scored, located, sites, tables.commune_points(spark, tables_dir), paths) \
        .show(truncate=False)
    regions.region_sentiment_score(located, keep_empty=False).orderBy(F.desc("score")).show(30)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodmap", description=__doc__.splitlines()[0])
    parser.add_argument("tables_dir", help="folder with one Parquet table per input")
    parser.add_argument("output_dir", help="folder for stages and reports")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; "
                        "omit under spark-submit")
    parser.add_argument("--json-posts", help="JSON Lines post dump to read instead of the table (a path pattern)")
    parser.add_argument("--register-file", help="tab-separated municipality register to read instead of the table")
    args = parser.parse_args(argv)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("moodmap").getOrCreate()
    run(spark, args.tables_dir, args.output_dir, args.json_posts, args.register_file)


if __name__ == "__main__":
    main()
