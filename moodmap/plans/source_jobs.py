"""The whole job from the sources' own files instead of prepared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmap.operators.regions import region_sentiment_score
from moodmap.plans import inputs
from moodmap.plans.stages import StagePaths, clean_stage, locate_stage, score_stage
from moodmap.session import new_work_dir
from moodmap.sources.posts import balanced, flatten_posts, read_raw_posts, write_stage


def report_from_source_files(spark: SparkSession, json_posts: str, register_file: str, folder: str) -> DataFrame:
    """Located posts from a JSON Lines dump and a tab-separated register.

    ``json_posts`` is a path pattern that covers all dump folders; ``folder`` holds the
    other tables.  The clean, scored and located stages and the region scores are written.
    """
    paths = StagePaths(new_work_dir(spark, "source-files"))
    posts = flatten_posts(balanced(read_raw_posts(spark, json_posts, "json")))
    scored = score_stage(clean_stage(posts, inputs.stops(spark, folder), paths), paths)
    located = locate_stage(scored, inputs.gazetteer(spark, folder, register_file), paths)
    write_stage(region_sentiment_score(located), paths.report("region_scores"))
    return located
