"""Readers for the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the post dump ``harvested_posts`` and the lookups ``commune_register``,
``place_aliases``, ``id_corrections``, ``region_sites``, ``commune_points`` and
``stop_words``.  The register can also come from the headerless tab-separated
file that municipality registers are published as.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.sources.posts import balanced, read_raw_posts

REGISTER_FIELDS = ["hist_no", "district_no", "canton", "commune_id", "commune_name"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    return balanced(read_raw_posts(spark, table_path(folder, "harvested_posts")))


def register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "commune_register")


def aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "place_aliases")


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "id_corrections")


def region_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_sites")


def commune_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "commune_points")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


def read_register_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, tab-separated register file; quotes in it are plain characters.

    Line order decides ties between equal names, and Spark tables have no
    order, so the zero-based line number is kept as ``line_no``.  A register has a
    few thousand lines, so the file is read as one value and cut into its lines.
    """
    lines = (spark.read.text(path, wholetext=True)
             .select(F.posexplode(F.split("value", "\r?\n")).alias("line_no", "line"))
             .where("line != ''").withColumn("fields", F.split("line", "\t")))
    return lines.select(F.col("line_no").cast("bigint"),
                        *[F.get("fields", i).alias(name) for i, name in enumerate(REGISTER_FIELDS)])
