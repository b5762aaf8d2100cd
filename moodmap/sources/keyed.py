"""A Parquet post table kept current by key: newest snapshot per ``post_id``.

Every merge appends the batch's newest rows in a folder of its own, and reading
picks the newest row of each post.  A merge therefore reads and rewrites nothing
that is stored: one that is interrupted leaves the table as it was, and a batch
merged again changes nothing.  A table with many merges is compacted by creating
a new one from its rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from moodmap.operators.snapshots import latest_snapshots
from moodmap.sources.posts import POST_COLUMNS


class KeyedPostTable:
    def __init__(self, spark: SparkSession, path: str, columns: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.columns = columns or POST_COLUMNS

    def create(self, rows: DataFrame) -> None:
        """Write the first rows: the newest snapshot of each post in ``rows``."""
        self.merge(rows, "first")

    def merge(self, batch: DataFrame, batch_id: int | str | None = None) -> None:
        """Update-or-insert ``batch`` by ``post_id``; the newest ``harvested_at`` wins.

        A batch with an id replaces an earlier attempt at the same batch.
        """
        name = uuid.uuid4().hex if batch_id is None else batch_id
        latest_snapshots(batch.select(*self.columns)).write.mode("overwrite") \
            .parquet(os.path.join(self.path, f"merge=id-{name}"))

    def read(self) -> DataFrame:
        return latest_snapshots(self.spark.read.parquet(self.path).select(*self.columns)).select(*self.columns)
