"""Documents with equal texts, found by radix partitioning from the first byte on.

All texts begin in one group.  Each pass splits every group by its texts' next bytes and
counts the parts: a part with one document is settled, a part whose texts have ended holds
copies of one text, and only the rest goes on to the next pass.  Texts are compared byte by
byte, so equality rests on no hash.  Passes read more bytes each time, so their number grows
with the logarithm of the longest text.

Parts are counted before anything is shuffled, so a text with very many copies costs one
row for each task.  Texts equal except for the case of A to Z count as equal.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.session import shared_dir

#: Bytes that the first pass splits by, and how many times more each further pass does.
FIRST_BYTES, GROWTH = 64, 8
_PART = ["part", "digit", "ended"]


def normal(text: Column) -> Column:
    """A text with A to Z in lower case; a null one is empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def mark_copies(docs: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to the columns of ``docs`` other than ``text``.

    Of equal texts the row with the largest ``doc_id`` is kept and names the group.  A null
    text counts as an empty one.  Rows without ``doc_id`` count in their group and stay only if
    no row of it has one; rows that repeat both id and text share one mark.  Every row
    comes back once.  The text itself is not carried along: copy it to another column to have it.
    """
    shared_dir(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("text", "keep_id", "group_size", "kept")]
    left = docs.select(F.struct(*others).alias("row"), normal(F.col("text")).cast("binary").alias("rest"),
                       F.lit(0).cast("long").alias("part"))
    width, settled = FIRST_BYTES, []
    while True:
        split = left.select("row", "part", F.substring("rest", 1, width).alias("digit"),
                            (F.length("rest") <= width).alias("ended"),
                            F.expr(f"substring(rest, {width + 1})").alias("rest"))
        parts = (split.groupBy(*_PART)
                 .agg(F.count(F.lit(1)).alias("group_size"), F.max("row.doc_id").alias("keep_id"))
                 .where("group_size > 1").withColumn("next", F.monotonically_increasing_id()).checkpoint())
        open_ = not parts.where("NOT ended").isEmpty()
        # both sides are shuffled for this join alone, so Spark can deal a text with very many copies to several tasks
        marked = split.join(parts, _PART, "left").select(
            "row", F.when(F.col("next").isNotNull() & ~F.col("ended"), F.col("rest")).alias("rest"), F.col("next").alias("part"),
            F.coalesce("keep_id", "row.doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
        if open_:
            marked = marked.checkpoint()
        settled.append(marked.where("rest IS NULL").select("row", "keep_id", "group_size"))
        if not open_:
            break
        left = marked.where("rest IS NOT NULL").select("row", "rest", "part")
        width *= GROWTH
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.union(more)
    return rows.select("row.*", "keep_id", "group_size", F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, that with the largest ``doc_id``; whole rows that repeat it stay."""
    marked = mark_copies(docs.select("doc_id", "text", F.struct(*docs.columns).alias("whole")))
    return marked.where("kept").select("whole.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays in place of each document, and a digest of the compared text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    marked = mark_copies(docs.select("doc_id", "text", F.sha2(normal(F.col("text")), 256).alias("text_sha256")))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
