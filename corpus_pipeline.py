"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before kept.
``run`` writes every stage as Parquet under the shared folder and reads it again, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm import bpe, decontaminate, ngram_join, personal_data, quality
from moodmap.session import new_work_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the text in one, which no operator replaces."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines read as junk."""
    field = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _unpacked(quality.score_quality(_packed(docs), field).where("predicted = 1"), docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    marked = decontaminate.mark_items(_packed(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _unpacked(marked.where(F.size("items") == 0), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and restate the text's length."""
    found = personal_data.find_personal_data(_packed(docs), personal_data.fit_tagger(docs))
    found = _unpacked(found.withColumn("text", personal_data.redacted("text", "personal")), docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add token ids and the text that they decode to."""
    return bpe.encode_and_decode(docs, bpe.default_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
