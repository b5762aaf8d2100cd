"""Held-out evaluation of the sentiment model.

Splits are decided per row by a hash of the seed and the row's snapshot key
(``post_id``, ``harvested_at``), not by ``randomSplit``: the same data and seed
give the same parts whatever the partitioning, and recomputing a lost
partition cannot move a row to the other part.  Copies of a snapshot share
their key and so their part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.functions.labels import label_values
from moodmap.operators.sentiment import fit_sentiment, predict

SPLIT_SEED = 24
TRAIN_SHARE = 0.6


def unit_hash(seed: int, *key: str) -> Column:
    """A number in [0, 1) from the md5 of the seed and the key columns."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_key() -> list[str]:
    return ["post_id", "micros"]


def _with_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("micros", F.unix_micros("harvested_at"))


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``part``: 'train' for about ``train_share`` of rows, else 'test'."""
    u = unit_hash(seed, *split_key())
    return (_with_micros(df)
            .withColumn("part", F.when(u < train_share, F.lit("train")).otherwise(F.lit("test")))
            .drop("micros"))


def assign_folds(df: DataFrame, folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` in 0..folds-1, near-equal in size."""
    u = unit_hash(seed, *split_key())
    return _with_micros(df).withColumn("fold", F.floor(u * folds).cast("int")).drop("micros")


def confusion_matrix(predicted: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``label, prediction, posts`` over the full 3 x 3 grid, zeros included."""
    counts = (predicted.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("posts")))
    grid = (predicted.sparkSession.range(1)
            .select(F.explode(label_values()).alias("label"))
            .select("label", F.explode(label_values()).alias("prediction")))
    return (grid.join(F.broadcast(counts), ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))


def class_metrics(confusion: DataFrame, keep_counts: bool = False) -> DataFrame:
    """Per label: support, precision, recall and F1; an undefined ratio is 0.

    ``keep_counts=True`` also keeps ``right`` (correct predictions of the label).
    """
    per_label = confusion.groupBy("label").agg(
        F.sum("posts").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("posts")).otherwise(0))
        .alias("right"))
    predicted = confusion.groupBy(F.col("prediction").alias("label")) \
        .agg(F.sum("posts").alias("predicted"))
    joined = per_label.join(predicted, "label")
    precision = F.coalesce(F.try_divide(F.col("right"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("right"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    extra = [F.col("right").cast("bigint")] if keep_counts else []
    return joined.select("label", F.col("support").cast("bigint"),
                         precision.cast("double").alias("precision"),
                         recall.cast("double").alias("recall"),
                         f1.cast("double").alias("f1"), *extra)


def holdout_predictions(split: DataFrame) -> DataFrame:
    """Fit on the 'train' part, predict the 'test' part: rows with ``prediction``."""
    model = fit_sentiment(split.where(F.col("part") == "train"))
    return predict(model, split.where(F.col("part") == "test"))


def fold_summary(confusion: DataFrame, fold: int) -> DataFrame:
    """One row: held-out rows, accuracy and macro F1 of one fold's confusion matrix."""
    metrics = class_metrics(confusion, keep_counts=True)
    rows = F.sum("support")
    return metrics.agg(
        F.lit(fold).cast("int").alias("fold"),
        rows.cast("bigint").alias("rows"),
        F.coalesce(F.try_divide(F.sum("right"), rows), F.lit(0.0)).cast("double").alias("accuracy"),
        F.avg("f1").cast("double").alias("macro_f1"))


def cross_validation(docs: DataFrame, folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Accuracy and macro F1 per fold, each fold predicted by a model fitted on the others.

    One model is fitted per fold (a short loop of distributed jobs); each fold's
    summary is computed from its 3 x 3 confusion matrix.
    """
    assigned = assign_folds(docs, folds, seed)
    out = None
    for fold in range(folds):
        model = fit_sentiment(assigned.where(F.col("fold") != fold))
        held = predict(model, assigned.where(F.col("fold") == fold))
        summary = fold_summary(confusion_matrix(held), fold)
        out = summary if out is None else out.unionByName(summary)
    return out
