"""Sentiment model jobs over the clean captions of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators import backtest, evaluation, selection
from moodmap.operators.cleaning import clean_posts
from moodmap.operators.harvests import harvest_month
from moodmap.operators.hashing import hashed_term_counts
from moodmap.operators.sentiment import document_terms, fit_sentiment, predict, tokenize
from moodmap.operators.snapshots import latest_snapshots
from moodmap.plans import inputs
from moodmap.plans.stages import training_rows
from moodmap.session import new_work_dir, shared_dir
from moodmap.sources.posts import read_stage, write_stage


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean posts, written once to the shared folder.

    Several model jobs read the clean posts more than once (a fit makes a few
    passes, cross-validation fits three models); checkpointing cuts the
    lineage so captions are cleaned once, not on every pass.
    """
    shared_dir(spark)
    return inputs.clean(spark, folder).checkpoint()


def _training(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenised training rows, chosen before their captions are cleaned."""
    shared_dir(spark)
    chosen = inputs.posts(spark, folder).where(selection.is_training())
    return training_rows(clean_posts(chosen, inputs.stops(spark, folder)).checkpoint())


def tokenize_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of every clean caption."""
    return inputs.clean(spark, folder).select("post_id", "harvested_at",
                                              tokenize(F.col("text")).alias("words"))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term-count vector (Spark ML sparse vector) of every clean caption."""
    return hashed_term_counts(tokenize_captions(spark, folder), "words") \
        .select("post_id", "harvested_at", "features")


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts of each training post weighted by inverse document frequency."""
    training = _training(spark, folder)
    model = fit_sentiment(training)
    terms = document_terms(training, "words", "post_id", "harvested_at")
    return (terms.join(model.terms.select("term", "idf"), "term")
            .select("post_id", "harvested_at", "term", "tf", "idf",
                    (F.col("tf") * F.col("idf")).alias("weight")))


def train_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted model: log prior and log likelihood of each class and term."""
    return fit_sentiment(_training(spark, folder)).long_form()


def predict_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted label of every eligible unlabelled clean post."""
    clean = _clean(spark, folder)
    model = fit_sentiment(training_rows(clean))
    scored = predict(model, clean.where(selection.is_scoring()), output="label")
    return scored.select("post_id", "harvested_at", "label")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The 60/40 seeded split of the clean labelled English posts."""
    return evaluation.train_test_split(_training(spark, folder)) \
        .select("post_id", "harvested_at", "label", "part")


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.holdout_predictions(evaluation.train_test_split(_training(spark, folder)))


def sentiment_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out posts by true and predicted label (nine cells)."""
    return evaluation.confusion_matrix(_holdout(spark, folder))


def evaluate_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write the confusion matrix and the per-label metrics of the 60/40 evaluation; return the latter."""
    out = new_work_dir(spark, "evaluation")
    write_stage(evaluation.confusion_matrix(_holdout(spark, folder)), f"{out}/matrix")
    write_stage(evaluation.class_metrics(read_stage(spark, f"{out}/matrix")), f"{out}/metrics")
    return read_stage(spark, f"{out}/metrics")


def sentiment_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Three-fold accuracy and macro F1."""
    return evaluation.cross_validation(_training(spark, folder), folds=3)


def sentiment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per harvest month, accuracy of the model fitted on all earlier months."""
    shared_dir(spark)
    chosen = latest_snapshots(inputs.posts(spark, folder)).where(selection.is_training())
    rows = training_rows(clean_posts(chosen, inputs.stops(spark, folder)))
    rows = rows.select("post_id", harvest_month(F.col("harvested_at")).alias("harvest_month"), "label", "words")
    return backtest.sentiment_backtest(rows.checkpoint())
