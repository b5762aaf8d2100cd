"""TF-IDF weighted multinomial naive Bayes for three sentiment labels.

The model is computed exactly with DataFrame aggregations rather than hashed
feature vectors, so terms never collide:

* each training post is one document; ``N`` documents, ``N_c`` of class ``c``;
* ``idf(t) = ln((N + 1) / (df(t) + 1))`` over the training documents;
* ``x(c, t)`` sums ``tf * idf`` of term ``t`` over class ``c``;
* ``log_prior(c) = ln((N_c + 1) / (N + C))`` for the ``C`` classes present;
* ``log_theta(c, t) = ln((x(c, t) + 1) / (sum_t x(c, t) + V))`` with ``V``
  distinct training terms (additive smoothing 1);
* a post gets the class maximising ``log_prior(c) + sum_t tf * idf * log_theta``
  over its terms seen in training; ties go to the lower label.

Fitting is one aggregation keyed by term (combined map-side, so very common
terms are pre-aggregated before the shuffle) plus a handful of scalars
collected to the driver.  Scoring explodes each distinct caption's terms,
joins them to the model, and sums per caption; the model is broadcast only when
its vocabulary count shows it fits, otherwise the join shuffles by term with
adaptive skew handling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.functions.labels import LABELS
from moodmap.session import shared_dir

SMOOTHING = 1.0

# Models with at most this many terms are broadcast to the scoring join: a
# term row (text plus four doubles) takes about 60 bytes, so about 30 MB.
BROADCAST_TERMS = 500_000


def tokenize(c: Column) -> Column:
    """Lower-case and split at single spaces; trailing empty tokens dropped.

    Empty tokens between two adjacent spaces are kept, as in Spark ML's
    ``Tokenizer``.
    """
    trimmed = F.rtrim(F.lower(c))
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " "))


def _theta(label: float) -> str:
    return f"theta_{int(label)}"


@dataclass
class SentimentModel:
    """A fitted model: one row per training term plus class scalars."""

    terms: DataFrame          # term, idf, theta_0, theta_1, theta_2 (null when class absent)
    log_priors: dict          # label -> log prior, classes present only
    documents: int
    vocabulary: int

    @property
    def labels(self) -> list[float]:
        return sorted(self.log_priors)

    def long_form(self) -> DataFrame:
        """``label, term, log_prior, log_theta``: one row per class present and term."""
        entries = [F.struct(F.lit(c).cast("double").alias("label"),
                            F.lit(self.log_priors[c]).cast("double").alias("log_prior"),
                            F.col(_theta(c)).alias("log_theta")) for c in self.labels]
        return (self.terms.select("term", F.explode(F.array(*entries)).alias("e"))
                .select("e.label", "term", "e.log_prior", "e.log_theta"))


def document_terms(docs: DataFrame, words: str = "words", *keep: str) -> DataFrame:
    """One row per document and distinct term: ``*keep, term, tf``.

    Counts each distinct token of a document against the document's tokens;
    used to list a document's weights, not on the fitting or scoring path.
    """
    distinct = docs.select(*keep, words, F.explode(F.array_distinct(F.col(words))).alias("term"))
    tf = F.size(F.filter(F.col(words), lambda w: w == F.col("term"))).cast("bigint")
    return distinct.select(*keep, "term", tf.alias("tf"))


def fit_sentiment(train: DataFrame, label: str = "label", words: str = "words",
                  smoothing: float = SMOOTHING) -> SentimentModel:
    """Fit the model on rows with a ``label`` and tokenised ``words``.

    Two aggregations keyed by term, both combined map-side: token occurrences
    per class (the sum of ``tf`` over a class's documents) and document
    frequency (each document's distinct tokens).  They are joined on term.
    """
    train = train.select(F.col(label).alias("label"), F.col(words).alias("words")) \
        .where(F.col("label").isNotNull())
    class_sizes = {r["label"]: r["n"] for r in
                   train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_docs = sum(class_sizes.values())
    if n_docs == 0:
        raise ValueError("no training rows: the sentiment model needs at least one labelled post")
    present = sorted(class_sizes)
    n_classes = len(present)

    occurrences = (train.select("label", F.explode("words").alias("term"))
                   .groupBy("term")
                   .agg(*[F.count_if(F.col("label") == c).alias(f"n_{int(c)}") for c in LABELS]))
    doc_freq = (train.select(F.explode(F.array_distinct("words")).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    per_term = occurrences.join(doc_freq, "term")
    idf = F.ln(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    weighted = per_term.select(
        "term", idf.alias("idf"),
        *[(F.col(f"n_{int(c)}") * idf).alias(f"x_{int(c)}") for c in LABELS])
    shared_dir(train.sparkSession)
    weighted = weighted.checkpoint()

    totals = weighted.agg(F.count(F.lit(1)).alias("v"),
                          *[F.sum(f"x_{int(c)}").alias(f"s_{int(c)}") for c in LABELS]).first()
    vocabulary = totals["v"]
    thetas = []
    for c in LABELS:
        if c in class_sizes:
            denom = math.log((totals[f"s_{int(c)}"] or 0.0) + smoothing * vocabulary)
            thetas.append((F.ln(F.col(f"x_{int(c)}") + smoothing) - F.lit(denom)).alias(_theta(c)))
        else:
            thetas.append(F.lit(None).cast("double").alias(_theta(c)))
    terms = weighted.select("term", "idf", *thetas)
    log_priors = {c: math.log((class_sizes[c] + smoothing) / (n_docs + smoothing * n_classes))
                  for c in present}
    return SentimentModel(terms=terms, log_priors=log_priors, documents=n_docs,
                          vocabulary=vocabulary)


def _model_side(model: SentimentModel) -> DataFrame:
    return F.broadcast(model.terms) if model.vocabulary <= BROADCAST_TERMS else model.terms


def text_key(text: str) -> Column:
    """A 16-byte digest that stands for a text in joins, so texts aren't carried with their tokens."""
    return F.unhex(F.md5(F.col(text)))


def text_scores(model: SentimentModel, texts: DataFrame, text: str = "text") -> DataFrame:
    """``text_key, s_<label>...``: the summed ``tf * idf * log_theta`` of each distinct
    text holding at least one training term."""
    distinct = (texts.where(F.col(text).isNotNull())
                .select(text_key(text).alias("text_key"), text).dropDuplicates(["text_key"]))
    # One row per token occurrence: summing over them sums tf * idf * theta.
    tokens = distinct.select("text_key", F.explode(tokenize(F.col(text))).alias("term"))
    return (tokens.join(_model_side(model), "term")
            .groupBy("text_key")
            .agg(*[F.sum(F.col("idf") * F.col(_theta(c))).alias(f"s_{int(c)}")
                   for c in model.labels]))


def best_label(model: SentimentModel) -> Column:
    """The label maximising prior plus summed scores; ties go to the lower label."""
    scores = {c: F.lit(model.log_priors[c]) + F.coalesce(F.col(f"s_{int(c)}"), F.lit(0.0))
              for c in model.labels}
    best = F.greatest(*scores.values()) if len(scores) > 1 else list(scores.values())[0]
    choice = None
    for c in model.labels:
        cond = scores[c] >= best
        choice = F.when(cond, F.lit(c)) if choice is None else choice.when(cond, F.lit(c))
    return choice.cast("double")


def predict(model: SentimentModel, posts: DataFrame, text: str = "text",
            output: str = "prediction") -> DataFrame:
    """Add the predicted label of each row's ``text`` as ``output`` (null for null text).

    Predictions depend only on the text, so each distinct text is scored once
    and joined back; a text with no training term gets the label of the
    largest prior.
    """
    sums = text_scores(model, posts, text)
    joined = posts.withColumn("text_key", text_key(text)).join(sums, "text_key", "left")
    label = F.when(F.col(text).isNotNull(), best_label(model))
    return joined.select(*posts.columns, label.alias(output))
