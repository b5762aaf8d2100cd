import collections
import math

import pytest
from pyspark.sql import functions as F

from moodmap.operators.sentiment import fit_sentiment, predict, tokenize

# Made-up labelled captions, with a repeated row, a double space (an empty
# token) and a trailing space.
TRAIN = [
    ("sunny lake view lovely", 0.0), ("sunny lake view lovely", 0.0),
    ("lovely  mountain morning", 0.0), ("great coffee sunny ", 0.0),
    ("rain train late again", 2.0), ("cold rain grey sky", 2.0),
    ("train station morning", 1.0), ("coffee station city", 1.0),
]
SCORE = ["sunny rain", "unknown words only", "train lovely coffee", "rain rain rain",
         "lake", "station  lake ", "sunny lake view lovely"]


def _tokens(text):
    trimmed = text.lower().rstrip(" ")
    return trimmed.split(" ") if trimmed else []


def brute_force(train, texts):
    n = len(train)
    sizes = collections.Counter(label for _, label in train)
    df = collections.Counter()
    occ = collections.defaultdict(collections.Counter)
    for text, label in train:
        words = _tokens(text)
        df.update(set(words))
        occ[label].update(words)
    idf = {t: math.log((n + 1) / (d + 1)) for t, d in df.items()}
    x = {c: {t: occ[c][t] * idf[t] for t in idf} for c in sizes}
    s = {c: sum(x[c].values()) for c in sizes}
    theta = {c: {t: math.log((x[c][t] + 1) / (s[c] + len(idf))) for t in idf} for c in sizes}
    prior = {c: math.log((sizes[c] + 1) / (n + len(sizes))) for c in sizes}
    out = []
    for text in texts:
        tf = collections.Counter(_tokens(text))
        scores = {c: prior[c] + sum(k * idf[t] * theta[c][t] for t, k in tf.items() if t in idf)
                  for c in sorted(sizes)}
        best = max(scores.values())
        out.append(min(c for c, v in scores.items() if v == best))
    return out, theta, prior


def _train_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label double") \
        .withColumn("words", tokenize(F.col("text")))


def test_predictions_match_brute_force(spark):
    model = fit_sentiment(_train_df(spark, TRAIN))
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(SCORE)], "id long, text string")
    got = [r.prediction for r in predict(model, posts).orderBy("id").collect()]
    want, theta, prior = brute_force(TRAIN, SCORE)
    assert got == want
    for row in model.long_form().collect():
        assert row.log_theta == pytest.approx(theta[row.label][row.term], abs=1e-12)
        assert row.log_prior == pytest.approx(prior[row.label], abs=1e-12)


def test_missing_class_is_never_predicted(spark):
    rows = [(t, l) for t, l in TRAIN if l != 1.0]
    model = fit_sentiment(_train_df(spark, rows))
    assert model.labels == [0.0, 2.0]
    posts = spark.createDataFrame([(t,) for t in SCORE + ["train station city"]], "text string")
    got = {r.prediction for r in predict(model, posts).collect()}
    assert got <= {0.0, 2.0} and 2.0 in got


def test_empty_training_set_fails(spark):
    empty = spark.createDataFrame([], "text string, label double").withColumn("words", tokenize(F.col("text")))
    with pytest.raises(ValueError):
        fit_sentiment(empty)


def test_tokenize_keeps_inner_empty_tokens(spark):
    df = spark.createDataFrame([("A  b c ",), ("   ",), ("x",)], "t string")
    got = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert got == [["a", "", "b", "c"], [], ["x"]]


def test_hashed_pipeline_predicts_trained_labels(spark):
    from moodmap.operators.hashing import hashed_sentiment_pipeline

    train = spark.createDataFrame(TRAIN, "text string, label double")
    model = hashed_sentiment_pipeline().fit(train)
    posts = spark.createDataFrame([(t,) for t in SCORE], "text string")
    got = {r.prediction for r in model.transform(posts).collect()}
    assert got <= {0.0, 1.0, 2.0}
