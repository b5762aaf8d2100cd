"""Held-out accuracy of the caption language detector."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from moodmap.operators import evaluation
from moodmap.operators.language import DETECTED_LANGS, fit_language_detector, gram_buckets, with_char_ngrams
from moodmap.plans import inputs


def test_detector_held_out_accuracy(spark, sf001):
    captions = inputs.posts(spark, sf001).where(F.col("text").isNotNull() & (F.length("text") > 0))
    split = evaluation.train_test_split(captions, seed=7, train_share=0.7)
    detector = fit_language_detector(split.where(F.col("part") == "train"))
    held = detector.detect(split.where((F.col("part") == "test") & F.col("lang").isin(*DETECTED_LANGS)))
    accuracy = held.agg(F.avg((F.col("detected") == F.col("lang")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_ngrams_are_hashed_as_spark_hashes_strings(spark):
    texts = ["Grüezi mitenand", "a", "", None, "日本語 text", "🎉🎉🎉", "ÀÉ\n\tx"]
    rows = with_char_ngrams(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"), "t", "grams")
    counted = HashingTF(inputCol="grams", outputCol="counts", numFeatures=1000).transform(rows).orderBy("i").collect()
    padded = pa.array([None if t is None else f" {t.lower()} " for t in texts])
    [(buckets, counts)] = gram_buckets(padded, 1000)
    assert counts.tolist() == [len(r.grams) for r in counted]
    for row, own in zip(counted, np.split(buckets, np.cumsum(counts)[:-1]), strict=True):
        assert np.array_equal(np.bincount(own, minlength=1000), row.counts.toArray())


def test_a_caption_is_read_once_when_posts_are_chosen_by_language(spark):
    posts = spark.createDataFrame([("the sea and the sun", "en"), ("das Meer und die Sonne", "de")] * 3, "text string, lang string")
    english = fit_language_detector(posts).detect(posts).where("detected = 'en'")
    assert [r.text for r in english.distinct().collect()] == ["the sea and the sun"]
    plan = english._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
