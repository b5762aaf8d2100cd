"""Hashed term-count vectors, the fixed-size alternative to an exact vocabulary.

``hashed_term_counts`` counts each row's tokens per hash bucket with Spark
ML's ``HashingTF`` (murmur3 of the token modulo the vector size).  ``hashed_sentiment_pipeline``
is the Spark ML pipeline (tokenizer, hashing, IDF, naive Bayes) for callers
who prefer a bounded model: its size is fixed by ``size`` however large the
vocabulary grows, and scoring with it is a narrow map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

NUM_FEATURES = 1 << 18


def hashed_term_counts(df: DataFrame, words: str = "words", size: int = NUM_FEATURES,
                       output: str = "features") -> DataFrame:
    """Add ``output``: each row's token counts as a sparse vector of ``size`` buckets."""
    from pyspark.ml.feature import HashingTF

    return HashingTF(inputCol=words, outputCol=output, numFeatures=size).transform(df)


def hashed_sentiment_pipeline(text: str = "text", label: str = "label", size: int = NUM_FEATURES):
    """An unfitted Spark ML pipeline: Tokenizer -> HashingTF -> IDF -> NaiveBayes.

    Naive Bayes predicts class positions; fit it on labels 0.0, 1.0 and 2.0
    all present, or map positions back through the sorted labels seen.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF, Tokenizer

    return Pipeline(stages=[
        Tokenizer(inputCol=text, outputCol="words"),
        HashingTF(inputCol="words", outputCol="raw_features", numFeatures=size),
        IDF(inputCol="raw_features", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol=label, smoothing=1.0, modelType="multinomial"),
    ])
