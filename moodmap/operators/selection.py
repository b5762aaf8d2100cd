"""Which posts feed the model and which get a predicted label.

Posts with a valid given sentiment and declared English train the model; posts
with no sentiment whose declared language is English or unknown (``U``) are
scored.  Labelled posts in any other language, unknown included, fall in
neither group, and so do posts whose sentiment text is not one of the three
exact spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.functions.labels import SENTIMENT_LABELS, encode_sentiment

TRAINING_LANGS = ("en",)
SCORING_LANGS = ("en", "U")


def is_training(sentiment="sentiment", lang="lang"):
    return F.col(sentiment).isin(*SENTIMENT_LABELS) & F.col(lang).isin(*TRAINING_LANGS)


def is_scoring(sentiment="sentiment", lang="lang"):
    return F.col(sentiment).isNull() & F.col(lang).isin(*SCORING_LANGS)


def training_posts(posts: DataFrame) -> DataFrame:
    """Posts a model may learn from, with their numeric ``label``."""
    return posts.where(is_training()).withColumn("label", encode_sentiment(F.col("sentiment")))


def unlabelled_posts(posts: DataFrame) -> DataFrame:
    """Posts that need a predicted label."""
    return posts.where(is_scoring())


def eligible_posts(posts: DataFrame) -> DataFrame:
    """Training or scoring posts: everything the labelled stages carry."""
    return posts.where(is_training() | is_scoring())
