"""What captions are about, and each theme's mood by month."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.functions.labels import NEUTRAL, POSITIVE
from moodmap.operators.regions import weighted_score

#: Words that a theme can be made of: the most frequent ones that several captions share.
VOCABULARY, LEAST_CAPTIONS = 20_000, 3
#: Captions that one step of the fit looks at, about; the fit goes through the table in such portions.
PORTION, STEPS = 5_000, 40


def caption_themes(posts: DataFrame, themes: int = 10, words: int = 8, seed: int = 7) -> DataFrame:
    """``theme, words, month, posts, labelled, score`` over clean captions with ``label`` and ``month``.

    Themes are fitted by online variational inference, which reads a portion of the captions at
    each step and keeps only a table of words by theme.  A caption counts for its strongest theme; ``words``
    are the theme's leading ones, ``score`` is the mood of its labelled posts.  Captions without a
    shared word belong to no theme.
    """
    tokens = posts.select("label", "month", F.filter(F.split("text", " "), lambda w: w != "").alias("tokens")).checkpoint()
    counter = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=VOCABULARY, minDF=LEAST_CAPTIONS).fit(tokens)
    counted = counter.transform(tokens).select("label", "month", "counts").checkpoint()
    share = min(1.0, PORTION / max(1, counted.count()))
    model = LDA(k=themes, optimizer="online", maxIter=STEPS, subsamplingRate=share, seed=seed, featuresCol="counts").fit(counted)
    # as a generator's row, else each mention of the weights would find them once more
    weighed = model.transform(counted).select("label", "month", F.explode(F.array(vector_to_array("topicDistribution"))).alias("weights"))
    theme = (F.array_position("weights", F.array_max("weights")) - 1).cast("int")
    label = F.col("label")
    monthly = (weighed.where(F.array_max("weights") > 0).select(theme.alias("theme"), "month", "label").groupBy("theme", "month")
               .agg(F.count(F.lit(1)).alias("posts"), F.count("label").alias("labelled"),
                    F.count_if(label == POSITIVE).alias("happy"), F.count_if(label == NEUTRAL).alias("neutral")))
    names = [(r["topic"], [counter.vocabulary[i] for i in r["termIndices"]]) for r in model.describeTopics(words).collect()]
    names = F.broadcast(posts.sparkSession.createDataFrame(names, "theme int, words array<string>"))
    return monthly.join(names, "theme").select("theme", "words", "month", "posts", "labelled",
                                               weighted_score(F.col("happy"), F.col("neutral"), F.col("labelled")).alias("score"))
