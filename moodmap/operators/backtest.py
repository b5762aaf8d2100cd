"""Would a sentiment model fitted on earlier harvests still label the new one well?

The model is the one of :mod:`moodmap.operators.sentiment`.  Its parts are sums over
training posts, so the models of all months come from one pass: term counts per month,
added up over the months before.  A term's running counts hold one row per month at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmap.functions.labels import LABELS
from moodmap.operators.sentiment import SMOOTHING
from moodmap.session import shared_dir

NAMES = [str(int(label)) for label in LABELS]


def _label(scores: list[Column]) -> Column:
    """The label of the greatest score, ties to the lowest; null scores take no part."""
    best = F.greatest(*scores)
    return F.coalesce(*[F.when(score == best, F.lit(label)) for score, label in zip(scores, LABELS)])


def _months(posts: DataFrame) -> DataFrame:
    """Per month with posts: its number ``at`` and the posts per label of all months before it."""
    # One row per harvest month, so ordering them all in one window is cheap.
    order = Window.orderBy("harvest_month")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    counts = posts.groupBy("harvest_month").agg(
        *[F.count_if(F.col("label") == label).alias(f"posts_{name}") for label, name in zip(LABELS, NAMES)])
    return counts.select("harvest_month", F.row_number().over(order).alias("at"),
                         *[F.coalesce(F.sum(f"posts_{name}").over(before), F.lit(0)).alias(f"docs_{name}")
                           for name in NAMES]) \
        .withColumn("trained", sum(F.col(f"docs_{name}") for name in NAMES))


def _models(posts: DataFrame, months: DataFrame) -> DataFrame:
    """Per month and term known by then: ``idf`` and the smoothed weight ``x_<label>`` in each class."""
    def uses(words, occurrence: int, post: int):
        return F.transform(words, lambda word: F.struct(
            word.alias("term"), F.lit(occurrence).alias("use"), F.lit(post).alias("post")))

    tokens = posts.select("at", "label", F.explode(F.concat(
        uses("words", 1, 0), uses(F.array_distinct("words"), 0, 1))).alias("token"))
    counts = (tokens.groupBy("token.term", "at")
              .agg(F.sum("token.post").alias("df"),
                   *[F.sum(F.when(F.col("label") == label, F.col("token.use")).otherwise(0)).alias(f"n_{name}")
                     for label, name in zip(LABELS, NAMES)]))
    by_term = Window.partitionBy("term").orderBy("at")
    so_far = by_term.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = months.agg(F.max("at")).scalar()
    running = counts.select(
        "term", "at", F.coalesce(F.lead("at").over(by_term), last).alias("until"),
        *[F.sum(name).over(so_far).alias(name) for name in ["df", *[f"n_{name}" for name in NAMES]]])
    # Counts up to one month serve the models from the next month to the term's next appearance.
    served = (running.where(F.col("until") > F.col("at"))
              .withColumn("at", F.explode(F.sequence(F.col("at") + 1, F.col("until"))))
              .join(F.broadcast(months.select("at", "trained")), "at")
              .withColumn("idf", F.ln((F.col("trained") + 1) / (F.col("df") + 1))))
    return served.select("at", "term", "idf",
                         *[(F.col(f"n_{name}") * F.col("idf")).alias(f"x_{name}") for name in NAMES])


def sentiment_backtest(posts: DataFrame) -> DataFrame:
    """Accuracy per ``harvest_month`` of the model fitted on all months before it.

    ``posts`` holds one row per ``post_id`` with ``harvest_month``, ``label`` and ``words``.
    ``baseline`` is the accuracy of always answering the most frequent label so far.
    The first month has no model and no row.
    """
    shared_dir(posts.sparkSession)
    months = _months(posts).checkpoint()
    posts = posts.join(F.broadcast(months.select("harvest_month", "at")), "harvest_month")
    models = _models(posts, months).checkpoint()
    totals = models.groupBy("at").agg(F.count(F.lit(1)).alias("terms"),
                                      *[F.sum(f"x_{name}").alias(f"all_{name}") for name in NAMES])
    sums = (posts.select("post_id", "at", F.explode("words").alias("term")).join(models, ["at", "term"])
            .groupBy("post_id")
            .agg(F.sum("idf").alias("idf"),
                 *[F.sum(F.col("idf") * F.ln(F.col(f"x_{name}") + SMOOTHING)).alias(f"s_{name}") for name in NAMES]))
    classes = sum((F.col(f"docs_{name}") > 0).cast("int") for name in NAMES)

    def score(name: str) -> Column:
        prior = F.ln((F.col(f"docs_{name}") + SMOOTHING) / (F.col("trained") + SMOOTHING * classes))
        weight = F.ln(F.col(f"all_{name}") + SMOOTHING * F.col("terms"))
        fit = F.coalesce(F.col(f"s_{name}") - F.col("idf") * weight, F.lit(0.0))
        return F.when(F.col(f"docs_{name}") > 0, prior + fit)

    known = F.broadcast(months.join(totals, "at", "left").where("trained > 0").drop("harvest_month"))
    tested = posts.select("post_id", "harvest_month", "at", "label").join(known, "at").join(sums, "post_id", "left")
    return (tested.select("harvest_month", "trained", "label", _label([score(name) for name in NAMES]).alias("said"),
                          _label([F.col(f"docs_{name}") for name in NAMES]).alias("usual"))
            .groupBy("harvest_month", "trained")
            .agg(F.count(F.lit(1)).alias("tested"),
                 F.avg((F.col("label") == F.col("said")).cast("int")).alias("accuracy"),
                 F.avg((F.col("label") == F.col("usual")).cast("int")).alias("baseline")))
