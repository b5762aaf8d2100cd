"""Region scores as they stood at the end of each harvest month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmap.functions.labels import NEUTRAL, POSITIVE
from moodmap.operators.regions import weighted_score

_COUNTS = ("happy", "neutral", "total")


def region_scores_as_of(located: DataFrame) -> DataFrame:
    """``as_of, canton, happy, neutral, total, score`` from all snapshots with ``label`` and ``canton``.

    A snapshot counts from its harvest month until a newer one of the same post takes over.  So each
    gives a gain in one month and a loss in another, and the scores are running sums over
    a table of regions and months: no post is repeated for the months in which it stands.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("harvested_at") / 86_400_000_000).cast("int"))
    monthly = (located.withColumn("as_of", F.date_format(day, "yyyy-MM")).groupBy("post_id", "as_of")
               .agg(F.max_by(F.struct("canton", "label"), "harvested_at").alias("s")))
    until = F.lead("as_of").over(Window.partitionBy("post_id").orderBy("as_of"))
    label = F.col("s.label")
    standing = monthly.withColumn("until", until).where(label.isNotNull() & F.col("s.canton").isNotNull()).select(
        "as_of", "until", F.col("s.canton").alias("canton"), (label == POSITIVE).cast("long").alias("happy"),
        (label == NEUTRAL).cast("long").alias("neutral"), F.lit(1).cast("long").alias("total"))
    changes = (standing.select(F.explode(F.array(F.struct("as_of", F.lit(1).alias("sign")), F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("sign")))).alias("c"),
                               "canton", *_COUNTS).where("c.as_of IS NOT NULL")
               .groupBy("canton", "c.as_of").agg(*[F.sum(F.col(n) * F.col("c.sign")).alias(n) for n in _COUNTS]).checkpoint())
    months = F.broadcast(monthly.select("as_of").distinct())  # bounded by the calendar
    grid = changes.select("canton").distinct().join(months).join(changes, ["canton", "as_of"], "left")
    so_far = Window.partitionBy("canton").orderBy("as_of")
    sums = grid.select("as_of", "canton", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in _COUNTS])
    return sums.where("total > 0").withColumn("score", weighted_score(F.col("happy"), F.col("neutral"), F.col("total")))
