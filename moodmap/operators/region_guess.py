"""The likely region of posts that name no known place, from their other tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.operators.regions import small_side
from moodmap.operators.timeline import distinct_tags

#: Tags that are sent to every task, with a number for each region; more are joined by shuffle.
BROADCAST_TAGS = 50_000
#: Weights that differ by less, relative to their size, are equal.
EQUAL = 1e-9


def guess_unplaced_regions(timeline: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``post_id, canton, probability`` of posts without a region that share a tag with placed ones.

    Placed posts are the examples of a naive Bayes model over tags other than place names.  Its
    table has a row for each tag and a column for each region, so a post's tags are summed at once.
    """
    names = gazetteer.select("name").distinct()
    tags = (timeline.select("post_id", "canton", F.explode(distinct_tags(F.col("tags"))).alias("tag"))
            .join(small_side(names), F.col("tag") == F.col("name"), "left_anti"))
    examples = timeline.where("canton IS NOT NULL").groupBy("canton").count().orderBy("canton").collect()  # a row for each region
    schema = "post_id long, canton string, probability double"
    if not examples:
        return timeline.sparkSession.createDataFrame([], schema)
    regions, everything = [r["canton"] for r in examples], sum(r["count"] for r in examples)
    held = [F.count_if(F.col("canton") == region).alias(f"k{i}") for i, region in enumerate(regions)]
    table = tags.where("canton IS NOT NULL").groupBy("tag").agg(*held).checkpoint()
    sums = table.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(f"k{i}"), F.lit(0)) for i in range(len(regions))]).first()
    weights = table.select("tag", *[(F.log1p(f"k{i}") - F.log(F.lit(float(sums[i + 1] + sums[0])))).alias(f"k{i}")
                                    for i in range(len(regions))])
    summed = (tags.where("canton IS NULL").join(small_side(weights, BROADCAST_TAGS), "tag")
              .groupBy("post_id").agg(*[F.sum(f"k{i}").alias(f"k{i}") for i in range(len(regions))]))
    scores = F.array(*[F.struct((F.col(f"k{i}") + F.log(F.lit(r["count"] / everything))).alias("w"), F.lit(r["canton"]).alias("canton"))
                       for i, r in enumerate(examples)])
    # relative to the best region, so that long tag lists can't vanish in rounding
    best = summed.select("post_id", scores.alias("scores")).withColumn("most", F.array_max("scores.w"))
    shares = best.select("post_id", F.transform("scores", lambda s: F.struct(F.exp(s["w"] - F.col("most")).alias("w"), s["canton"].alias("canton"))).alias("s"))
    first = F.get(F.filter("s", lambda s: s["w"] >= 1 - EQUAL), 0)
    total = F.aggregate("s.w", F.lit(0.0), lambda a, w: a + w)
    return shares.select("post_id", first["canton"].alias("canton"), (first["w"] / total).alias("probability"))
