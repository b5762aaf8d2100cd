"""Tags that go together, as rules: who uses these tags also uses that one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.operators.timeline import distinct_tags

#: A rule holds for one post in so many at least, and for one in so many of those with its tags.
SUPPORT, CONFIDENCE = 1000, 5
#: Up to this many frequent sets are sent to every executor to pick the posts that hold them.
BROADCAST_SETS = 200_000


def frequent_sets(posts: DataFrame, least: int) -> DataFrame:
    """``tags, freq`` of every set of tags that ``least`` or more posts hold; ``posts`` have distinct ``items``.

    Posts are cut down to tags that are frequent themselves, and equal posts are counted together.
    Frequent sets then grow by one tag at a time, each in the posts that hold it, in the order of tags.
    """
    single = posts.select(F.explode("items").alias("tag")).groupBy("tag").count().where(F.col("count") >= least)
    tags = [r.tag for r in single.collect()]
    held = (posts.select(F.array().cast("array<string>").alias("tags"),
                         F.sort_array(F.filter("items", lambda tag: tag.isin(tags))).alias("rest"))
            .groupBy("tags", "rest").agg(F.count("*").alias("n")).checkpoint())
    found = []
    while True:
        grown = held.select("tags", "rest", "n", F.posexplode("rest").alias("at", "tag")).select(
            F.array_append("tags", F.col("tag")).alias("tags"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n")
        found.append(grown.groupBy("tags").agg(F.sum("n").alias("freq")).where(F.col("freq") >= least).checkpoint())
        if not (sets := found[-1].count()):
            return reduce(DataFrame.union, found)
        kept = found[-1].select("tags")
        held = (grown.where(F.size("rest") > 0).join(F.broadcast(kept) if sets <= BROADCAST_SETS else kept, "tags")
                .groupBy("tags", "rest").agg(F.sum("n").alias("n")).checkpoint())


def tag_rules(timeline: DataFrame, support: int = SUPPORT, confidence: int = CONFIDENCE) -> DataFrame:
    """Rules ``if_tags, then_tag, posts, confidence, lift`` over posts with tags.

    Each frequent set of tags gives one rule for each of its tags, looked up by the set without it.
    Only rules that beat chance are kept.
    """
    posts = timeline.select(distinct_tags(F.col("tags")).alias("items")).where(F.size("items") > 0).checkpoint()
    n = posts.count()
    schema = "if_tags array<string>, then_tag string, posts long, confidence double, lift double"
    if not n:
        return timeline.sparkSession.createDataFrame([], schema)
    sets = frequent_sets(posts, -(-n // support))
    rules = (sets.where(F.size("tags") > 1).select("tags", F.col("freq").alias("posts"), F.explode("tags").alias("then_tag"))
             .select(F.array_remove("tags", F.col("then_tag")).alias("if_tags"), "then_tag", "posts"))
    alone = sets.where(F.size("tags") == 1).select(F.get("tags", F.lit(0)).alias("then_tag"), F.col("freq").alias("n_then"))
    given = sets.select(F.col("tags").alias("if_tags"), F.col("freq").alias("n_if"))
    exact = [F.col(c).cast("decimal(18,0)") for c in ("posts", "n_if", "n_then")]
    return (rules.join(given, "if_tags").join(alone, "then_tag")
            .where((F.col("posts") * confidence >= F.col("n_if")) & (exact[0] * F.lit(n).cast("decimal(18,0)") > exact[1] * exact[2]))
            .select("if_tags", "then_tag", "posts", (F.col("posts") / F.col("n_if")).alias("confidence"),
                    (F.col("posts") / F.col("n_if") / (F.col("n_then") / n)).alias("lift")))
