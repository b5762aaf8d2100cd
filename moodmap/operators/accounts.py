"""How much single accounts weigh: activity per account and its pull on region scores.

Accounts compare exactly, case and spaces included.  A busy account is counted
map-side before any shuffle, so its rows never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.functions.labels import NEUTRAL, POSITIVE
from moodmap.operators.regions import weighted_score


def author_activity(located: DataFrame) -> DataFrame:
    """Posts, labelled posts and posts in region scores per ``author``; null authors form one row.

    ``scored_share`` is the account's part of all posts that region scores count, 0 when there are none.
    """
    labelled = F.col("label").isNotNull()
    scored = labelled & F.col("canton").isNotNull()
    every = located.agg(F.count_if(scored)).scalar()
    return (located.groupBy("author")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(labelled).alias("labelled"),
                 F.count_if(scored).alias("scored"))
            .select("author", "posts", "labelled", (F.col("labelled") / F.col("posts")).alias("labelled_share"),
                    "scored", F.coalesce(F.try_divide("scored", every), F.lit(0.0)).alias("scored_share")))


def region_author_influence(located: DataFrame) -> DataFrame:
    """Each region's score with and without its busiest account.

    The busiest account has most of the region's labelled posts, ties going to the
    first name.  Posts without an author count for the region but for no account;
    ``score_without`` is null when no other post remains.
    """
    by_account = (located.where(F.col("canton").isNotNull() & F.col("label").isNotNull())
                  .groupBy("canton", "author")
                  .agg(F.count_if(F.col("label") == POSITIVE).alias("happy"),
                       F.count_if(F.col("label") == NEUTRAL).alias("neutral"),
                       F.count(F.lit(1)).alias("total")))
    account = F.struct((-F.col("total")).alias("order"), "author", "happy", "neutral", "total")
    by_region = (by_account.groupBy("canton")
                 .agg(F.sum("happy").alias("happy"), F.sum("neutral").alias("neutral"),
                      F.sum("total").alias("total"),
                      F.min(F.when(F.col("author").isNotNull(), account)).alias("top")))

    def others(count: str):
        return F.col(count) - F.coalesce(F.col("top").getField(count), F.lit(0))

    posts = F.coalesce("top.total", F.lit(0))
    return by_region.select(
        "canton", "total", weighted_score(F.col("happy"), F.col("neutral"), F.col("total")).alias("score"),
        "top.author", posts.alias("author_posts"), (posts / F.col("total")).alias("author_share"),
        weighted_score(others("happy"), others("neutral"), others("total")).alias("score_without"))
