"""Tags that go with more or fewer likes than their accounts usually get."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.operators.timeline import distinct_tags


def tag_like_ratio(newest: DataFrame) -> DataFrame:
    """``tag, posts, likes, expected, ratio`` from each post's newest snapshot with ``author`` and ``likes``.

    A post is expected to get the mean likes of its account's other posts, so accounts with one
    post don't count.  Posts are summed by account and tag before the account's totals join.
    """
    posts = newest.where("author IS NOT NULL AND likes IS NOT NULL").select("author", "likes", distinct_tags(F.col("tags")).alias("tags"))
    accounts = posts.groupBy("author").agg(F.count(F.lit(1)).alias("n"), F.sum("likes").alias("all")).where("n > 1")
    used = (posts.select("author", "likes", F.explode("tags").alias("tag")).groupBy("author", "tag")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("likes")))
    usual = (F.col("all") * F.col("posts") - F.col("likes")) / (F.col("n") - 1)
    return (used.join(accounts, "author").groupBy("tag")
            .agg(F.sum("posts").alias("posts"), F.sum("likes").alias("likes"), F.sum(usual).alias("expected"))
            .select("*", F.try_divide("likes", "expected").alias("ratio")))
