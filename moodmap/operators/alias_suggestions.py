"""Tags that nearly spell a known place: candidates for new aliases.

Two spellings at most one edit apart share a form with at most one character
left out.  Tags and names are joined on those forms and the pairs found are
checked by edit distance, so no tag is compared with every name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.functions.accents import accent_steps
from moodmap.functions.text import apply_steps
from moodmap.operators.regions import small_side

# Shorter spellings must be equal: one edit turns too many of them into another word.
EDIT_LENGTH = 5


def _with_plain(df: DataFrame, column: str) -> DataFrame:
    """Add ``plain``: the lower-case spelling without accents."""
    return apply_steps(df.withColumn("plain", F.lower(column)), "plain", accent_steps())


def _forms(longest: Column) -> Column:
    """The spelling, if any, and every form with one character left out if it may differ by an edit."""
    size = F.length("plain")
    shortened = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring(F.col("plain"), F.lit(1), i - 1), F.substring(F.col("plain"), i + 1, size)))
    return F.when(size.between(EDIT_LENGTH, longest), F.array_distinct(F.concat(F.array("plain"), shortened))) \
        .otherwise(F.filter(F.array("plain"), lambda form: form != ""))


def suggest_place_aliases(located: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Tags of unplaced posts within one edit of a place name, with the posts each would place.

    The nearest entry wins, then the one of lowest ``priority``.  ``posts`` counts rows
    holding the tag at least once.
    """
    entries = _with_plain(gazetteer, "name")
    longest = entries.agg(F.coalesce(F.max(F.length("plain")), F.lit(0)) + 1).first()[0]
    names = entries.select("name", "commune_id", "canton", "priority", F.col("plain").alias("name_plain"),
                           F.explode(_forms(F.lit(longest))).alias("form"))
    tags = (located.where(F.col("commune_id").isNull())
            .select(F.explode(F.array_distinct(F.transform("tags", F.lower))).alias("tag"))
            .where(F.col("tag").isNotNull())
            .groupBy("tag").agg(F.count(F.lit(1)).alias("posts")))
    pairs = (_with_plain(tags, "tag").withColumn("form", F.explode(_forms(F.lit(longest))))
             .join(small_side(names), "form")
             .withColumn("distance", F.levenshtein("plain", "name_plain")))
    both_long = (F.length("plain") >= EDIT_LENGTH) & (F.length("name_plain") >= EDIT_LENGTH)
    return (pairs.where((F.col("distance") == 0) | ((F.col("distance") == 1) & both_long))
            .groupBy("tag", "posts")
            .agg(F.min(F.struct("distance", "priority", "name", "commune_id", "canton")).alias("near"))
            .select("tag", "near.name", "near.commune_id", "near.canton", "near.distance", "posts"))
