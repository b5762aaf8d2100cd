"""Places from hashtags: the gazetteer and the first-match lookup.

The gazetteer is an ordered list of lookup names: the register's names in
register order, then hand-made aliases.  A post is placed by its earliest tag
whose lower-case form equals a name; among entries sharing that name the one
with the lowest ``priority`` wins.  Accents are not folded, so a tag spelled
without them does not match a name that has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Priority offset that puts aliases after every register line.
ALIAS_PRIORITY_BASE = 1_000_000

# The gazetteer is joined by broadcast when it has at most this many names (a
# name row takes about 40 bytes, so about 40 MB); a larger one is joined by
# shuffle.  A national register has a few thousand names.
BROADCAST_NAMES = 1_000_000
# Up to this many names are compared with tags as a literal set.
LITERAL_NAMES = 20_000


def normalize_place_name(c: Column) -> Column:
    """Lookup form of an official name.

    In order: lower-case; delete from the first '(' to the last ')' when a
    character lies between; delete spaces; delete from the first '/' to the end
    when a character follows; delete every character that is not a letter,
    digit or underscore.  Accents stay.
    """
    out = F.lower(c)
    out = F.regexp_replace(out, r"(?s)\(.+\)", "")
    out = F.replace(out, F.lit(" "), F.lit(""))
    out = F.regexp_replace(out, r"(?s)/.+", "")
    return F.regexp_replace(out, r"[^\p{L}\p{N}_]", "")


def normalize_place_names(register: DataFrame) -> DataFrame:
    return register.select("line_no", "commune_name",
                           normalize_place_name(F.col("commune_name")).alias("name"))


def build_gazetteer(register: DataFrame, corrections: DataFrame, aliases: DataFrame) -> DataFrame:
    """Ordered lookup table ``name, commune_id, canton, priority``.

    Register lines whose name normalises to exactly two characters are left
    out; ``id_corrections`` replaces the number of the lines it names.  Aliases
    are lower-cased and follow the register, ranked by alias.
    """
    fixes = corrections.select("line_no", F.col("commune_id").alias("fixed_id"))
    official = (register
                .join(fixes, "line_no", "left")
                .select(normalize_place_name(F.col("commune_name")).alias("name"),
                        F.coalesce("fixed_id", "commune_id").alias("commune_id"),
                        "canton",
                        F.col("line_no").cast("bigint").alias("priority"))
                .where(F.length("name") != 2))
    # Aliases are a short hand-made list, so ranking them in one window is cheap.
    extra = (aliases
             .select(F.lower("alias").alias("name"), "commune_id", "canton",
                     (F.lit(ALIAS_PRIORITY_BASE)
                      + F.row_number().over(Window.orderBy("alias")) - 1)
                     .cast("bigint").alias("priority")))
    return official.unionByName(extra)


def first_entries(gazetteer: DataFrame) -> DataFrame:
    """One row per name: the entry with the lowest priority."""
    return (gazetteer.groupBy("name")
            .agg(F.min_by(F.struct("commune_id", "canton"), "priority").alias("place"))
            .select("name", "place.commune_id", "place.canton"))


def ambiguous_names(gazetteer: DataFrame) -> DataFrame:
    """Names shared by entries with different municipality numbers."""
    return (gazetteer.groupBy("name")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("commune_id").alias("places"),
                 F.min_by(F.struct("commune_id", "canton"), "priority").alias("winner"))
            .where(F.col("places") >= 2)
            .select("name", "entries", "places",
                    F.col("winner.commune_id").alias("winner_id"),
                    F.col("winner.canton").alias("winner_canton")))


def _lookup_side(names: DataFrame) -> DataFrame:
    count = names.count()
    return F.broadcast(names) if count <= BROADCAST_NAMES else names


def place_tag_lists(tag_lists: DataFrame, gazetteer: DataFrame, tags: str = "tags") -> DataFrame:
    """Place each distinct tag list: ``tags, commune_id, canton`` for the placed ones.

    Each list is exploded with tag positions, joined to the first entry per
    name, and the match with the smallest position wins.  The lists arrive
    already grouped by ``tags``, so the final aggregation needs no new shuffle.
    """
    names = _lookup_side(first_entries(gazetteer))
    hits = (tag_lists
            .select(tags, F.posexplode(tags).alias("pos", "tag"))
            .select(tags, "pos", F.lower("tag").alias("name"))
            .join(names, "name")
            .groupBy(tags)
            .agg(F.min(F.struct("pos", "commune_id", "canton")).alias("hit")))
    return hits.select(tags, "hit.commune_id", "hit.canton")


def locate_by_tags(posts: DataFrame, gazetteer: DataFrame, tags: str = "tags",
                   how: str = "left") -> DataFrame:
    """Add ``commune_id`` and ``canton`` from the earliest tag naming a place.

    With up to ``LITERAL_NAMES`` names the first tag among them is picked in place
    and that one name is looked up, so posts are not shuffled.  A larger gazetteer
    is joined once per distinct tag list, but for streams, which cannot be grouped here.  ``how='left'`` keeps unplaced posts with
    nulls; ``how='inner'`` drops them.
    """
    entries = first_entries(gazetteer).where(F.col("name").isNotNull())
    listed = entries.select("name") if posts.isStreaming else entries.select("name").limit(LITERAL_NAMES + 1)
    names = [r[0] for r in listed.collect()]
    if len(names) > LITERAL_NAMES and not posts.isStreaming:
        lists = posts.select(tags).where(F.size(tags) > 0).distinct()
        return posts.join(place_tag_lists(lists, gazetteer, tags), on=tags, how=how)
    known = F.filter(F.transform(tags, F.lower), lambda tag: tag.isin(*names))
    return (posts.withColumn("_place", F.get(known, 0))
            .join(F.broadcast(entries.withColumnRenamed("name", "_place")), "_place", how)
            .drop("_place"))
