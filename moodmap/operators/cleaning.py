"""Caption cleaning over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.functions.text import apply_steps, cleaning_steps

def stop_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """All stop words of a table, sorted; they travel inside the plan as a literal set."""
    return sorted(r[0] for r in stop_words.select(column).where(F.col(column).isNotNull()).distinct().collect())


def clean_posts(posts: DataFrame, stops: list[str], text: str = "text") -> DataFrame:
    """Clean ``text`` and drop posts whose caption has nothing left.

    The empty captions are removed by a generator over a one-element array
    instead of a ``where``: Catalyst would push a ``where`` below the
    projections and evaluate the whole cleaning chain once more inside the
    filter.  Posts with a null caption are dropped as well.
    """
    columns = posts.columns
    cleaned = apply_steps(posts, text, cleaning_steps(stops))
    kept = F.explode(F.filter(F.array(F.col(text)), lambda x: x != F.lit("")))
    return cleaned.select(*[kept.alias(c) if c == text else F.col(c) for c in columns])
