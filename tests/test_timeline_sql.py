"""Jobs over the timeline against the DuckDB statements of what they return, and themes of made-up captions."""

import os
import random

import pytest

from moodmap.operators import themes


def rows_by_key(rows):
    """Numbers with a fraction apart from the rest of each row, as sums depend on their order."""
    return {repr([v for v in r if not isinstance(v, float)]): [v for v in r if isinstance(v, float)] for r in rows}


def test_captions_of_one_kind_share_a_theme(spark):
    rng = random.Random(2)
    kinds = {"01": "lake water boat swim shore fish".split(), "02": "snow ski slope ice winter sled".split()}
    rows = [(" ".join(rng.choices(kinds[month], k=8)), 0.0 if month == "01" else 2.0, month) for month in ["01", "02"] * 150]
    table = spark.createDataFrame([*rows, ("unheard", None, "01"), ("", 1.0, None)], "text string, label double, month string")
    result = themes.caption_themes(table, themes=2, words=6)
    # a caption's themes are inferred once, however often they are used
    assert result._jdf.queryExecution().optimizedPlan().toString().count("UDF(counts") == 1
    found = result.collect()
    assert {(r.month, r.posts, r.labelled, r.score) for r in found} == {("01", 150, 150, 0.7), ("02", 150, 150, 0.0)}
    assert all(set(r.words) == set(kinds[r.month]) for r in found)
