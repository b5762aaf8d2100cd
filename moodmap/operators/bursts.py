"""Days on which a tag is suddenly popular, by a two-state automaton.

On a calm day a tag is used at its usual rate, on a bursting day at twice that rate.  Starting
a burst has a price, so single busy days don't count unless they are very busy.  The cheapest
sequence of states is found day by day for many tags at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.operators.timeline import distinct_tags

#: Costs that differ by less are equal; the sequence with fewer bursting days then holds.
EQUAL = 1e-9


def cheapest_states(gain: np.ndarray, price: float) -> np.ndarray:
    """Whether each day bursts; ``gain`` is what bursting saves by day (rows) and tag (columns)."""
    days, tags = gain.shape
    calm, burst = np.zeros(tags), np.full(tags, np.inf)
    calm_days, burst_days = np.zeros(tags, int), np.zeros(tags, int)
    ended, stayed = np.zeros((days, tags), bool), np.zeros((days, tags), bool)

    def better(a, a_days, b, b_days):
        return (a < b - EQUAL) | ((a <= b + EQUAL) & (a_days < b_days))

    for day in range(days):
        ended[day] = better(burst, burst_days, calm, calm_days)
        stayed[day] = ~better(calm + price, calm_days, burst, burst_days)
        calm, burst, calm_days, burst_days = (
            np.where(ended[day], burst, calm), np.where(stayed[day], burst, calm + price) - gain[day],
            np.where(ended[day], burst_days, calm_days), np.where(stayed[day], burst_days, calm_days) + 1)
    states = np.zeros((days, tags), bool)
    now = better(burst, burst_days, calm, calm_days)
    for day in range(days - 1, -1, -1):
        states[day] = now
        now = np.where(now, stayed[day], ended[day])
    return states


def tag_bursts(timeline: DataFrame) -> DataFrame:
    """Unbroken runs of bursting days by tag: ``tag, first_day, last_day, posts, strength``.

    A tag's uses on a day are measured against all posts of that day.  ``strength`` is what the run
    saves against calm days.  Tags with half of all posts or more never burst.
    """
    posts = timeline.where("day IS NOT NULL").select("day", distinct_tags(F.col("tags")).alias("tags"))
    totals = posts.groupBy("day").agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()  # a row for each calendar day
    schema = "tag string, first_day date, last_day date, posts long, strength double"
    if not totals:
        return timeline.sparkSession.createDataFrame([], schema)
    days, counts = [r["day"] for r in totals], np.array([r["n"] for r in totals], np.int64)
    everything, price = int(counts.sum()), float(np.log(len(days)))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = {day: i for i, day in enumerate(days)}
        for frame in frames:
            uses = np.zeros((len(days), len(frame)))
            for column, held in enumerate(frame["days"]):
                for use in held:
                    uses[number[use["day"]], column] = use["r"]
            p = frame["uses"].to_numpy() / everything
            gain = uses * np.log(2) + (counts[:, None] - uses) * (np.log1p(-2 * p) - np.log1p(-p))
            states = np.pad(cheapest_states(gain, price), ((1, 1), (0, 0)))
            column, first = np.nonzero((states[1:-1] & ~states[:-2]).T)
            last = np.nonzero((states[1:-1] & ~states[2:]).T)[1]
            yield pd.DataFrame({
                "tag": frame["tag"].to_numpy()[column], "first_day": [days[i] for i in first], "last_day": [days[i] for i in last],
                "posts": [int(uses[a: b + 1, c].sum()) for a, b, c in zip(first, last, column, strict=True)],
                "strength": [float(gain[a: b + 1, c].sum()) for a, b, c in zip(first, last, column, strict=True)]})

    by_tag = (posts.select("day", F.explode("tags").alias("tag")).groupBy("tag", "day").agg(F.count(F.lit(1)).alias("r"))
              .groupBy("tag").agg(F.sum("r").alias("uses"), F.collect_list(F.struct("day", "r")).alias("days"))
              # each use saves ln(2) at most, so rarer tags can't pay for a burst
              .where((F.col("uses") * float(np.log(2)) > price - EQUAL) & (F.col("uses") * 2 < everything)))
    return by_tag.mapInPandas(find, schema)
