"""Periods of steady mood by region, cut where the mood shifts for good.

Posts are summed by region and day first, so that one task per region holds no more than a
row for each calendar day.  Prefix sums give the spread of any period at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.functions.labels import NEUTRAL, POSITIVE
from moodmap.operators.regions import HAPPY_WEIGHT, NEUTRAL_WEIGHT

#: Costs that differ by less are equal; fewer periods then hold, and of these the earlier cut.
EQUAL = 1e-9


def cut_days(posts: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
    """Where periods start, given each day's number of values, their sum and the sum of their squares."""
    n, s, q = (np.r_[0, np.cumsum(x)] for x in (posts, total, squares))
    days = len(posts)
    price = 2 * max(0.0, q[-1] / n[-1] - (s[-1] / n[-1]) ** 2) * np.log(n[-1])
    cost, periods, after = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for first in range(days - 1, -1, -1):
        count, part = n[first + 1:] - n[first], s[first + 1:] - s[first]
        whole = q[first + 1:] - q[first] - part * part / count + price + cost[first + 1:]
        equal = np.flatnonzero(whole <= whole.min() + EQUAL)
        equal = equal[periods[first + 1 + equal] == periods[first + 1 + equal].min()]
        after[first] = first + 1 + equal[0]
        cost[first], periods[first] = whole[equal[0]], periods[after[first]] + 1
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = int(after[at])
    return starts


def _periods(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("day", ignore_index=True)
    happy, neutral, posts = (frame[c].to_numpy(np.int64) for c in ("happy", "neutral", "posts"))
    total = happy * HAPPY_WEIGHT + neutral * NEUTRAL_WEIGHT
    starts = np.array(cut_days(posts, total, happy * HAPPY_WEIGHT**2 + neutral * NEUTRAL_WEIGHT**2))
    counted = np.add.reduceat(posts, starts)
    return pd.DataFrame({"canton": frame["canton"].iloc[0], "period": np.arange(1, len(starts) + 1, dtype=np.int32),
                         "first_day": frame["day"].to_numpy()[starts], "last_day": frame["day"].to_numpy()[np.r_[starts[1:], len(frame)] - 1],
                         "posts": counted, "score": np.add.reduceat(total, starts) / counted})


def mood_shift_periods(timeline: DataFrame) -> DataFrame:
    """Each region's periods of steady mood: ``canton, period, first_day, last_day, posts, score``.

    The cut with the least spread within periods holds, where every further period must save
    more than chance would.  A region without a shift has one period.
    """
    label = F.col("label")
    daily = (timeline.where(label.isNotNull() & F.col("canton").isNotNull() & F.col("day").isNotNull())
             .groupBy("canton", "day").agg(F.count(F.lit(1)).alias("posts"), F.count_if(label == POSITIVE).alias("happy"),
                                           F.count_if(label == NEUTRAL).alias("neutral")))
    return daily.groupBy("canton").applyInPandas(
        _periods, "canton string, period int, first_day date, last_day date, posts long, score double")
