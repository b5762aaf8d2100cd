"""Sentiment labels, months and their display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Given sentiment text and the numeric label used everywhere (exact spelling).
SENTIMENT_LABELS = {"POSITIVE": 0.0, "NEUTRAL": 1.0, "NEGATIVE": 2.0}
POSITIVE, NEUTRAL, NEGATIVE = 0.0, 1.0, 2.0
LABELS = [POSITIVE, NEUTRAL, NEGATIVE]

# Display names of the labels, for charts.
LABEL_NAMES = {0.0: "Positive", 1.0: "Neutral", 2.0: "Negative"}

# Months of the year as they appear in dates, and their display names.
MONTHS = [f"{m:02d}" for m in range(1, 13)]
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]


def encode_sentiment(c: Column) -> Column:
    """0.0 / 1.0 / 2.0 for exactly POSITIVE / NEUTRAL / NEGATIVE, else null."""
    out = F.lit(None).cast("double")
    expr = None
    for text, label in SENTIMENT_LABELS.items():
        expr = (F.when(c == text, F.lit(label)) if expr is None
                else expr.when(c == text, F.lit(label)))
    return expr.otherwise(out).cast("double")


def extract_month(c: Column) -> Column:
    """Second '-'-separated field of a date text; the year is discarded.

    Null when the text is null or holds no '-' (epoch numbers, D/M/YYYY).
    """
    return F.get(F.split(c, "-"), 1)


def is_calendar_month(c: Column) -> Column:
    return c.isin(*MONTHS)


def label_name(c: Column) -> Column:
    out = None
    for label, name in LABEL_NAMES.items():
        out = F.when(c == label, F.lit(name)) if out is None else out.when(c == label, F.lit(name))
    return out


def month_name(c: Column) -> Column:
    index = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), c)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(index > 0, F.try_element_at(names, index.cast("int")))


def label_values() -> Column:
    """The three labels as an array literal, for building full grids."""
    return F.array(*[F.lit(x) for x in LABELS])


def month_values() -> Column:
    return F.array(*[F.lit(m) for m in MONTHS])
