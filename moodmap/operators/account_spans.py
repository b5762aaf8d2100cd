"""Distinct accounts of any region and period, from stored summaries.

A summary (a HyperLogLog sketch) tells about how many different accounts it has seen and can be
merged with others, so a span of time is answered from its days without reading posts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each sketch has two to this power registers: an error of about one percent.
REGISTERS = 13


def account_summaries(timeline: DataFrame) -> DataFrame:
    """A sketch of the accounts for each region and day: ``canton, day, accounts``."""
    return (timeline.where("author IS NOT NULL AND canton IS NOT NULL AND day IS NOT NULL")
            .groupBy("canton", "day").agg(F.hll_sketch_agg("author", F.lit(REGISTERS)).alias("accounts")))


def accounts_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated accounts for every region and span of months: ``canton, from_month, to_month, est_accounts``.

    Days are merged to months first; a month then joins all spans that hold it.
    """
    monthly = (summaries.groupBy("canton", F.date_format("day", "yyyy-MM").alias("month"))
               .agg(F.hll_union_agg("accounts").alias("accounts")))
    months = sorted(r[0] for r in monthly.select("month").distinct().collect())  # bounded by the calendar
    known = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")
    spans = (monthly.withColumn("from_month", F.explode(F.filter(known, lambda m: m <= F.col("month"))))
             .withColumn("to_month", F.explode(F.filter(known, lambda m: m >= F.col("month")))))
    return (spans.groupBy("canton", "from_month", "to_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("est_accounts")))
