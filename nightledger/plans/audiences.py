"""How many different listings were booked over any recent period, from daily summaries.

A summary is a HyperLogLog sketch of the listings booked in one neighborhood on one day.
Sketches combine without counting a listing twice, so a period needs only the summaries of
its days and never the fact.  As a union may cover a day twice, the last n days are the
union of two spans whose length is a power of two, and each such span is the union of two
half as long: a year takes nine unions for a day, not 365.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.conversions import is_booked

#: 2**14 registers: a standard error of 0.8 %, and exact counts while they are small.
LG_REGISTERS = 14


def daily_booked_listings(fact: DataFrame) -> DataFrame:
    """One row per neighborhood and day with a booked night: ``listings``, a mergeable sketch."""
    booked = fact.where(is_booked("reservation_id"))
    return booked.groupBy("neighborhood", "date").agg(F.hll_sketch_agg("listing_id", LG_REGISTERS).alias("listings"))


def _union(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def trailing_booked_listings(summaries: DataFrame, periods: list[int]) -> DataFrame:
    """Estimated listings booked in the last n days, as ``booked_<n>``, for every day.

    Each neighborhood has all days from its first summary to its last one.
    """
    spans = summaries.groupBy("neighborhood").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("neighborhood", F.explode(F.sequence("first", "last")).alias("date"))
    s, d = summaries.alias("s"), days.alias("d")
    same = F.col("s.neighborhood").eqNullSafe(F.col("d.neighborhood")) & (F.col("s.date") == F.col("d.date"))
    spread = d.join(s, same, "left").select("d.neighborhood", "d.date", F.col("listings").alias("_1"))
    by_day = Window.partitionBy("neighborhood").orderBy("date")
    length, lengths = 1, [1]
    while length * 2 <= max(periods):
        spread = spread.withColumn(f"_{length * 2}", _union(F.col(f"_{length}"), F.lag(f"_{length}", length).over(by_day)))
        length *= 2
        lengths.append(length)

    def estimate(n: int) -> Column:
        half = max(span for span in lengths if span <= n)
        whole = _union(F.col(f"_{half}"), F.lag(f"_{half}", n - half).over(by_day))
        return F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).alias(f"booked_{n}")

    return spread.select("neighborhood", "date", *[estimate(n) for n in periods])
