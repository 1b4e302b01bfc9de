"""How bookings, review scores and revenue change: after deliveries, within months, with amenities.

Effects over time are written as signed changes that running or plain sums add up, so
no report rebuilds the calendar for each delivery or joins a night to a window of others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions import text
from nightledger.functions.conversions import booked_revenue, is_booked, utc_date
from nightledger.plans import models

NIGHT = ["listing_id", "date"]
# Exact sums: what one delivery adds and another takes away leaves no rounding error.
MONEY = "decimal(38,10)"
WINDOW_DAYS = 30


def booking_pace(calendar: DataFrame, updates: DataFrame) -> DataFrame:
    """Nights and revenue on the books per month after each delivery, and the nights it gained.

    A delivery is a UTC day of ``loaded_at``; the latest version of a night wins.  Each
    version of a night counts by what it changes against the one before it, and the changes
    up to a delivery add up to the calendar as it stood then.
    """
    revenue = F.when(is_booked("reservation_id"), F.col("price")).cast(MONEY)
    # Rows of one night that repeat a price count it once.
    prices = calendar.groupBy(*NIGHT, "price").agg(F.max(is_booked("reservation_id")).alias("_booked"))
    scraped = prices.groupBy(*NIGHT).agg(
        F.max("_booked").cast("int").alias("booked"),
        F.coalesce(F.sum(F.when(F.col("_booked"), F.col("price")).cast(MONEY)), F.lit(0)).cast(MONEY).alias("revenue"),
    ).withColumn("delivered_on", F.lit(None).cast("date"))
    latest = F.max_by(F.struct(is_booked("reservation_id").cast("int").alias("booked"), revenue.alias("revenue")), "loaded_at")
    delivered = updates.groupBy(*NIGHT, utc_date("loaded_at").alias("delivered_on")).agg(latest.alias("_v")).select(
        *NIGHT, "_v.booked", F.coalesce("_v.revenue", F.lit(0)).cast(MONEY).alias("revenue"), "delivered_on"
    )
    versions = Window.partitionBy(*NIGHT).orderBy(F.col("delivered_on").asc_nulls_first())

    def change(col: str) -> Column:
        return F.col(col) - F.lag(col, 1, 0).over(versions)

    changes = scraped.unionByName(delivered).select(
        F.trunc("date", "month").alias("month"), "delivered_on", change("booked").alias("booked"), change("revenue").alias("revenue")
    ).groupBy("month", "delivered_on").agg(F.sum("booked").alias("booked"), F.sum("revenue").cast(MONEY).alias("revenue"))
    # From here on there is one row per month and delivery.
    deliveries = updates.select(utc_date("loaded_at").alias("delivery")).distinct()
    so_far = F.col("delivered_on").isNull() | (F.col("delivered_on") <= F.col("delivery"))
    own = F.when(F.col("delivered_on") == F.col("delivery"), F.col("booked"))
    return deliveries.join(changes, so_far).groupBy("delivery", "month").agg(
        F.sum("booked").alias("booked_nights"), F.sum("revenue").cast("double").alias("revenue"),
        F.coalesce(F.sum(own), F.lit(0)).alias("pickup_nights"),
    ).withColumnRenamed("delivery", "delivered_on")


def review_score_drift(calendar: DataFrame, reviews: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Listings and months in which the review mean to date moves by more than ``threshold``.

    ``calendar`` and ``reviews`` are the staged models.  A move within 1e-9 of the threshold
    does not exceed it.
    """
    nights = models.reviews_daily(calendar, reviews).where("avg_review_score IS NOT NULL")
    months = nights.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.min_by("avg_review_score", "date").alias("first_score"),
        F.max_by("avg_review_score", "date").alias("last_score"),
        F.min("avg_review_score").alias("lowest_score"),
        F.max("avg_review_score").alias("highest_score"),
    )
    return months.where(F.col("highest_score") - F.col("lowest_score") > threshold + 1e-9)


def amenity_gain_effect(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Occupancy and revenue in the 30 days before and after listings gain each amenity.

    ``calendar`` has the raw calendar's columns, ``changes`` is the staged change log.  A
    gain is a night whose flag is true where the listing's calendar night before it has
    false.  Every gain puts marks on the days where its two windows begin and end; their
    running sum tells how many windows cover a night, which then counts that many times.
    """
    flags = [name for name, _ in text.AMENITY_FLAGS]
    price = booked_revenue("reservation_id", "price")
    rows = calendar.distinct().groupBy(*NIGHT).agg(
        F.count("*").alias("rows"), F.count_if(is_booked("reservation_id")).alias("booked"),
        F.count(price).alias("priced"), F.coalesce(F.sum(price), F.lit(0.0)).alias("revenue"),
    )
    in_force = models.amenities_daily(calendar, changes, ties="latest")
    by_date = Window.partitionBy("listing_id").orderBy("date")
    gained = in_force.select(*NIGHT, *[(F.col(f) & ~F.lag(f).over(by_date)).alias(f) for f in flags])
    gained = gained.where(reduce(Column.__or__, [F.coalesce(f, F.lit(False)) for f in flags]))

    def marks(days: int, before: int, after: int) -> DataFrame:
        """What changes ``days`` after a gain: the number of windows before and after gains."""
        gains = {f: F.coalesce(F.col(f), F.lit(False)).cast("long") for f in flags}
        return gained.select(
            "listing_id", F.date_add("date", days).alias("date"),
            *[(g * before).alias(f"before_{f}") for f, g in gains.items()],
            *[(g * after).alias(f"after_{f}") for f, g in gains.items()],
            *[(g if days == 0 else F.lit(0).cast("long")).alias(f"gains_{f}") for f, g in gains.items()],
        )

    points = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [rows, marks(-WINDOW_DAYS, 1, 0), marks(0, -1, 1), marks(WINDOW_DAYS, 0, -1)],
    )
    windows = [f"{side}_{f}" for side in ("before", "after") for f in flags]
    measures = ["rows", "booked", "priced", "revenue"]
    days = points.groupBy(*NIGHT).agg(*[F.sum(c).alias(c) for c in [*measures, *windows, *[f"gains_{f}" for f in flags]]])
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = days.select(*measures, *[f"gains_{f}" for f in flags], *[F.sum(c).over(running).alias(c) for c in windows])
    long = covered.select(*measures, F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), *[F.coalesce(f"{part}_{f}", F.lit(0)).alias(part) for part in ("gains", "before", "after")])
        for f in flags
    ])).alias("f")).select(*measures, "f.*")

    def total(measure: str, side: str) -> Column:
        return F.coalesce(F.sum(F.col(measure) * F.col(side)), F.lit(0))

    sides = ("before", "after")
    return long.groupBy("flag").agg(
        F.sum("gains").alias("gains"),
        *[total("rows", s).alias(f"nights_{s}") for s in sides],
        *[F.try_divide(total("booked", s), total("rows", s)).alias(f"occupancy_{s}") for s in sides],
        *[F.try_divide(total("revenue", s), total("priced", s)).alias(f"revenue_per_night_{s}") for s in sides],
    )
