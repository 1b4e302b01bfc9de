"""Nightly prices compared: with the listings a guest could book instead, and over the year.

Both reports first reduce the nights to counts, per price or per month and weekday.  What
one task then orders or sums is bounded by the number of different prices or by the span
of the calendar, not by the number of listings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = ["neighborhood", "room_type", "accommodates"]
INDEX_SCHEMA = "kind string, period string, nights bigint, price_ratio double"


def offers(calendar: DataFrame) -> DataFrame:
    """Nights that are available in all their rows and have a price: ``listing_id``, ``date``, least ``price``."""
    nights = calendar.groupBy("listing_id", "date").agg(
        F.bool_and(F.coalesce("available", F.lit(False))).alias("_open"), F.min("price").alias("price")
    )
    return nights.where("_open AND price IS NOT NULL").drop("_open")


def market_price_position(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each offer's price among those of other listings of its segment on the same night.

    A segment is a neighborhood, room type and number of guests; nulls equal each other.
    All offers of a segment and night at one price have the same rivals' prices: everyone's,
    less that price once.  So the counts and the median are found once for each price.
    """
    segments = listings.select(F.col("id").alias("listing_id"), *SEGMENT).distinct()
    offered = offers(calendar).join(segments, "listing_id")
    market = ["date", *SEGMENT]
    whole = Window.partitionBy(*market)
    so_far = whole.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = offered.groupBy(*market, "price").agg(F.count("*").alias("_same"))
    prices = prices.withColumns({"_upto": F.sum("_same").over(so_far), "_all": F.sum("_same").over(whole)})

    def at(place: Column) -> Column:
        """The price at a place, counted from 1, among all prices in order."""
        here = (F.col("_upto") - F.col("_same") < place) & (place <= F.col("_upto"))
        return F.max(F.when(here, F.col("price"))).over(whole)

    half = F.floor(F.col("_all") / 2)
    prices = prices.withColumns({"_half": half, "_p0": at(half), "_p1": at(half + 1), "_p2": at(half + 2)})

    def rival(place: Column, here: Column, after: Column) -> Column:
        # The own price is taken out at its last place; what follows moves up by one.
        return F.when(place < F.col("_upto"), here).otherwise(after)

    lower = rival(F.col("_half"), F.col("_p0"), F.col("_p1"))
    upper = F.when(F.col("_all") % 2 == 0, lower).otherwise(rival(F.col("_half") + 1, F.col("_p1"), F.col("_p2")))
    known = prices.select(
        *[F.col(c).alias(f"_{c}") for c in [*market, "price"]], (F.col("_all") - 1).alias("rivals"),
        (F.col("_upto") - F.col("_same")).alias("cheaper_rivals"),
        F.when(F.col("_all") > 1, (lower + upper) / 2).alias("median_rival_price"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*market, "price"]]
    return offered.join(known, same).select(
        "listing_id", "date", *SEGMENT, "price", "rivals", "cheaper_rivals", "median_rival_price"
    )


def seasonal_price_index(calendar: DataFrame) -> DataFrame:
    """Price levels of months and weekdays for the same listings, as ratios to the first month and Monday.

    They come from the least-squares fit of the logarithm of the price by a listing, a
    month and a weekday effect.  The listing effects are removed on Spark, which leaves
    normal equations with one row per month and weekday; only those reach the driver.
    """
    priced = calendar.where("price > 0 AND price < double('inf')").distinct()
    cells = priced.groupBy(
        "listing_id", F.date_format("date", "yyyy-MM").alias("month"), F.weekday("date").cast("string").alias("weekday")
    ).agg(F.count("*").alias("n"), F.sum(F.ln("price")).alias("total"))
    listing = Window.partitionBy("listing_id")
    cells = cells.withColumns({"_n": F.sum("n").over(listing), "_mean": F.sum("total").over(listing) / F.sum("n").over(listing)})
    cells = cells.withColumn("above", F.col("total") - F.col("n") * F.col("_mean"))

    # How often periods share a night, less how often they would if each listing spread its nights evenly.
    periods = cells.withColumn("period", F.explode(F.array("month", "weekday")))
    held = periods.groupBy("listing_id", "period").agg(
        F.sum("n").alias("n"), F.sum("above").alias("above"), F.first("_n").alias("_n")
    )
    own = held.groupBy("period").agg(F.sum("n").alias("nights"), F.sum("above").alias("above")).collect()
    shared = cells.groupBy("month", "weekday").agg(F.sum("n").alias("n")).collect()
    lists = held.groupBy("listing_id").agg(F.collect_list(F.struct("period", "n", "_n")).alias("all"))
    pairs = lists.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    expected = pairs.groupBy(F.col("a.period").alias("a"), F.col("b.period").alias("b")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("a._n")).alias("n")
    ).collect()
    # Neighbouring cells of a listing say which effects its rows can tell apart.
    in_order = listing.orderBy("month", "weekday")
    steps = cells.select(
        "month", "weekday", F.lag("month").over(in_order).alias("month_before"),
        F.lag("weekday").over(in_order).alias("weekday_before"),
    ).where("month_before IS NOT NULL").distinct().collect()

    names = sorted((row["period"] for row in own), key=lambda p: (len(p), p))
    place = {name: i for i, name in enumerate(names)}
    normal, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for row in own:
        normal[place[row["period"]], place[row["period"]]] += row["nights"]
        right[place[row["period"]]] = row["above"]
    for row in shared:
        a, b = place[row["month"]], place[row["weekday"]]
        normal[a, b] += row["n"]
        normal[b, a] += row["n"]
    for row in expected:
        normal[place[row["a"]], place[row["b"]]] -= row["n"]
    told_apart = np.zeros((len(names), len(names)))
    for row in steps:
        step = np.zeros(len(names))
        for name, sign in zip(row, (1, 1, -1, -1)):
            step[place[name]] += sign
        told_apart += np.outer(step, step)
    effects, free = _solved(normal, right, told_apart)

    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    nights = {row["period"]: row["nights"] for row in own}
    first_month = next((name for name in names if len(name) > 1), None)
    out = []
    for name in names:
        is_day = len(name) == 1
        base = place.get("0" if is_day else first_month)
        known = base is not None and np.allclose(free[place[name]], free[base], atol=1e-6)
        ratio = float(np.exp(effects[place[name]] - effects[base])) if known else None
        out.append(("weekday" if is_day else "month", days[int(name)] if is_day else name, nights[name], ratio))
    return calendar.sparkSession.createDataFrame(out, INDEX_SCHEMA)


def _solved(normal: np.ndarray, right: np.ndarray, told_apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A solution of the normal equations, and the directions in which it is free."""
    if not len(right):
        return right, normal
    sizes, axes = np.linalg.eigh(told_apart)
    fixed = sizes > 1e-9 * max(sizes[-1], 1)
    known = axes[:, fixed]
    return known @ np.linalg.solve(known.T @ normal @ known, known.T @ right), axes[:, ~fixed]
