"""Reports over the calendar, the change log, the review events and the fact.

Roll-ups group with partial (map-side) aggregation, so a skewed group key
(a big neighborhood, a property manager with many listings) is reduced in
every map task before the shuffle.  Per-listing windows run over one row
per distinct day, which bounds them by the calendar span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions import text
from nightledger.functions.conversions import is_booked, utc_date, utc_midnight

_MICROS_PER_HOUR = 3_600_000_000


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Runs of missing nights strictly inside each listing's calendar span.

    Output: ``listing_id``, ``gap_start``, ``gap_end``, ``missing_nights``.
    """
    days = calendar.select("listing_id", "date").where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("listing_id").orderBy("date")
    prev = days.withColumn("_prev", F.lag("date").over(w))
    gaps = prev.where(F.datediff("date", "_prev") > 1)
    return gaps.select(
        "listing_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("long").alias("missing_nights"),
    )


def reservation_stays(calendar: DataFrame) -> DataFrame:
    """Booked nights grouped into stays by listing and reservation code.

    A night is booked by the rule that revenue follows, so ``null`` and the empty text
    are codes like any other.
    Repeated rows count once: nights are distinct dates and revenue sums the
    distinct (date, price) pairs with a price.
    """
    booked = calendar.where(is_booked("reservation_id"))
    pairs = booked.select("listing_id", "reservation_id", "date", "price").distinct()
    per_night = pairs.groupBy("listing_id", "reservation_id", "date").agg(F.sum("price").alias("_rev"))
    return per_night.groupBy("listing_id", "reservation_id").agg(
        F.min("date").alias("first_night"),
        F.max("date").alias("last_night"),
        F.count(F.lit(1)).alias("nights"),
        F.sum("_rev").alias("revenue"),
    )


def stay_length_distribution(calendar: DataFrame) -> DataFrame:
    """Stays and their revenue per month of the first night and stay length in nights.

    Stays are those of ``reservation_stays``; a stay belongs to the month of
    its first night.
    """
    stays = reservation_stays(calendar)
    return stays.groupBy(F.trunc("first_night", "month").alias("month"), "nights").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("revenue").alias("revenue")
    )


def _booked_count() -> F.Column:
    return F.count_if(is_booked("reservation_id"))


def _revenue_sum() -> F.Column:
    return F.coalesce(F.sum("revenue"), F.lit(0.0))


def listing_month_occupancy_revenue(fact: DataFrame) -> DataFrame:
    """Nights, booked nights, occupancy and revenue per listing and month."""
    return (
        fact.groupBy("listing_id", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("nights"), _booked_count().alias("booked_nights"), _revenue_sum().alias("revenue"))
        .select("listing_id", "month", "nights", "booked_nights",
                (F.col("booked_nights") / F.col("nights")).alias("occupancy"), "revenue")
    )


def neighborhood_day_summary(fact: DataFrame) -> DataFrame:
    """Supply, bookings, revenue and mean price per neighborhood (exact text) and night."""
    return fact.groupBy("neighborhood", "date").agg(
        F.count_distinct("listing_id").alias("listings"),
        _booked_count().alias("booked_nights"),
        _revenue_sum().alias("revenue"),
        F.avg("nightly_price").alias("avg_nightly_price"),
    )


def host_revenue_summary(fact: DataFrame) -> DataFrame:
    """Listings, nights, booked nights and revenue per host over the whole fact."""
    return fact.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("nights"),
        _booked_count().alias("booked_nights"),
        _revenue_sum().alias("revenue"),
    )


def host_portfolio_daily(fact: DataFrame) -> DataFrame:
    """Per host and night: listings offered, nights booked and revenue.

    Repeated fact rows of a night count once, with the greatest revenue.  A property manager with many listings is one group key per night, so
    the map-side partial aggregation reduces it before the shuffle.
    """
    nights = fact.groupBy("host_id", "date", "listing_id").agg(
        F.max(is_booked("reservation_id").cast("int")).alias("booked"), F.max("revenue").alias("revenue")
    )
    return nights.groupBy("host_id", "date").agg(
        F.count("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("nights"),
        F.sum("booked").alias("booked_nights"),
        _revenue_sum().alias("revenue"),
    )


def amenity_flag_revenue_summary(fact: DataFrame) -> DataFrame:
    """Nights and revenue per amenity flag and flag value (true, false or NULL).

    The ten flags are unpivoted into (flag, value) rows and grouped once.
    """
    flags = [name for name, _ in text.AMENITY_FLAGS]
    long = fact.select(
        "revenue",
        F.explode(F.array(*[F.struct(F.lit(n).alias("flag"), F.col(n).alias("flag_value")) for n in flags])).alias("f"),
    ).select("f.flag", "f.flag_value", "revenue")
    return (
        long.groupBy("flag", "flag_value")
        .agg(F.count(F.lit(1)).alias("nights"), _revenue_sum().alias("revenue"))
        .select("flag", "flag_value", "nights", "revenue",
                (F.col("revenue") / F.col("nights")).alias("revenue_per_night"))
    )


def amenity_validity_ranges(changes: DataFrame) -> DataFrame:
    """Each change-log row as a validity range: ``valid_from`` is its instant,
    ``valid_to`` the listing's next greater instant (NULL for the current list).

    The next instant is found in two bounded steps instead of one window over
    a listing's whole history: within each (listing, UTC day) among that day's
    distinct instants, and across days over one row per (listing, day).
    """
    dated = changes.where(F.col("change_at").isNotNull()).withColumn("_day", utc_date("change_at"))
    instants = dated.select("listing_id", "_day", "change_at").distinct()
    within = instants.withColumn(
        "_next_same_day",
        F.lead("change_at").over(Window.partitionBy("listing_id", "_day").orderBy("change_at")),
    )
    firsts = instants.groupBy("listing_id", "_day").agg(F.min("change_at").alias("_first"))
    next_day = firsts.withColumn(
        "_next_day_first", F.lead("_first").over(Window.partitionBy("listing_id").orderBy("_day"))
    ).select("listing_id", "_day", "_next_day_first")
    nxt = within.join(next_day, on=["listing_id", "_day"], how="inner").select(
        "listing_id", "change_at", F.coalesce("_next_same_day", "_next_day_first").alias("valid_to")
    )
    return (
        dated.join(nxt, on=["listing_id", "change_at"], how="inner")
        .select(
            "listing_id", "amenities_json", F.col("change_at").alias("valid_from"), "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def listing_review_reconciliation(listings: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Stated review count and rating of each raw listing row against the review events.

    The stated rating is the raw value as delivered; counts are combined per
    listing on the map side, so a heavily reviewed listing costs one row per
    map task before the join.
    """
    counted = stg_reviews.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("counted_reviews"), F.avg("review_score").alias("mean_score")
    )
    return (
        listings.select(
            F.col("id").alias("listing_id"), F.col("number_of_reviews").alias("stated_reviews"),
            F.col("review_scores_rating").alias("stated_rating"),
        )
        .join(counted, on="listing_id", how="left")
        .select(
            "listing_id", "stated_reviews", "stated_rating",
            F.coalesce("counted_reviews", F.lit(0)).cast("long").alias("counted_reviews"),
            "mean_score",
            (F.coalesce("counted_reviews", F.lit(0)) - F.col("stated_reviews")).cast("long").alias("count_gap"),
        )
    )


def source_freshness(
    reviews: DataFrame, changes: DataFrame, updates: DataFrame, as_of: dt.datetime, max_age_hours: float = 24.0
) -> DataFrame:
    """Latest time of each time-stamped source against a run time.

    ``age_hours`` is negative for times after ``as_of``; a source is
    ``fresh`` when its age is at most ``max_age_hours``.
    """
    as_of_lit = F.lit(as_of).cast("timestamp")
    parts = [
        reviews.agg(F.max(utc_midnight("review_date")).alias("latest_at")).select(F.lit("generated_reviews").alias("relation"), "latest_at"),
        changes.agg(F.max("change_at").alias("latest_at")).select(F.lit("amenities_changelog").alias("relation"), "latest_at"),
        updates.agg(F.max("loaded_at").alias("latest_at")).select(F.lit("calendar_updates").alias("relation"), "latest_at"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    age = (F.unix_micros(as_of_lit) - F.unix_micros("latest_at")) / F.lit(_MICROS_PER_HOUR)
    return out.select(
        "relation", "latest_at", age.alias("age_hours"),
        F.when(age <= max_age_hours, F.lit("fresh")).otherwise(F.lit("stale")).alias("status"),
    )


def approx_price_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile nightly price per neighborhood and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the groups
    are combined on the map side; the rank error is at most ``n / accuracy``.
    """
    priced = fact.where(F.col("nightly_price").isNotNull())
    return (
        priced.groupBy("neighborhood", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("nights"),
            F.percentile_approx("nightly_price", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("neighborhood", "month", "nights", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_booked_listings(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct booked listings per neighborhood and month (HyperLogLog++)."""
    return (
        fact.where(is_booked("reservation_id"))
        .groupBy("neighborhood", F.trunc("date", "month").alias("month"))
        .agg(F.approx_count_distinct("listing_id", rsd).alias("booked_listings"))
    )


def top_reviewed_listings(stg_reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` listings with the most review events, ranked.

    Counts are exact: per-listing counts are combined on the map side, so
    even a listing holding a large share of all reviews costs one row per
    map task, and the top ``k`` are then taken with a distributed top-k.
    Exact counts satisfy any heavy-hitter error bound.
    """
    counts = stg_reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("review_rows"))
    top = counts.orderBy(F.col("review_rows").desc(), F.col("listing_id")).limit(k)
    # At most k rows reach this window, so one partition is enough.
    w = Window.orderBy(F.col("review_rows").desc(), F.col("listing_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "listing_id", "review_rows")


def calendar_change_events(calendar: DataFrame, updates: DataFrame) -> DataFrame:
    """What each delivered version of a night changed against the version before it.

    The version before a delivery is the previous delivery of the same night
    or, for the first one, the scraped calendar row (the greatest, when the
    scrape holds several different rows for the night).  ``change`` is
    ``new_night`` (no earlier version), ``booked``, ``freed``, ``rebooked``
    (another reservation code), ``repriced``, ``new_terms`` (availability or stay
    limits) or ``unchanged``; a booking
    follows the revenue rule (non-NULL and not the text ``NULL``).

    The window runs per night over its versions, so it is bounded by the
    number of deliveries, however many nights a listing has.
    """
    night = ["listing_id", "date"]
    terms = F.struct("available", "minimum_nights", "maximum_nights").alias("_terms")
    scraped = calendar.select(
        *night, F.lit(None).cast("timestamp").alias("loaded_at"), "reservation_id", "price", terms, F.lit(0).alias("_order")
    )
    delivered = updates.select(*night, "loaded_at", "reservation_id", "price", terms, F.lit(1).alias("_order"))
    versions = scraped.unionByName(delivered)
    # Scraped rows sort first, the greatest (reservation, price) last, so the
    # first delivery's previous row is the greatest scraped one; one shuffle
    # by night feeds the window, with no aggregate before it.
    w = Window.partitionBy(*night).orderBy(
        "_order", "loaded_at", F.col("reservation_id").asc_nulls_first(), F.col("price").asc_nulls_first(), "_terms"
    )
    booked = is_booked("reservation_id")
    prev_rid = F.lag("reservation_id").over(w)
    prev_price = F.lag("price").over(w)
    prev_booked = F.lag(booked).over(w)
    has_prev = F.lag("_order").over(w).isNotNull()
    steps = versions.select(
        *night, "loaded_at", "_order",
        F.when(has_prev, prev_price).alias("previous_price"), "price",
        F.when(has_prev, prev_booked).alias("was_booked"), booked.alias("is_booked"),
        F.when(has_prev, prev_rid).alias("previous_reservation_id"), "reservation_id",
        has_prev.alias("_has_prev"), F.lag("_terms").over(w).eqNullSafe(F.col("_terms")).alias("_same_terms"),
    )
    change = (
        F.when(~F.col("_has_prev"), F.lit("new_night"))
        .when(~F.col("was_booked") & F.col("is_booked"), F.lit("booked"))
        .when(F.col("was_booked") & ~F.col("is_booked"), F.lit("freed"))
        .when(F.col("was_booked") & F.col("is_booked")
              & ~F.col("previous_reservation_id").eqNullSafe(F.col("reservation_id")), F.lit("rebooked"))
        .when(~F.col("previous_price").eqNullSafe(F.col("price")), F.lit("repriced"))
        .when(~F.col("_same_terms"), F.lit("new_terms"))
        .otherwise(F.lit("unchanged"))
    )
    return steps.where(F.col("_order") == 1).select(
        *night, "loaded_at", "previous_price", "price", "was_booked", "is_booked", change.alias("change")
    )


def marketplace_metrics(fact: DataFrame) -> DataFrame:
    """Occupancy, daily rate and revenue for every subset of month, neighborhood, property and room type.

    The fact is reduced to one row per listing, month and combination first, so only those
    few rows are dealt to the sixteen subsets.
    """
    dimensions = ["month", "neighborhood", "property_type", "room_type"]
    rate = F.when(is_booked("reservation_id"), F.col("revenue"))
    listings = fact.withColumn("month", F.trunc("date", "month")).groupBy(*dimensions, "listing_id").agg(
        F.count(F.lit(1)).alias("nights"), _booked_count().alias("booked_nights"), _revenue_sum().alias("revenue"),
        F.sum(rate).alias("_rates"), F.count(rate).alias("_rated"),
    )
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    totals = listings.cube(*dimensions).agg(
        names.alias("grouped_by"), F.count_distinct("listing_id").alias("listings"),
        *[F.sum(c).alias(c) for c in ("nights", "booked_nights", "revenue", "_rates", "_rated")],
    )
    return totals.where("nights > 0").select(
        "grouped_by", *dimensions, "listings", "nights", "booked_nights", "revenue",
        (F.col("booked_nights") / F.col("nights")).alias("occupancy"),
        F.try_divide("_rates", "_rated").alias("average_daily_rate"),
        (F.col("revenue") / F.col("nights")).alias("revenue_per_night"),
    )
