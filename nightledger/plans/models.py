"""Intermediate and mart models: daily amenities, daily reviews, the enriched
calendar and the listing-night fact.

All three intermediate models derive from one *night state*: for each
distinct (listing_id, date) of the calendar, the review count and mean to
date and the latest amenity change day, computed by a single sweep
(``operators.temporal.sweep``):

* one pre-aggregation over the union of calendar nights, review events and
  change days (one shuffle instead of three);
* one window per listing, bounded by the listing's distinct days.

For the daily models, amenity payloads are fetched back by (listing, change
day).  The enriched calendar sends its nights and the amenity flags through the
sweep instead, so they are shuffled once, by listing.  Listing attributes are
parsed on the listings side and joined last: they are most of a row's width,
and by then the nights already lie partitioned by listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions import text
from nightledger.functions.conversions import booked_revenue
from nightledger.operators import temporal
from nightledger.schemas import ENRICHED_COLUMNS, FACT_COLUMNS

NIGHT = ["listing_id", "date"]

# Listing attributes the enriched calendar carries, in its order.
LISTING_ATTRIBUTES = [
    "listing_id", "listing_name", "host_id", "host_name", "host_since", "neighborhood",
    "property_type", "room_type", "accommodates", "bedrooms", "beds",
    "host_verifications", "bathrooms_text", "number_of_reviews",
]

AMENITY_FLAG_NAMES = [name for name, _ in text.AMENITY_FLAGS]
VERIFICATION_FLAG_NAMES = [name for name, _ in text.VERIFICATION_FLAGS]


def project_listing_attributes(stg_listings: DataFrame) -> DataFrame:
    """The fourteen staged listing attributes the enriched calendar uses."""
    return stg_listings.select(*LISTING_ATTRIBUTES)


def listing_features(stg_listings: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Listing attributes with bathrooms and verification flags parsed.

    Parsing happens here, on the small side, once per listing row instead
    of once per night.  ``extra_columns`` carries further staged listing
    columns along (after the standard ones).
    """
    extra = [c for c in (extra_columns or []) if c not in LISTING_ATTRIBUTES]
    attrs = stg_listings.select(*LISTING_ATTRIBUTES, *extra)
    return attrs.select(
        "listing_id", "listing_name", "host_id", "host_name", "host_since", "neighborhood",
        "property_type", "room_type", "accommodates", "bedrooms", "beds",
        text.bathroom_count("bathrooms_text").alias("bathrooms"),
        text.bathroom_type("bathrooms_text").alias("bathroom_type"),
        *[c.alias(n) for n, c in text.verification_flags("host_verifications").items()],
        "number_of_reviews",
        *extra,
    )


def night_state(
    stg_calendar: DataFrame, stg_reviews: DataFrame | None, stg_changes: DataFrame, few_listings: bool = False,
    keep: list[str] | None = None, ties: str = "all",
) -> DataFrame:
    """One row per distinct calendar night: ``listing_id``, ``date``,
    ``review_count``, ``avg_review_score`` (mean of all the listing's scored,
    dated reviews on or before the night) and ``last_change_date``.

    ``few_listings`` says the calendar covers a small part of the listings
    (a rebuild of delivered nights), so events of other listings are dropped
    right after their pre-aggregation.  Without reviews the mean is NULL, for callers that
    do not use it: the reviews are the largest source.

    ``keep`` names further calendar columns to keep.  There is then a row for every calendar
    row and amenity row in force, with the amenity flags; ``ties`` says which changes of one
    day apply.
    """
    changes = temporal.ChangeEvents(stg_changes, "change_at", "amenities_json")
    if keep is not None:
        changes = temporal.ChangeEvents(
            changes_with_flags(stg_changes), "change_at", "amenities_json", tuple(AMENITY_FLAG_NAMES), ties
        )
    reviews = temporal.ValueEvents(stg_reviews, "review_date", "review_score") if stg_reviews is not None else None
    state = temporal.sweep(
        stg_calendar, ["listing_id"], "date", values=reviews, changes=changes,
        spine_keys_only=few_listings and reviews is not None, keep=keep,
    )
    if reviews is None:
        return state.withColumn("avg_review_score", F.lit(None).cast("double"))
    return state.withColumnsRenamed({"value_count": "review_count", "value_mean": "avg_review_score"})


def changes_with_flags(stg_changes: DataFrame) -> DataFrame:
    """Change rows with their ten amenity flags, parsed once per change row."""
    return stg_changes.select(
        "listing_id", "change_at", "amenities_json",
        *[c.alias(n) for n, c in text.amenity_flags("amenities_json").items()],
    )


def amenities_daily_from_state(state: DataFrame, stg_changes: DataFrame, ties: str = "all") -> DataFrame:
    """The amenity list in force on each night of a night state, with its flags."""
    rows = temporal.join_latest_payload(
        state.select("listing_id", "date", "last_change_date"),
        changes_with_flags(stg_changes), ["listing_id"], "change_at", "amenities_json", ties,
        carry=["amenities_json", *AMENITY_FLAG_NAMES],
    )
    return rows.select("listing_id", "date", "amenities_json", *AMENITY_FLAG_NAMES)


def amenities_daily(stg_calendar: DataFrame, stg_changes: DataFrame, ties: str = "all") -> DataFrame:
    """The amenity list in force on each listing-night, with its ten flags.

    Before a listing's first change the list and all flags are NULL; a
    change with a NULL list resets the state; with ``ties="all"`` two
    changes on one day both apply and repeat the night.
    """
    spine = stg_calendar.select(*NIGHT)
    days = temporal.latest_change_day(spine, stg_changes, ["listing_id"], "date", "change_at")
    return amenities_daily_from_state(days, stg_changes, ties)


def reviews_daily_from_state(state: DataFrame) -> DataFrame:
    """``listing_id``, ``date``, ``avg_review_score`` of a night state."""
    return state.select("listing_id", "date", "avg_review_score")


def reviews_daily(stg_calendar: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """The mean review score to date for each distinct listing-night."""
    spine = stg_calendar.select(*NIGHT)
    return temporal.cumulative_mean(
        spine, stg_reviews, ["listing_id"], "date", "review_date", "review_score",
        count_name="review_count", mean_name="avg_review_score",
    ).select("listing_id", "date", "avg_review_score")


def night_conditions(state: DataFrame, stg_changes: DataFrame, ties: str = "all") -> DataFrame:
    """Per distinct night of a night state: the amenity flags (one row per amenity
    row in force) and the review mean to date."""
    # Only the flags travel with the nights; the list text itself is not needed here.
    rows = temporal.join_latest_payload(
        state, changes_with_flags(stg_changes), ["listing_id"], "change_at", "amenities_json", ties,
        carry=AMENITY_FLAG_NAMES,
    )
    return rows.select("listing_id", "date", *AMENITY_FLAG_NAMES, "avg_review_score")


def enriched_from_conditions(
    stg_calendar: DataFrame,
    conditions: DataFrame,
    stg_listings: DataFrame,
    extra_listing_columns: list[str] | None = None,
) -> DataFrame:
    """The enriched calendar from the conditions of its nights (``night_conditions``).

    The wide listing attributes come last, so the joins before them move narrow rows, and
    the nights of a listing leave this join side by side, where their equal attributes
    compress well in whatever shuffle or file comes next.
    """
    extra = [c for c in (extra_listing_columns or []) if c not in ENRICHED_COLUMNS]
    nights = stg_calendar.join(conditions, on=NIGHT, how="inner")
    return _with_listings(nights, stg_listings, extra)


def _with_listings(nights: DataFrame, stg_listings: DataFrame, extra: list[str]) -> DataFrame:
    # A merge join sorts the nights by listing, which a broadcast of the listings would not.
    features = listing_features(stg_listings, extra).hint("merge")
    return nights.join(features, on="listing_id", how="inner").select(*ENRICHED_COLUMNS, *extra)


def enriched_from_state(
    stg_calendar: DataFrame,
    state: DataFrame,
    stg_listings: DataFrame,
    stg_changes: DataFrame,
    ties: str = "all",
    extra_listing_columns: list[str] | None = None,
) -> DataFrame:
    """The enriched calendar from a precomputed night state."""
    conditions = night_conditions(state, stg_changes, ties)
    return enriched_from_conditions(stg_calendar, conditions, stg_listings, extra_listing_columns)


def listing_calendar_enriched(
    stg_calendar: DataFrame,
    stg_listings: DataFrame,
    stg_reviews: DataFrame | None,
    stg_changes: DataFrame,
    ties: str = "all",
    extra_listing_columns: list[str] | None = None,
    few_listings: bool = False,
) -> DataFrame:
    """Calendar nights with current listing attributes, parsed bathrooms,
    verification flags, the amenities in force and the review mean to date.

    One row per calendar row, per listings row with the same id (inner, so
    nights of unlisted ids vanish and a repeated listing repeats the night),
    per amenity row in force that night.
    """
    extra = [c for c in (extra_listing_columns or []) if c not in ENRICHED_COLUMNS]
    values = [c for c in stg_calendar.columns if c not in NIGHT]
    # The calendar's columns and the flags travel through the sweep, partitioned by listing as the last join needs.
    nights = night_state(stg_calendar.where("date IS NOT NULL"), stg_reviews, stg_changes, few_listings, values, ties)
    return _with_listings(nights, stg_listings, extra)


def fact_from_enriched(enriched: DataFrame) -> DataFrame:
    """The fact's column order plus booked revenue (extra columns go last)."""
    extra = [c for c in enriched.columns if c not in ENRICHED_COLUMNS]
    return enriched.withColumn(
        "revenue", booked_revenue("reservation_id", "nightly_price")
    ).select(*FACT_COLUMNS, *extra)


def listing_day_fact(
    stg_calendar: DataFrame,
    stg_listings: DataFrame,
    stg_reviews: DataFrame | None,
    stg_changes: DataFrame,
    ties: str = "all",
    extra_listing_columns: list[str] | None = None,
    few_listings: bool = False,
) -> DataFrame:
    """Every listing-night with listing attributes, parsed bathrooms,
    verification and amenity flags, booked revenue and the review mean to date."""
    return fact_from_enriched(
        listing_calendar_enriched(
            stg_calendar, stg_listings, stg_reviews, stg_changes, ties, extra_listing_columns, few_listings
        )
    )
