"""Declared schemas of the raw sources and the column order of the outputs.

The raw schemas are the types the loaders deliver; staging then renames and
casts (see ``plans.staging``).  Every field is nullable so that the data
checks can see bad rows instead of the reader rejecting them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("host_since", T.DateType()),
        T.StructField("host_location", T.StringType()),
        T.StructField("host_verifications", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("accommodates", T.LongType()),
        T.StructField("bathrooms_text", T.StringType()),
        T.StructField("bedrooms", T.LongType()),
        T.StructField("beds", T.LongType()),
        T.StructField("amenities", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("number_of_reviews", T.LongType()),
        T.StructField("first_review", T.DateType()),
        T.StructField("last_review", T.DateType()),
        T.StructField("review_scores_rating", T.DoubleType()),
    ]
)

CALENDAR_COLUMNS = [
    T.StructField("listing_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("available", T.BooleanType()),
    T.StructField("reservation_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("minimum_nights", T.LongType()),
    T.StructField("maximum_nights", T.LongType()),
]

LISTING_CALENDAR = T.StructType(list(CALENDAR_COLUMNS))

GENERATED_REVIEWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("review_score", T.LongType()),
        T.StructField("review_date", T.DateType()),
    ]
)

AMENITIES_CHANGELOG = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("change_at", T.TimestampType()),
        T.StructField("amenities", T.StringType()),
    ]
)

CALENDAR_UPDATES = T.StructType(
    list(CALENDAR_COLUMNS) + [T.StructField("loaded_at", T.TimestampType())]
)

SOURCES: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "listing_calendar": LISTING_CALENDAR,
    "generated_reviews": GENERATED_REVIEWS,
    "amenities_changelog": AMENITIES_CHANGELOG,
    "calendar_updates": CALENDAR_UPDATES,
}

# The four sources the daily build reads; calendar_updates feeds the merges.
CORE_SOURCES = ["listings", "listing_calendar", "generated_reviews", "amenities_changelog"]

# Column order of the listing-night fact table.
FACT_COLUMNS = [
    "listing_id", "listing_name", "date", "neighborhood", "host_id", "host_name",
    "host_since", "property_type", "room_type", "bedrooms", "beds", "accommodates",
    "bathrooms", "bathroom_type",
    "host_verified_email", "host_verified_phone", "host_verified_reviews",
    "host_verified_kba", "host_verified_government_id", "host_verified_identity_manual",
    "host_verified_identity_work_email", "host_verified_identity_facebook",
    "host_verified_identity_offline_government_id", "host_verified_identity_offline_jumio",
    "nightly_price", "is_available", "reservation_id", "revenue",
    "minimum_nights", "maximum_nights",
    "has_air_conditioning", "has_lockbox", "has_first_aid_kit", "has_essentials",
    "has_wifi", "has_hotwater", "has_kitchen", "has_cooking_basics", "has_bed_linens",
    "has_long_term_stay_allowed",
    "number_of_reviews", "avg_review_score",
]

# Column order of the enriched calendar (the fact without revenue, calendar first).
ENRICHED_COLUMNS = [
    "listing_id", "date", "is_available", "reservation_id", "nightly_price",
    "minimum_nights", "maximum_nights",
    "listing_name", "host_id", "host_name", "host_since", "neighborhood",
    "property_type", "room_type", "accommodates", "bedrooms", "beds",
    "bathrooms", "bathroom_type",
    "host_verified_email", "host_verified_phone", "host_verified_reviews",
    "host_verified_kba", "host_verified_government_id", "host_verified_identity_manual",
    "host_verified_identity_work_email", "host_verified_identity_facebook",
    "host_verified_identity_offline_government_id", "host_verified_identity_offline_jumio",
    "has_air_conditioning", "has_lockbox", "has_first_aid_kit", "has_essentials",
    "has_wifi", "has_hotwater", "has_kitchen", "has_cooking_basics", "has_bed_linens",
    "has_long_term_stay_allowed",
    "number_of_reviews", "avg_review_score",
]

FACT_KEYS = ["listing_id", "date"]
