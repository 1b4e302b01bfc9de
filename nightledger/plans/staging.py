"""Staging layer: typed, renamed views of the raw sources.

Each staged model renames the raw columns and applies strict casts (a value
that does not convert fails the job).  The only row filter in the whole
build is the one that drops reviews without an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger.functions.conversions import strict_cast

RATING = T.DecimalType(38, 9)

# (raw column, staged column, staged type or None to keep the raw value as is)
LISTINGS_COLUMNS: list[tuple[str, str, T.DataType | None]] = [
    ("id", "listing_id", T.LongType()),
    ("name", "listing_name", T.StringType()),
    ("host_id", "host_id", T.LongType()),
    ("host_name", "host_name", None),
    ("host_since", "host_since", T.DateType()),
    ("host_location", "host_location", None),
    ("host_verifications", "host_verifications", None),
    ("neighborhood", "neighborhood", None),
    ("property_type", "property_type", None),
    ("room_type", "room_type", None),
    ("accommodates", "accommodates", T.LongType()),
    ("bathrooms_text", "bathrooms_text", None),
    ("bedrooms", "bedrooms", T.LongType()),
    ("beds", "beds", T.LongType()),
    ("amenities", "amenities_raw", None),
    ("price", "base_price", None),
    ("number_of_reviews", "number_of_reviews", T.LongType()),
    ("first_review", "first_review_date", T.DateType()),
    ("last_review", "last_review_date", T.DateType()),
    ("review_scores_rating", "review_score_rating", RATING),
]

CALENDAR_COLUMNS: list[tuple[str, str, T.DataType | None]] = [
    ("listing_id", "listing_id", T.LongType()),
    ("date", "date", T.DateType()),
    ("available", "is_available", None),
    ("reservation_id", "reservation_id", None),
    ("price", "nightly_price", None),
    ("minimum_nights", "minimum_nights", T.LongType()),
    ("maximum_nights", "maximum_nights", T.LongType()),
]

REVIEWS_COLUMNS: list[tuple[str, str, T.DataType | None]] = [
    ("id", "review_id", T.LongType()),
    ("listing_id", "listing_id", T.LongType()),
    ("review_score", "review_score", T.LongType()),
    ("review_date", "review_date", T.DateType()),
]

CHANGES_COLUMNS: list[tuple[str, str, T.DataType | None]] = [
    ("listing_id", "listing_id", T.LongType()),
    ("change_at", "change_at", T.TimestampType()),
    ("amenities", "amenities_json", None),
]


def rename_and_cast(raw: DataFrame, columns: list[tuple[str, str, T.DataType | None]]) -> DataFrame:
    """Select, strictly cast and rename columns in the given order."""
    out = []
    for src, dst, typ in columns:
        col = F.col(src)
        if typ is not None:
            col = strict_cast(col, raw.schema[src].dataType, typ, src)
        out.append(col.alias(dst))
    return raw.select(*out)


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose given columns are all non-NULL; every other row is kept as is."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def stage_listings(raw: DataFrame) -> DataFrame:
    """Listings renamed and typed; the rating becomes an exact decimal(38,9)."""
    return rename_and_cast(raw, LISTINGS_COLUMNS)


def stage_calendar(raw: DataFrame) -> DataFrame:
    """Calendar nights renamed and typed; ``reservation_id`` stays text."""
    return rename_and_cast(raw, CALENDAR_COLUMNS)


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Review events without the rows that lack an id, renamed and typed."""
    return rename_and_cast(drop_null_keys(raw, ["id"]), REVIEWS_COLUMNS)


def stage_amenity_changes(raw: DataFrame) -> DataFrame:
    """Amenity change log renamed; the list stays text exactly as stored."""
    return rename_and_cast(raw, CHANGES_COLUMNS)


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four staged models, keyed by their view names."""
    return {
        "stg_listings": stage_listings(raw["listings"]),
        "stg_calendar": stage_calendar(raw["listing_calendar"]),
        "stg_generated_reviews": stage_reviews(raw["generated_reviews"]),
        "stg_amenities_changelog": stage_amenity_changes(raw["amenities_changelog"]),
    }
