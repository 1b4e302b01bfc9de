"""Text-to-feature columns: substring flags and bathroom parsing.

All of these are built-in expressions, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amenity flag columns and the text each looks for in an amenity list.
AMENITY_FLAGS: list[tuple[str, str]] = [
    ("has_air_conditioning", "air conditioning"),
    ("has_lockbox", "lockbox"),
    ("has_first_aid_kit", "first aid kit"),
    ("has_wifi", "wifi"),
    ("has_essentials", "essentials"),
    ("has_long_term_stay_allowed", "long term stays allowed"),
    ("has_hotwater", "hot water"),
    ("has_bed_linens", "bed linens"),
    ("has_cooking_basics", "cooking basics"),
    ("has_kitchen", "kitchen"),
]

# Host verification flag columns and the pattern text each looks for.
VERIFICATION_FLAGS: list[tuple[str, str]] = [
    ("host_verified_email", "email"),
    ("host_verified_phone", "phone"),
    ("host_verified_reviews", "reviews"),
    ("host_verified_kba", "kba"),
    ("host_verified_government_id", "government_id"),
    ("host_verified_identity_manual", "identity_manual"),
    ("host_verified_identity_work_email", "work_email"),
    ("host_verified_identity_facebook", "facebook"),
    ("host_verified_identity_offline_government_id", "offline_government_id"),
    ("host_verified_identity_offline_jumio", "jumio"),
]

# First run of ASCII digits, optionally followed by a dot and more digits.
FIRST_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def like_ci(col: Column | str, needle: str) -> Column:
    """Case-insensitive ``LIKE '%needle%'``.

    ``_`` and ``%`` in the needle keep their pattern meaning, so
    ``government_id`` also matches ``government-id``.  NULL text gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).like(f"%{needle.lower()}%")


def flag_columns(col: Column | str, flags: list[tuple[str, str]]) -> dict[str, Column]:
    """One nullable boolean column per (name, needle), for ``withColumns``."""
    return {name: like_ci(col, needle) for name, needle in flags}


def amenity_flags(col: Column | str) -> dict[str, Column]:
    """The ten amenity flags of an amenity list column."""
    return flag_columns(col, AMENITY_FLAGS)


def verification_flags(col: Column | str) -> dict[str, Column]:
    """The ten host-verification flags of a verification text column."""
    return flag_columns(col, VERIFICATION_FLAGS)


def first_number_text(col: Column | str) -> Column:
    """The first unsigned integer or decimal in the text, as text; NULL if none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_substr(c.cast("string"), F.lit(FIRST_NUMBER))


def bathroom_count(col: Column | str) -> Column:
    """Number of bathrooms: the first number in the text as a double, else NULL.

    ``.5 bath`` gives 5.0 and ``1,5 baths`` gives 1.0, because only the first
    digit run (with an optional dot fraction) counts.  Never fails.
    """
    return first_number_text(col).try_cast("double")


def bathroom_type(col: Column | str) -> Column:
    """``shared`` when the text mentions shared in any case, else ``private``."""
    return F.when(like_ci(col, "shared"), F.lit("shared")).otherwise(F.lit("private"))
