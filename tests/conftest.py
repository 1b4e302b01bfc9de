"""Shared test fixtures: one local Spark session and the hand-built golden rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from nightledger import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("nightledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="nightledger-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


# All listings, nights, reviews and changes below are made up for the tests; the expected
# values in the tests were worked out by hand from these rows.


def _listing(i, host, verifications, bathrooms):
    return (i, f"Listing {i}", host, None, None, None, verifications, None, None, None,
            None, bathrooms, None, None, None, None, None, None, None, None)


GOLDEN_LISTINGS = [
    _listing(1, 10, '["email", "phone"]', "1.5 shared baths"),
    _listing(2, 10, '["work_email", "offline_government_id"]', "Half-bath"),
    _listing(3, 11, None, None),
    _listing(4, 12, "[]", "2 baths"),
]

GOLDEN_CALENDAR = [
    (1, d("2024-03-01"), True, "NULL", 100.0, 1, 30),
    (1, d("2024-03-02"), False, "501", 110.0, 1, 30),
    (1, d("2024-03-05"), False, None, 120.0, 1, 30),
    (2, d("2024-03-01"), True, "", 80.0, 1, 30),
    (2, d("2024-03-02"), True, "null", 85.0, 1, 30),
    (3, d("2024-03-01"), False, "502", 60.0, 1, 30),
]

GOLDEN_REVIEWS = [
    (1, 1, 5, d("2024-02-10")),
    (2, 1, 4, d("2024-03-02")),
    (3, 1, 3, d("2024-03-02")),
    (4, 1, 1, d("2024-03-04")),
    (5, 1, 2, d("2024-03-09")),
    (None, 1, 1, d("2024-03-01")),
    (6, 2, None, d("2024-03-01")),
    (7, 2, 2, d("2024-03-02")),
    (8, 3, 5, None),
]

GOLDEN_CHANGES = [
    (1, ts("2024-03-02 23:59:59"), '["Wifi", "Kitchenette"]'),
    (1, ts("2024-03-04 08:00:00"), '["Lockbox"]'),
    (2, ts("2024-01-15 12:00:00"), '["Hot water kettle", "WIFI"]'),
    (2, ts("2024-03-02 00:00:00"), None),
    (3, ts("2024-04-01 00:00:00"), '["Wifi"]'),
]


def golden_frames(spark, listings=None, calendar=None, reviews=None, changes=None, updates=None):
    """The golden raw sources as DataFrames with the declared schemas."""
    out = {
        "listings": spark.createDataFrame(listings or GOLDEN_LISTINGS, schemas.LISTINGS),
        "listing_calendar": spark.createDataFrame(calendar or GOLDEN_CALENDAR, schemas.LISTING_CALENDAR),
        "generated_reviews": spark.createDataFrame(reviews or GOLDEN_REVIEWS, schemas.GENERATED_REVIEWS),
        "amenities_changelog": spark.createDataFrame(changes or GOLDEN_CHANGES, schemas.AMENITIES_CHANGELOG),
    }
    if updates is not None:
        out["calendar_updates"] = spark.createDataFrame(updates, schemas.CALENDAR_UPDATES)
    return out


def write_sources(frames: dict, folder: str) -> str:
    """Write raw frames as <name>.parquet under a folder, as the loaders deliver them."""
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
