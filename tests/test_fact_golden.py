"""The listing-night fact on hand-derived golden rows."""

from __future__ import annotations

import re

from nightledger.plans import models, staging
from nightledger.schemas import FACT_COLUMNS

from .conftest import d, golden_frames, plan_text


def build_fact(spark, **kw):
    raw = golden_frames(spark, **kw)
    stg = staging.stage_all(raw)
    return models.listing_day_fact(
        stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"],
        stg["stg_amenities_changelog"],
    )


def test_fact_columns_and_types(spark):
    fact = build_fact(spark)
    assert fact.columns == FACT_COLUMNS
    types = dict(fact.dtypes)
    assert types["revenue"] == "double"
    assert types["avg_review_score"] == "double"
    assert types["bathrooms"] == "double"
    assert types["listing_id"] == "bigint"


def test_fact_golden_rows(spark):
    rows = {
        (r.listing_id, r.date): r
        for r in build_fact(spark).collect()
    }
    assert len(rows) == 6
    expected = [
        # listing, date, revenue, avg, wifi, kitchen, lockbox, hotwater, baths, type, email, gov
        (1, "2024-03-01", 0, 5.0, None, None, None, None, 1.5, "shared", True, False),
        (1, "2024-03-02", 110, 4.0, True, True, False, False, 1.5, "shared", True, False),
        (1, "2024-03-05", 0, 3.25, False, False, True, False, 1.5, "shared", True, False),
        (2, "2024-03-01", 80, None, True, False, False, True, None, "private", True, True),
        (2, "2024-03-02", 85, 2.0, None, None, None, None, None, "private", True, True),
        (3, "2024-03-01", 60, None, None, None, None, None, None, "private", None, None),
    ]
    for lid, day, rev, avg, wifi, kitchen, lockbox, hot, baths, btype, email, gov in expected:
        r = rows[(lid, d(day))]
        assert r.revenue == rev
        assert r.avg_review_score == avg
        assert (r.has_wifi, r.has_kitchen, r.has_lockbox, r.has_hotwater) == (wifi, kitchen, lockbox, hot)
        assert r.bathrooms == baths and r.bathroom_type == btype
        assert (r.host_verified_email, r.host_verified_government_id) == (email, gov)


def test_same_day_tie_repeats_the_night(spark):
    from .conftest import GOLDEN_CHANGES, ts

    changes = GOLDEN_CHANGES + [(1, ts("2024-03-04 18:00:00"), '["Wifi"]')]
    fact = build_fact(spark, changes=changes)
    assert fact.count() == 7
    night = fact.where("listing_id = 1 and date = date'2024-03-05'").collect()
    assert sorted((r.has_wifi, r.has_lockbox) for r in night) == [(False, True), (True, False)]


def test_latest_tie_mode_keeps_one_row(spark):
    from .conftest import GOLDEN_CHANGES, ts

    changes = GOLDEN_CHANGES + [(1, ts("2024-03-04 18:00:00"), '["Wifi"]')]
    raw = golden_frames(spark, changes=changes)
    stg = staging.stage_all(raw)
    fact = models.listing_day_fact(
        stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"],
        stg["stg_amenities_changelog"], ties="latest",
    )
    assert fact.count() == 6
    night = fact.where("listing_id = 1 and date = date'2024-03-05'").collect()
    assert [(r.has_wifi, r.has_lockbox) for r in night] == [(True, False)]


def test_repeated_calendar_row_survives_the_join(spark):
    from .conftest import GOLDEN_CALENDAR

    fact = build_fact(spark, calendar=GOLDEN_CALENDAR + [GOLDEN_CALENDAR[0]])
    assert fact.count() == 7


def test_listing_attributes_are_shuffled_once_per_listing_not_per_night(spark):
    stg = staging.stage_all(golden_frames(spark))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        fact = models.listing_day_fact(
            stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"], stg["stg_amenities_changelog"]
        )
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(fact))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(shuffled) > 3
    wide = [columns for columns in shuffled if "listing_name" in columns]
    assert len(wide) == 1 and "nightly_price" not in wide[0] and "avg_review_score" not in wide[0]


def test_nights_are_shuffled_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(build_fact(spark)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len([columns for columns in shuffled if "nightly_price" in columns]) == 1
