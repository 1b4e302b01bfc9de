"""Reports on hand-built rows with their edge cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from nightledger import schemas
from nightledger.plans import analytics

from .conftest import d, ts


def _cal(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTING_CALENDAR)


def test_calendar_gaps_ignore_repeats_and_edges(spark):
    rows = [
        (1, d("2024-01-01"), True, "NULL", 1.0, 1, 30),
        (1, d("2024-01-01"), True, "NULL", 1.0, 1, 30),
        (1, d("2024-01-02"), True, "NULL", 1.0, 1, 30),
        (1, d("2024-01-05"), True, "NULL", 1.0, 1, 30),
        (1, d("2024-01-07"), True, "NULL", 1.0, 1, 30),
        (2, d("2024-01-03"), True, "NULL", 1.0, 1, 30),
    ]
    got = sorted(tuple(r) for r in analytics.calendar_gaps(_cal(spark, rows)).collect())
    assert got == [(1, d("2024-01-03"), d("2024-01-04"), 2), (1, d("2024-01-06"), d("2024-01-06"), 1)]


def test_reservation_stays_count_distinct_nights_and_prices(spark):
    rows = [
        (1, d("2024-01-01"), False, "R1", 100.0, 1, 30),
        (1, d("2024-01-01"), False, "R1", 100.0, 1, 30),
        (1, d("2024-01-02"), False, "R1", 110.0, 1, 30),
        (1, d("2024-01-02"), False, "R1", 120.0, 1, 30),
        (1, d("2024-01-03"), False, "R1", None, 1, 30),
        (1, d("2024-01-04"), True, "NULL", 90.0, 1, 30),
        (1, d("2024-01-05"), True, "null", 90.0, 1, 30),
        (1, d("2024-01-06"), True, "", 90.0, 1, 30),
        (1, d("2024-01-07"), True, None, 90.0, 1, 30),
        (2, d("2024-01-01"), False, "R1", 50.0, 1, 30),
    ]
    got = sorted(tuple(r) for r in analytics.reservation_stays(_cal(spark, rows)).collect())
    assert got == [
        (1, "", d("2024-01-06"), d("2024-01-06"), 1, 90.0),
        (1, "R1", d("2024-01-01"), d("2024-01-03"), 3, 330.0),
        (1, "null", d("2024-01-05"), d("2024-01-05"), 1, 90.0),
        (2, "R1", d("2024-01-01"), d("2024-01-01"), 1, 50.0),
    ]
    lengths = sorted(tuple(r) for r in analytics.stay_length_distribution(_cal(spark, rows)).collect())
    assert lengths == [(d("2024-01-01"), 1, 3, 230.0), (d("2024-01-01"), 3, 1, 330.0)]


def test_validity_ranges_share_instants_and_skip_unknown_times(spark):
    rows = [
        (1, ts("2024-01-01 10:00:00"), "A"),
        (1, ts("2024-01-01 10:00:00"), "B"),
        (1, ts("2024-01-01 12:00:00"), None),
        (1, ts("2024-01-03 00:00:00"), "C"),
        (1, None, "lost"),
        (2, ts("2024-01-02 00:00:00"), "X"),
    ]
    changes = spark.createDataFrame(rows, "listing_id long, change_at timestamp, amenities_json string")
    # The test session runs in UTC, so collected instants read as UTC wall times.
    got = sorted(((r.listing_id, r.amenities_json or "", r.valid_to, r.is_current)
                  for r in analytics.amenity_validity_ranges(changes).collect()), key=str)
    assert got == sorted([
        (1, "A", dt.datetime(2024, 1, 1, 12), False),
        (1, "B", dt.datetime(2024, 1, 1, 12), False),
        (1, "", dt.datetime(2024, 1, 3), False),
        (1, "C", None, True),
        (2, "X", None, True),
    ], key=str)


def test_calendar_change_events_classify_each_delivery(spark):
    scraped = _cal(spark, [
        (1, d("2024-05-01"), True, "NULL", 100.0, 1, 30),
        (1, d("2024-05-01"), True, "NULL", 100.0, 1, 30),
        (1, d("2024-05-02"), False, "R9", 80.0, 1, 30),
    ])
    t = lambda h: dt.datetime(2024, 4, 1, h, tzinfo=dt.timezone.utc)
    updates = spark.createDataFrame([
        (1, d("2024-05-01"), False, "R1", 100.0, 1, 30, t(1)),   # booked
        (1, d("2024-05-01"), False, "R2", 100.0, 1, 30, t(2)),   # rebooked
        (1, d("2024-05-01"), False, "R2", 105.0, 1, 30, t(3)),   # repriced
        (1, d("2024-05-01"), False, "R2", 105.0, 1, 30, t(4)),   # unchanged
        (1, d("2024-05-01"), False, "R2", 105.0, 2, 30, t(5)),   # new stay limits
        (1, d("2024-05-02"), True, None, 80.0, 1, 30, t(1)),     # freed
        (1, d("2024-06-01"), True, "NULL", 70.0, 1, 30, t(1)),   # new night
    ], schemas.CALENDAR_UPDATES)
    got = [(r.date, r.change) for r in analytics.calendar_change_events(scraped, updates).orderBy("date", "loaded_at").collect()]
    assert got == [
        (d("2024-05-01"), "booked"), (d("2024-05-01"), "rebooked"), (d("2024-05-01"), "repriced"),
        (d("2024-05-01"), "unchanged"), (d("2024-05-01"), "new_terms"), (d("2024-05-02"), "freed"), (d("2024-06-01"), "new_night"),
    ]


def test_host_portfolio_counts_a_repeated_night_once(spark):
    fact = spark.createDataFrame(
        [(7, 1, d("2024-05-01"), "R1", 90.0), (7, 1, d("2024-05-01"), "R1", 90.0), (7, 2, d("2024-05-01"), "NULL", 0.0)],
        "host_id long, listing_id long, date date, reservation_id string, revenue double",
    )
    row = analytics.host_portfolio_daily(fact).first()
    assert (row.listings, row.nights, row.booked_nights, row.revenue) == (2, 2, 1, 90.0)


def _night(spark, rows):
    """Fact rows with the columns the roll-ups use."""
    return spark.createDataFrame(rows, """listing_id long, date date, host_id long, neighborhood string, property_type string,
        room_type string, reservation_id string, revenue double, nightly_price double, has_wifi boolean, has_kitchen boolean""")


# Listing 1 has a repeated night and a booked night without a price; the codes '' and 'null' are bookings.
NIGHTS = [
    (1, d("2024-01-01"), 10, "Dock", "Loft", "Entire", "R1", 100.0, 100.0, True, None),
    (1, d("2024-01-01"), 10, "Dock", "Loft", "Entire", "R1", 100.0, 100.0, False, None),
    (1, d("2024-01-02"), 10, "Dock", "Loft", "Entire", "", None, None, True, None),
    (1, d("2024-02-01"), 10, "Dock", "Loft", "Entire", "NULL", 0.0, 80.0, True, None),
    (2, d("2024-01-01"), 10, None, "Loft", "Room", None, 0.0, 50.0, None, True),
    (3, d("2024-01-01"), None, "Dock", None, "Room", "null", 30.0, 30.0, None, True),
]


def test_occupancy_per_listing_and_month(spark):
    got = sorted(map(tuple, analytics.listing_month_occupancy_revenue(_night(spark, NIGHTS)).collect()))
    jan, feb = d("2024-01-01"), d("2024-02-01")
    assert got == [(1, jan, 3, 3, 1.0, 200.0), (1, feb, 1, 0, 0.0, 0.0), (2, jan, 1, 0, 0.0, 0.0), (3, jan, 1, 1, 1.0, 30.0)]


def test_neighborhood_and_host_summaries(spark):
    fact = _night(spark, NIGHTS)
    got = {(r.neighborhood, str(r.date)): tuple(r)[2:] for r in analytics.neighborhood_day_summary(fact).collect()}
    assert got == {
        ("Dock", "2024-01-01"): (2, 3, 230.0, 230.0 / 3), ("Dock", "2024-01-02"): (1, 1, 0.0, None),
        ("Dock", "2024-02-01"): (1, 0, 0.0, 80.0), (None, "2024-01-01"): (1, 0, 0.0, 50.0),
    }
    assert {tuple(r) for r in analytics.host_revenue_summary(fact).collect()} == {(10, 2, 5, 3, 200.0), (None, 1, 1, 1, 30.0)}


def test_revenue_by_amenity_flag(spark):
    flags = ["has_air_conditioning", "has_lockbox", "has_first_aid_kit", "has_essentials", "has_long_term_stay_allowed",
             "has_hotwater", "has_bed_linens", "has_cooking_basics"]
    fact = _night(spark, NIGHTS).selectExpr("*", *[f"CAST(NULL AS BOOLEAN) AS {flag}" for flag in flags])
    got = {(r.flag, r.flag_value): tuple(r)[2:] for r in analytics.amenity_flag_revenue_summary(fact).collect()}
    assert got["has_wifi", True] == (3, 100.0, 100.0 / 3) and got["has_wifi", False] == (1, 100.0, 100.0)
    assert got["has_wifi", None] == (2, 30.0, 15.0) and got["has_kitchen", True] == (2, 30.0, 15.0)
    assert got["has_lockbox", None] == (6, 230.0, 230.0 / 6) and len(got) == 13


def test_marketplace_metrics_add_up_over_every_subset(spark):
    rows = analytics.marketplace_metrics(_night(spark, NIGHTS)).collect()
    by = {(r.grouped_by, str(r.month), r.neighborhood, r.property_type, r.room_type): tuple(r)[5:] for r in rows}
    assert len(by) == len(rows) and len({r.grouped_by for r in rows}) == 16
    assert by["", "None", None, None, None] == (3, 6, 4, 230.0, 4 / 6, 230.0 / 3, 230.0 / 6)
    assert by["neighborhood", "None", None, None, None] == (1, 1, 0, 0.0, 0.0, None, 0.0)
    assert by["month,room_type", "2024-01-01", None, None, "Room"] == (2, 2, 1, 30.0, 0.5, 30.0, 15.0)
    for subset in {r.grouped_by for r in rows}:
        assert sum(r.nights for r in rows if r.grouped_by == subset) == 6
