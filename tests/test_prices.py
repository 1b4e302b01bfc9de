"""Prices against rivals on hand-made nights, and the seasonal index against a plain least-squares fit."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from nightledger import jobs, schemas
from nightledger.plans import prices

from .conftest import d


def test_rivals_are_the_other_open_listings_of_the_segment(spark):
    # Made-up listings: four in one segment (with an unknown neighborhood), one elsewhere.
    listings = spark.createDataFrame(
        [(i, None, "Private room", 2) for i in (1, 2, 3, 4, 4)] + [(5, "Old Town", "Private room", 2)],
        "id long, neighborhood string, room_type string, accommodates long",
    )
    night = d("2024-03-01")
    calendar = spark.createDataFrame(
        [(1, night, True, 50.0), (2, night, True, 70.0), (2, night, True, 80.0), (3, night, True, 70.0),
         (4, night, True, 100.0), (5, night, True, 10.0), (5, night, None, 10.0), (9, night, True, 10.0)],
        "listing_id long, date date, available boolean, price double",
    )
    got = {r.listing_id: (r.price, r.rivals, r.cheaper_rivals, r.median_rival_price)
           for r in prices.market_price_position(listings, calendar).collect()}
    assert got == {1: (50.0, 3, 0, 70.0), 2: (70.0, 3, 1, 70.0), 3: (70.0, 3, 1, 70.0), 4: (100.0, 3, 3, 70.0)}


def plain_fit(rows):
    """Ratios from one dummy column for each listing, month and weekday."""
    names = sorted({("listing", r[0]) for r in rows} | {("month", r[1].strftime("%Y-%m")) for r in rows}
                   | {("weekday", r[1].strftime("%A")) for r in rows})
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, (listing, day, _) in enumerate(rows):
        for name in (("listing", listing), ("month", day.strftime("%Y-%m")), ("weekday", day.strftime("%A"))):
            x[i, place[name]] = 1
    effects = np.linalg.lstsq(x, np.log([r[2] for r in rows]), rcond=None)[0]
    first = {"month": min(n for k, n in names if k == "month"), "weekday": "Monday"}
    return {(k, n): math.exp(effects[place[k, n]] - effects[place[k, first[k]]]) for k, n in names if k != "listing"}


def test_the_index_equals_a_fit_with_every_listing_as_a_column(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r.kind, r.period): r for r in jobs.seasonal_price_index(spark, folder).collect()}
    source = spark.read.parquet(f"{folder}/listing_calendar.parquet").where("price > 0").distinct()
    rows = [tuple(r) for r in source.select("listing_id", "date", "price").collect()]
    expected = plain_fit(rows)
    assert got.keys() == expected.keys()
    assert all(got[key].price_ratio == pytest.approx(ratio, rel=1e-9) for key, ratio in expected.items())
    assert sum(r.nights for r in got.values()) == 2 * len(rows)


def test_periods_that_no_listing_connects_have_no_ratio(spark):
    # Listing 1 is priced in January only, listing 2 in February and March.
    nights = [(1, dt.date(2024, 1, n), 100.0 * (2 if n % 7 == 6 else 1)) for n in range(1, 15)]
    nights += [(2, dt.date(2024, month, 4 + month), 50.0 * month) for month in (2, 3)]
    rows = [(i, day, True, "NULL", price, 1, 30) for i, day, price in nights]
    frame = spark.createDataFrame(rows, schemas.LISTING_CALENDAR)
    got = {r.period: r.price_ratio for r in prices.seasonal_price_index(frame).collect()}
    assert got["2024-01"] == 1 and got["2024-02"] is None and got["2024-03"] is None
    assert got["Monday"] == 1 and got["Saturday"] == pytest.approx(2) and got["Tuesday"] == pytest.approx(1)
    assert prices.seasonal_price_index(frame.limit(0)).count() == 0
