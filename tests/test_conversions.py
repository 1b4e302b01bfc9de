"""Strict and safe casts, UTC dates, cut-offs and booked revenue."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger.functions import conversions

from .conftest import d, ts


def test_strict_cast_fails_the_job_on_bad_input(spark):
    df = spark.createDataFrame([("12",), (None,), ("abc",)], "v string")
    col = conversions.strict_cast(F.col("v"), T.StringType(), T.LongType(), "v")
    with pytest.raises(Exception, match="cannot cast v"):
        df.select(col.alias("x")).collect()
    ok = spark.createDataFrame([("12",), (None,)], "v string").select(col.alias("x")).collect()
    assert [r.x for r in ok] == [12, None]


def test_strict_cast_rounds_fractions_and_keeps_64_bits(spark):
    df = spark.createDataFrame([(2.5, 4.87, 9_007_199_254_740_993)], "a double, r double, big long")
    r = df.select(
        conversions.strict_cast(F.col("a"), T.DoubleType(), T.LongType(), "a").alias("a"),
        conversions.strict_cast(F.col("r"), T.DoubleType(), T.DecimalType(38, 9), "r").alias("r"),
        conversions.strict_cast(F.col("big"), T.LongType(), T.LongType(), "big").alias("big"),
    ).first()
    assert r.a == 3 and str(r.r) == "4.870000000" and r.big == 9_007_199_254_740_993


def test_utc_date_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2024-03-02 23:59:59"),), (ts("2024-03-03 00:00:00"),), (None,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.x for r in df.select(conversions.utc_date("t").alias("x")).collect()]
            assert got == [d("2024-03-02"), d("2024-03-03"), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_date_cutoff_and_revenue(spark):
    r = spark.range(1).select(conversions.date_cutoff("2025-04-07", 7).alias("c")).first()
    assert r.c == dt.date(2025, 3, 31)
    rows = [("NULL", 100.0), (None, 100.0), ("", 80.0), ("null", 85.0), ("R1", None), ("R2", 60.0)]
    got = [x.rev for x in spark.createDataFrame(rows, "rid string, p double")
           .select(conversions.booked_revenue("rid", "p").alias("rev")).collect()]
    assert got == [0.0, 0.0, 80.0, 85.0, None, 60.0]
