"""As-of operators: the sweep against brute-force range joins, ties, resets and salting."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nightledger.operators import tasks, temporal

from .conftest import d, plan_text, ts

DAY0 = dt.date(2024, 1, 1)


def _mean_brute(nights, events):
    out = {}
    for k, day in set(nights):
        vals = [v for ek, ed, v in events if ek == k and ed is not None and v is not None and ed <= day]
        out[(k, day)] = (len(vals), (sum(vals) / len(vals)) if vals else None)
    return out


nights_st = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20)), min_size=1, max_size=25)
events_st = st.lists(
    st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(-5, 25)), st.one_of(st.none(), st.integers(0, 10))),
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(nights=nights_st, events=events_st)
def test_cumulative_mean_equals_range_join(spark, nights, events):
    n = [(k, DAY0 + dt.timedelta(days=o)) for k, o in nights]
    e = [(k, None if o is None else DAY0 + dt.timedelta(days=o), v) for k, o, v in events]
    spine = spark.createDataFrame(n, "k long, day date")
    ev = spark.createDataFrame(e, "k long, eday date, v long")
    got = temporal.cumulative_mean(spine, ev, ["k"], "day", "eday", "v", "cnt", "mean").collect()
    expect = _mean_brute(n, e)
    assert len(got) == len(expect)
    for r in got:
        cnt, mean = expect[(r.k, r.day)]
        assert r.cnt == cnt
        assert (r.mean is None and mean is None) or abs(r.mean - mean) < 1e-12


def test_later_event_never_changes_an_earlier_day(spark):
    spine = spark.createDataFrame([(1, d("2024-01-05")), (1, d("2024-01-10"))], "k long, day date")
    base = [(1, d("2024-01-01"), 4), (1, d("2024-01-07"), 2)]
    more = base + [(1, d("2024-01-06"), 1)]
    a = {r.day: r.mean for r in temporal.cumulative_mean(spine, spark.createDataFrame(base, "k long, eday date, v long"), ["k"], "day", "eday", "v", "c", "mean").collect()}
    b = {r.day: r.mean for r in temporal.cumulative_mean(spine, spark.createDataFrame(more, "k long, eday date, v long"), ["k"], "day", "eday", "v", "c", "mean").collect()}
    assert a[d("2024-01-05")] == b[d("2024-01-05")] == 4.0
    assert a[d("2024-01-10")] != b[d("2024-01-10")]


CHANGES = [
    (1, ts("2024-03-02 23:59:59"), "A"),
    (1, ts("2024-03-04 08:00:00"), "B"),
    (1, ts("2024-03-04 18:00:00"), "C"),
    (1, ts("2024-03-06 00:00:00"), None),
    (1, None, "never"),
    (2, ts("2024-03-01 00:00:00"), "X"),
    (2, ts("2024-03-01 00:00:00"), None),
]
NIGHTS = [(1, d("2024-03-01")), (1, d("2024-03-02")), (1, d("2024-03-05")), (1, d("2024-03-07")),
          (1, d("2024-03-05")), (2, d("2024-03-03")), (3, d("2024-03-03"))]


def _frames(spark):
    return (spark.createDataFrame(NIGHTS, "listing_id long, date date"),
            spark.createDataFrame(CHANGES, "listing_id long, change_at timestamp, amenities_json string"))


def test_asof_join_keeps_all_ties(spark):
    spine, changes = _frames(spark)
    rows = temporal.asof_join(spine, changes, ["listing_id"], "date", "change_at", "amenities_json").collect()
    got = defaultdict(list)
    for r in rows:
        got[(r.listing_id, r.date)].append(r.amenities_json)
    assert got[(1, d("2024-03-01"))] == [None]
    assert got[(1, d("2024-03-02"))] == ["A"]
    assert sorted(got[(1, d("2024-03-05"))]) == ["B", "C"]
    assert got[(1, d("2024-03-07"))] == [None]  # a NULL list resets the state
    assert sorted(got[(2, d("2024-03-03"))], key=str) == [None, "X"]
    assert got[(3, d("2024-03-03"))] == [None]
    assert len(rows) == 8


def test_asof_join_latest_keeps_one(spark):
    spine, changes = _frames(spark)
    rows = temporal.asof_join(spine, changes, ["listing_id"], "date", "change_at", "amenities_json", ties="latest").collect()
    got = {(r.listing_id, r.date): r.amenities_json for r in rows}
    assert len(rows) == len(got) == 6
    assert got[(1, d("2024-03-05"))] == "C"
    assert got[(1, d("2024-03-07"))] is None
    assert got[(2, d("2024-03-03"))] == "X"  # a list beats NULL at the same instant


def test_range_join_salted_equals_unsalted(spark):
    nights = spark.createDataFrame(
        [(k, DAY0 + dt.timedelta(days=i)) for k in (1, 2) for i in range(0, 30, 3)], "k long, day date"
    )
    events = spark.createDataFrame(
        [(1, DAY0 + dt.timedelta(days=i % 40), i) for i in range(200)] + [(2, None, 1), (2, DAY0, 7), (2, DAY0, 7)],
        "k long, eday date, v long",
    )
    plain = temporal.range_join(nights, events, ["k"], "day", "eday", rows_per_task=10_000)
    salted = temporal.range_join(nights, events, ["k"], "day", "eday", rows_per_task=7)
    a = sorted(map(tuple, plain.collect()), key=str)
    b = sorted(map(tuple, salted.collect()), key=str)
    assert a == b
    brute = sum(1 for k, day in {(r.k, r.day) for r in nights.collect()}
                for e in events.collect() if e.k == k and e.eday is not None and e.eday <= day)
    lonely = sum(1 for k, day in {(r.k, r.day) for r in nights.collect()}
                 if not any(e.k == k and e.eday is not None and e.eday <= day for e in events.collect()))
    assert len(a) == brute + lonely


def test_sweep_window_is_partitioned_by_key(spark):
    spine, changes = _frames(spark)
    plan = plan_text(temporal.latest_change_day(spine, changes, ["listing_id"], "date", "change_at"))
    window = plan.split("Window\nInput", 1)[1].split("\n\n", 1)[0]
    assert "Arguments:" in window and "listing_id" in window.split("Arguments:", 1)[1]


def test_null_keys_never_match(spark):
    spine = spark.createDataFrame([(None, d("2024-03-05")), (1, d("2024-03-05"))], "listing_id long, date date")
    events = spark.createDataFrame([(None, d("2024-03-01"), 5), (1, d("2024-03-01"), 3)], "listing_id long, day date, v long")
    got = {r.listing_id: (r.c, r.m) for r in temporal.cumulative_mean(spine, events, ["listing_id"], "date", "day", "v", "c", "m").collect()}
    assert got == {None: (0, None), 1: (1, 3.0)}
    changes = spark.createDataFrame([(None, ts("2024-03-01 10:00:00"), "X")], "listing_id long, change_at timestamp, amenities_json string")
    rows = temporal.asof_join(spine, changes, ["listing_id"], "date", "change_at", "amenities_json").collect()
    assert sorted((r.listing_id is None, r.amenities_json) for r in rows) == [(False, None), (True, None)]


def test_spine_keys_only_gives_the_same_state(spark):
    spine = spark.createDataFrame([(1, d("2024-01-05")), (3, d("2024-01-09"))], "listing_id long, date date")
    events = spark.createDataFrame(
        [(1, d("2024-01-01"), 4), (2, d("2024-01-02"), 5), (3, d("2024-01-09"), 1), (3, d("2024-01-10"), 2)],
        "listing_id long, day date, v long",
    )
    changes = spark.createDataFrame([(2, ts("2024-01-01 00:00:00"), "Z"), (3, ts("2024-01-08 00:00:00"), "Y")],
                                    "listing_id long, change_at timestamp, amenities_json string")
    kw = dict(values=temporal.ValueEvents(events, "day", "v"), changes=temporal.ChangeEvents(changes, "change_at", "amenities_json"))
    full = sorted(map(tuple, temporal.sweep(spine, ["listing_id"], "date", **kw).collect()))
    narrow = sorted(map(tuple, temporal.sweep(spine, ["listing_id"], "date", spine_keys_only=True, **kw).collect()))
    assert full == narrow == [(1, d("2024-01-05"), 1, 4.0, None), (3, d("2024-01-09"), 1, 1.0, d("2024-01-08"))]


@pytest.mark.parametrize("few_keys", [False, True])
def test_a_large_sweep_is_divided_by_rows(spark, monkeypatch, few_keys):
    nights = spark.range(40).selectExpr("id % 20 AS k", "date_add(DATE'2024-01-01', int(id)) AS day")
    scores = spark.range(60).selectExpr("id % 30 AS k", "date_add(DATE'2023-12-20', int(id)) AS day", "id AS v")

    def swept():
        return temporal.sweep(nights, ["k"], "day", temporal.ValueEvents(scores, "day", "v"), spine_keys_only=few_keys)

    merged = swept()
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    divided = swept()
    assert sorted(divided.collect()) == sorted(merged.collect())
    assert divided.rdd.getNumPartitions() == 10
