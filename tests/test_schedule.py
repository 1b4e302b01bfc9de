"""Scheduled runs on one stored fact: their log, repeated and stopped runs, late deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from nightledger.operators import tables
from nightledger.plans import incremental, models, schedule

from .conftest import d, golden_frames, ts

# Made-up deliveries: night, price, loaded_at.
FIRST = [(1, d("2024-03-01"), True, "NULL", 1.0, 1, 30, ts("2024-04-01 05:00:00")),
         (1, d("2024-04-01"), True, "NULL", 2.0, 1, 30, ts("2024-04-01 06:00:00")),
         (99, d("2024-04-01"), True, "NULL", 2.0, 1, 30, ts("2024-04-01 06:00:00"))]
SECOND = [(1, d("2024-03-01"), True, "NULL", 3.0, 1, 30, ts("2024-04-01 06:00:01"))]
LATE = [(1, d("2024-03-01"), True, "NULL", 9.0, 1, 30, ts("2024-04-01 05:30:00")),
        (2, d("2024-04-02"), True, "NULL", 4.0, 1, 30, ts("2024-04-01 05:30:00"))]


def at(day):
    return dt.datetime(2024, 4, day, 6, tzinfo=dt.timezone.utc)


def state(spark, path):
    log = sorted(tuple(r)[1:] for r in schedule.run_log(spark, path).collect())
    return log, sorted(map(tuple, tables.read_table(spark, path).collect()), key=str)


def test_runs_take_each_delivery_once_and_can_be_repeated(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "fact")
    raw = golden_frames(spark, updates=FIRST + SECOND)
    updates = raw.pop("calendar_updates")
    schedule.rebuild(spark, path, raw)
    schedule.scheduled_run(spark, path, raw, updates, at(1))
    assert state(spark, path)[0] == [(3, 1, 1, 7)]

    merge = incremental.merge_deliveries

    def stopped(*args):
        merge(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "merge_deliveries", stopped)  # after the merge, before the log
    with pytest.raises(RuntimeError):
        schedule.scheduled_run(spark, path, raw, updates, at(2))
    monkeypatch.setattr(incremental, "merge_deliveries", merge)
    schedule.scheduled_run(spark, path, raw, updates, at(2))
    log, fact = state(spark, path)
    assert log == [(1, 1, 0, 7), (3, 1, 1, 7)]
    assert {r[24] for r in fact if r[0] == 1 and r[2] == d("2024-03-01")} == {3.0}

    schedule.scheduled_run(spark, path, raw, updates, at(1))
    schedule.scheduled_run(spark, path, raw, updates, at(2))
    assert state(spark, path) == (log, fact)

    late = updates.unionByName(spark.createDataFrame(LATE, updates.schema))
    schedule.scheduled_run(spark, path, raw, late, at(3))
    schedule.scheduled_run(spark, path, raw, late, at(4))
    log, fact = state(spark, path)
    assert log == [(0, 0, 0, 8), (1, 1, 0, 7), (2, 1, 1, 8), (3, 1, 1, 7)]
    assert {r[24] for r in fact if r[0] == 1 and r[2] == d("2024-03-01")} == {3.0}
    schedule.rebuild(spark, path, raw)
    assert state(spark, path) == (log, fact)


def test_a_series_of_runs_reads_the_events_once_and_equals_single_runs(spark, tmp_path, monkeypatch):
    raw = golden_frames(spark, updates=FIRST + SECOND)
    updates = raw.pop("calendar_updates")
    single, series = str(tmp_path / "single"), str(tmp_path / "series")
    schedule.rebuild(spark, single, raw)
    schedule.rebuild(spark, series, raw)
    for day in (1, 2, 3):
        schedule.scheduled_run(spark, single, raw, updates, at(day))

    sweeps, night_state = [], models.night_state
    monkeypatch.setattr(models, "night_state", lambda *a, **kw: sweeps.append(1) or night_state(*a, **kw))
    schedule.scheduled_runs(spark, series, raw, updates, [at(1), at(2), at(3)])
    assert len(sweeps) == 1
    assert state(spark, series) == state(spark, single)
    schedule.scheduled_runs(spark, series, raw, updates, [at(1), at(2), at(3)])
    assert len(sweeps) == 1


def test_a_stopped_run_keeps_the_nights_it_has_taken(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "fact")
    raw = golden_frames(spark, updates=FIRST)
    updates = raw.pop("calendar_updates")
    schedule.rebuild(spark, path, raw)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental, "merge_deliveries", stopped)
        with pytest.raises(RuntimeError):
            schedule.scheduled_runs(spark, path, raw, updates, [at(1)])
    schedule.scheduled_runs(spark, path, raw, updates.limit(0), [at(1)])  # the source no longer has them
    assert state(spark, path)[0] == [(3, 1, 1, 7)]
