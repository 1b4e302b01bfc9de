"""The calendar's history: late and repeated deliveries, and past calendars read from it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from nightledger import jobs
from nightledger.operators import tables
from nightledger.plans import history, incremental
from nightledger.sources import read_source

from .conftest import d, golden_frames, ts
from .sql_compare import normalized


def test_a_late_delivery_takes_its_place_and_brings_back_what_it_interrupts(spark, tmp_path):
    # One night, made up: open at 100, repriced on the 2nd, back at 100 on the 3rd.
    night = (1, d("2024-03-01"), True, "NULL")
    first, late, last = (
        spark.createDataFrame([(*night, price, 1, 30, *at)], schema)
        for price, at, schema in (
            (100.0, (), golden_frames(spark)["listing_calendar"].schema),
            (90.0, (ts("2025-04-02 06:00:00"),), jobs.schemas.CALENDAR_UPDATES),
            (100.0, (ts("2025-04-03 06:00:00"),), jobs.schemas.CALENDAR_UPDATES),
        )
    )
    path = str(tmp_path / "history")

    def spans():
        rows = history.valid_versions(tables.read_table(spark, path)).orderBy(F.col("valid_from").asc_nulls_first())
        return [(r.price, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in rows.collect()]

    history.start_history(first, last, path)
    assert spans() == [(100.0, None, None, True)]
    for _ in range(2):
        history.add_deliveries(spark, path, late)
        assert spans() == [(100.0, None, 2, False), (90.0, 2, 3, False), (100.0, 3, None, True)]


def test_any_order_of_deliveries_gives_one_history_that_holds_every_past_calendar(spark, data_dir, tmp_path):
    folder, path = os.path.join(data_dir, "odd"), str(tmp_path / "history")
    calendar, updates = (read_source(spark, name, folder) for name in ("listing_calendar", "calendar_updates"))
    days = sorted({r.loaded_at for r in updates.select("loaded_at").distinct().collect()})
    middle = days[len(days) // 2]
    history.start_history(calendar, updates.where(F.col("loaded_at") > F.lit(middle)), path)
    history.add_deliveries(spark, path, updates.where(F.col("loaded_at") <= F.lit(middle)))
    stored = tables.read_table(spark, path)
    again = jobs.calendar_history(spark, folder, target=path)
    assert normalized(again.collect()) == normalized(jobs.calendar_history(spark, folder).collect())
    for at in (days[0], middle, days[-1]):
        then = incremental.apply_updates(calendar, updates.where(F.col("loaded_at") <= F.lit(at)))
        expected = then.select(*history.NIGHT, *history.VALUES).distinct()
        assert normalized(history.calendar_at(stored, at).collect()) == normalized(expected.collect())
