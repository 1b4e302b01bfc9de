"""Streaming jobs over deliveries that land as several files, with late files and restarts."""

from __future__ import annotations

import datetime as dt

from nightledger import schemas
from nightledger.operators import tables
from nightledger.plans import incremental
from nightledger.streaming import jobs as streams

from .conftest import d, golden_frames, write_sources


def _t(day, hour=6):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


DELIVERIES = [
    # (file, rows): the night (1, 03-02) is re-priced twice; the second file lands after the third.
    ("a", [(1, d("2024-03-02"), False, "501", 111.0, 1, 30, _t(10)), (3, d("2024-03-02"), True, "NULL", 61.0, 1, 30, _t(10))]),
    ("c", [(1, d("2024-03-02"), False, "501", 133.0, 1, 30, _t(12)), (2, d("2024-03-03"), False, "777", 90.0, 1, 30, _t(12))]),
    ("b", [(1, d("2024-03-02"), False, "501", 122.0, 1, 30, _t(11)), (99, d("2024-03-02"), True, "NULL", 1.0, 1, 30, _t(11))]),
]


def _land(spark, folder, files):
    for name, rows in files:
        spark.createDataFrame(rows, schemas.CALENDAR_UPDATES).coalesce(1).write.mode("append").parquet(
            f"{folder}/calendar_updates.parquet"
        )


def test_calendar_upsert_stream_survives_late_files_and_restarts(spark, tmp_path):
    src = str(tmp_path / "src")
    table, ck = str(tmp_path / "current"), str(tmp_path / "ck")
    _land(spark, src, DELIVERIES[:2])
    streams.calendar_updates_upsert(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    _land(spark, src, DELIVERIES[2:])
    streams.calendar_updates_upsert(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    got = {(r.listing_id, r.date): r.price for r in tables.read_table(spark, table).collect()}
    assert got == {(1, d("2024-03-02")): 133.0, (3, d("2024-03-02")): 61.0,
                   (2, d("2024-03-03")): 90.0, (99, d("2024-03-02")): 1.0}
    # A restart with nothing new changes nothing.
    streams.calendar_updates_upsert(spark, src, table, ck).awaitTermination()
    assert tables.read_table(spark, table).count() == 4


def test_fact_stream_equals_the_batch_merge(spark, tmp_path):
    raw = golden_frames(spark)
    src = write_sources(raw, str(tmp_path / "src"))
    _land(spark, src, DELIVERIES)
    updates = spark.read.schema(schemas.CALENDAR_UPDATES).parquet(f"{src}/calendar_updates.parquet")

    batch_path = str(tmp_path / "batch")
    from nightledger.plans import models, staging

    stg = staging.stage_all(raw)
    fact = models.listing_day_fact(stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"], stg["stg_amenities_changelog"])
    tables.write_table(fact, batch_path, cluster_by=schemas.FACT_KEYS, partition_of="date")
    incremental.merge_deliveries(spark, batch_path, raw, updates)

    stream_path = str(tmp_path / "stream")
    tables.write_table(fact, stream_path, cluster_by=schemas.FACT_KEYS, partition_of="date")
    q = streams.fact_incremental(spark, src, raw, stream_path, stream_path + ".versions", stream_path + ".ck", max_files_per_trigger=1)
    q.awaitTermination()
    a = sorted(map(tuple, tables.read_table(spark, batch_path).collect()), key=str)
    b = sorted(map(tuple, tables.read_table(spark, stream_path).collect()), key=str)
    assert a == b
    night = [r for r in tables.read_table(spark, stream_path).collect() if (r.listing_id, r.date) == (1, d("2024-03-02"))]
    assert [r.nightly_price for r in night] == [133.0]


def test_replay_resumes_after_a_stop(spark, tmp_path):
    raw = golden_frames(spark)
    rows = [r for _, rs in DELIVERIES for r in rs]
    updates = spark.createDataFrame(rows, schemas.CALENDAR_UPDATES)
    from nightledger.plans import models, staging

    stg = staging.stage_all(raw)
    fact = models.listing_day_fact(stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"], stg["stg_amenities_changelog"])

    whole = str(tmp_path / "whole")
    tables.write_table(fact, whole, cluster_by=schemas.FACT_KEYS, partition_of="date")
    incremental.merge_deliveries(spark, whole, raw, updates)

    stopped = str(tmp_path / "stopped")
    tables.write_table(fact, stopped, cluster_by=schemas.FACT_KEYS, partition_of="date")
    first_day = updates.where("loaded_at < timestamp'2024-03-11 00:00:00+00:00'")
    applied = incremental.replay_deliveries(spark, stopped, stopped + ".progress", raw, first_day)
    assert applied == [d("2024-03-10")]
    applied = incremental.replay_deliveries(spark, stopped, stopped + ".progress", raw, updates)
    assert applied == [d("2024-03-11"), d("2024-03-12")]
    assert incremental.replay_deliveries(spark, stopped, stopped + ".progress", raw, updates) == []
    a = sorted(map(tuple, tables.read_table(spark, whole).collect()), key=str)
    b = sorted(map(tuple, tables.read_table(spark, stopped).collect()), key=str)
    assert a == b


def test_replay_reads_the_events_once_for_all_deliveries(spark, tmp_path, monkeypatch):
    from nightledger.plans import models, schedule

    raw = golden_frames(spark)
    updates = spark.createDataFrame([r for _, rs in DELIVERIES for r in rs], schemas.CALENDAR_UPDATES)
    path = str(tmp_path / "fact")
    schedule.rebuild(spark, path, raw)
    sweeps, night_state = [], models.night_state
    monkeypatch.setattr(models, "night_state", lambda *a, **kw: sweeps.append(1) or night_state(*a, **kw))
    assert len(incremental.replay_deliveries(spark, path, path + ".progress", raw, updates)) == 3
    assert len(sweeps) == 1


def test_review_totals_and_current_amenities_streams(spark, tmp_path):
    raw = golden_frames(spark)
    src = write_sources(raw, str(tmp_path / "src"))
    streams.review_totals(spark, src, str(tmp_path / "totals"), str(tmp_path / "ck1")).awaitTermination()
    got = {r.listing_id: (r.review_rows, r.scored_reviews, r.avg_score, r.latest_review_date)
           for r in tables.read_table(spark, str(tmp_path / "totals")).collect()}
    assert got[1] == (5, 5, 3.0, d("2024-03-09"))
    assert got[2] == (2, 1, 2.0, d("2024-03-02"))
    assert got[3] == (1, 1, 5.0, None)
    streams.current_amenities(spark, src, str(tmp_path / "amen"), str(tmp_path / "ck2")).awaitTermination()
    cur = {r.listing_id: r.amenities_json for r in tables.read_table(spark, str(tmp_path / "amen")).collect()}
    assert cur == {1: '["Lockbox"]', 2: None, 3: '["Wifi"]'}


def test_daily_counts_drop_rows_behind_the_watermark(spark, tmp_path):
    src = str(tmp_path / "src")
    schema = schemas.GENERATED_REVIEWS
    first = [(1, 7, 5, d("2024-03-01")), (2, 7, 4, d("2024-03-01")), (3, 7, 3, d("2024-03-10"))]
    late = [(4, 7, 5, d("2024-03-01")), (5, 7, 2, d("2024-03-20"))]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(f"{src}/generated_reviews.parquet")
    out, ck = str(tmp_path / "daily"), str(tmp_path / "ck")
    streams.daily_review_counts(spark, src, out, ck, lateness="2 days", max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(f"{src}/generated_reviews.parquet")
    streams.daily_review_counts(spark, src, out, ck, lateness="2 days", max_files_per_trigger=1).awaitTermination()
    got = {(r.listing_id, r.review_date): r.review_count for r in spark.read.parquet(out).collect()}
    # 03-01 closed with its two on-time reviews; the late one for that day was dropped.
    assert got[(7, d("2024-03-01"))] == 2
    assert got.get((7, d("2024-03-10"))) == 1


def test_calendar_upsert_stream_recovers_from_a_failed_batch(spark, tmp_path, monkeypatch):
    src = str(tmp_path / "src")
    table, ck = str(tmp_path / "current"), str(tmp_path / "ck")
    _land(spark, src, DELIVERIES)
    real = tables.upsert_latest
    calls = {"n": 0}

    def fail_on_second_batch(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure for the test")
        return real(*args, **kwargs)

    monkeypatch.setattr(streams.tables, "upsert_latest", fail_on_second_batch)
    q = streams.calendar_updates_upsert(spark, src, table, ck, max_files_per_trigger=1)
    try:
        q.awaitTermination()
    except Exception:
        pass
    monkeypatch.setattr(streams.tables, "upsert_latest", real)
    streams.calendar_updates_upsert(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    got = {(r.listing_id, r.date): (r.price, r.loaded_at) for r in tables.read_table(spark, table).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        (1, d("2024-03-02")): 133.0, (3, d("2024-03-02")): 61.0, (2, d("2024-03-03")): 90.0, (99, d("2024-03-02")): 1.0,
    }


def test_review_totals_across_batches_and_restarts(spark, tmp_path):
    src = str(tmp_path / "src")
    schema = schemas.GENERATED_REVIEWS
    first = [(1, 7, 5, d("2024-03-01")), (2, 8, None, d("2024-03-02")), (None, 7, 1, d("2024-03-03"))]
    second = [(3, 7, 3, d("2024-02-01")), (4, 9, 4, None), (3, 7, 3, d("2024-02-01"))]
    out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(f"{src}/generated_reviews.parquet")
    streams.review_totals(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{src}/generated_reviews.parquet")
    streams.review_totals(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    got = {r.listing_id: (r.review_rows, r.scored_reviews, r.avg_score, r.latest_review_date)
           for r in tables.read_table(spark, out).collect()}
    assert got == {7: (3, 3, 11 / 3, d("2024-03-01")), 8: (1, 0, None, d("2024-03-02")), 9: (1, 1, 4.0, None)}
