"""Stored fact: full refresh, keyed merge, schema sync, look-back and clustering."""

from __future__ import annotations

import glob
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightledger import schemas
from nightledger.operators import tables, tasks
from nightledger.plans import incremental, models, staging

from .conftest import GOLDEN_CALENDAR, d, golden_frames, plan_text

KEYS = schemas.FACT_KEYS


def _fact(spark, **kw):
    stg = staging.stage_all(golden_frames(spark, **kw))
    return models.listing_day_fact(
        stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"], stg["stg_amenities_changelog"]
    )


def _stored(spark, path, **kw):
    tables.write_table(_fact(spark, **kw), path, cluster_by=KEYS, partition_of="date")
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_full_refresh_replaces_rows_and_schema(spark, tmp_path):
    path = str(tmp_path / "fact")
    spark.range(3).withColumn("date", F.lit(d("2020-01-01"))).write.parquet(path)
    _stored(spark, path)
    back = tables.read_table(spark, path)
    assert back.columns == schemas.FACT_COLUMNS
    assert _rows(back) == _rows(_fact(spark))


def test_merging_the_same_rows_again_changes_nothing(spark, tmp_path):
    path = _stored(spark, str(tmp_path / "fact"))
    before = _rows(tables.read_table(spark, path))
    for _ in range(2):
        tables.upsert(spark, path, _fact(spark), KEYS, partition_of="date", cluster_by=KEYS)
    assert _rows(tables.read_table(spark, path)) == before


def test_reprice_and_insert(spark, tmp_path):
    path = _stored(spark, str(tmp_path / "fact"))
    cal = [c if c[:2] != (1, d("2024-03-02")) else c[:4] + (150.0,) + c[5:] for c in GOLDEN_CALENDAR]
    cal.append((3, d("2024-03-02"), True, "NULL", 70.0, 1, 30))
    tables.upsert(spark, path, _fact(spark, calendar=cal), KEYS, partition_of="date", cluster_by=KEYS)
    back = tables.read_table(spark, path)
    assert back.count() == 7
    assert back.where("listing_id = 1 and date = date'2024-03-02'").first().revenue == 150.0


def test_schema_sync_drops_and_adds_columns_without_backfill(spark, tmp_path):
    path = _stored(spark, str(tmp_path / "fact"))
    only1 = [c for c in GOLDEN_CALENDAR if c[0] == 1]
    stg = staging.stage_all(golden_frames(spark, calendar=only1))
    upd = models.listing_day_fact(
        stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"], stg["stg_amenities_changelog"],
        extra_listing_columns=["host_location"],
    ).drop("beds").withColumn("host_location", F.lit("Somewhere"))
    tables.upsert(spark, path, upd, KEYS, partition_of="date", cluster_by=KEYS)
    back = tables.read_table(spark, path)
    assert "beds" not in back.columns and back.columns[-1] == "host_location"
    assert back.columns == upd.columns
    got = {(r.listing_id, r.host_location) for r in back.collect()}
    assert got == {(1, "Somewhere"), (2, None), (3, None)}
    assert back.count() == 6


def test_lookback_merges_only_recent_nights_with_full_history(spark, tmp_path):
    path = _stored(spark, str(tmp_path / "fact"))
    raw = golden_frames(spark)
    rows = incremental.lookback_rows(raw, raw["listing_calendar"], "2024-03-09", 7)
    got = {(r.listing_id, r.date): r.avg_review_score for r in rows.collect()}
    assert set(got) == {(1, d("2024-03-02")), (1, d("2024-03-05")), (2, d("2024-03-02"))}
    assert got[(1, d("2024-03-05"))] == 3.25
    tables.upsert(spark, path, rows, KEYS, partition_of="date", cluster_by=KEYS)
    assert _rows(tables.read_table(spark, path)) == _rows(_fact(spark))


def test_clustered_files_are_sorted_and_do_not_overlap(spark, tmp_path):
    path = str(tmp_path / "clustered")
    big = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("listing_id"), F.date_add(F.lit(d("2024-01-01")), (F.col("id") % 300).cast("int")).alias("date"),
        F.col("id").alias("v"),
    )
    # Several files are needed to test the law, so small partitions are not merged here.
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.write_table(big, path, cluster_by=KEYS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for f in glob.glob(path + "/*.parquet"):
        t = pq.read_table(f, columns=["listing_id", "date"]).to_pylist()
        keys = [(r["listing_id"], r["date"]) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo
    assert tables.read_table(spark, path).count() == 5000


def test_latest_versions_never_lets_an_older_row_win(spark, tmp_path):
    path = str(tmp_path / "latest")
    schema = "listing_id long, date date, price double, loaded_at timestamp"
    import datetime as dt

    t1 = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 4, 2, tzinfo=dt.timezone.utc)
    tables.upsert_latest(spark, path, spark.createDataFrame([(1, d("2024-05-01"), 2.0, t2)], schema), ["listing_id", "date"], "loaded_at", partition_of="date")
    tables.upsert_latest(spark, path, spark.createDataFrame([(1, d("2024-05-01"), 1.0, t1), (2, d("2024-06-01"), 5.0, t1)], schema), ["listing_id", "date"], "loaded_at", partition_of="date")
    got = {(r.listing_id, r.price) for r in tables.read_table(spark, path).collect()}
    assert got == {(1, 2.0), (2, 5.0)}


def test_merge_of_a_full_rebuild_without_deleted_keys_equals_a_full_refresh(spark, tmp_path):
    cal = [c if c[:2] != (2, d("2024-03-01")) else c[:4] + (95.0,) + c[5:] for c in GOLDEN_CALENDAR]
    merged = _stored(spark, str(tmp_path / "merged"))
    tables.upsert(spark, merged, _fact(spark, calendar=cal), KEYS, partition_of="date", cluster_by=KEYS)
    refreshed = _stored(spark, str(tmp_path / "refreshed"), calendar=cal)
    assert _rows(tables.read_table(spark, merged)) == _rows(tables.read_table(spark, refreshed))


def test_merge_follows_an_unpartitioned_stored_layout(spark, tmp_path):
    path = str(tmp_path / "flat")
    tables.write_table(_fact(spark), path, cluster_by=KEYS)
    cal = [c if c[:2] != (1, d("2024-03-02")) else c[:4] + (150.0,) + c[5:] for c in GOLDEN_CALENDAR]
    tables.upsert(spark, path, _fact(spark, calendar=cal), KEYS, partition_of="date", cluster_by=KEYS)
    back = tables.read_table(spark, path)
    assert back.count() == 6 and "_month" not in spark.read.parquet(path).columns
    assert back.where("listing_id = 1 and date = date'2024-03-02'").first().revenue == 150.0


def _fewer_columns(fact):
    return fact.drop("beds")


@pytest.mark.parametrize("change", [lambda fact: fact, _fewer_columns], ids=["same layout", "new layout"])
def test_a_merge_stopped_after_deleting_rows_is_finished_by_the_next(spark, tmp_path, monkeypatch, change):
    cal = [c if c[:2] != (1, d("2024-03-02")) else c[:4] + (150.0,) + c[5:] for c in GOLDEN_CALENDAR]
    rows = change(_fact(spark, calendar=cal).where("listing_id = 1 and date = date'2024-03-02'"))
    merge = lambda path: tables.upsert(spark, path, rows, KEYS, partition_of="date", cluster_by=KEYS)
    whole = _stored(spark, str(tmp_path / "whole"))
    merge(whole)
    path = _stored(spark, str(tmp_path / "stopped"))

    def stop(spark, path, row):
        for month in glob.glob(path + "/_month=*"):
            shutil.rmtree(month)  # what Spark does just before it puts the new rows in place
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_apply", stop)
        with pytest.raises(KeyboardInterrupt):
            merge(path)
    assert tables.table_exists(spark, path)
    assert _rows(tables.read_table(spark, path)) == _rows(tables.read_table(spark, whole))
    merge(path)
    assert _rows(tables.read_table(spark, path)) == _rows(tables.read_table(spark, whole))


def test_a_read_error_is_not_taken_for_a_missing_table(spark, tmp_path):
    assert not tables.table_exists(spark, str(tmp_path / "none"))
    folder = tmp_path / "broken"
    folder.mkdir()
    (folder / "part-0.parquet").write_bytes(b"made up: not a Parquet file")
    with pytest.raises(Exception, match="broken"):
        tables.table_exists(spark, str(folder))


def test_drift_allows_for_rounding(spark):
    rows = lambda price: spark.createDataFrame([(1, d("2024-05-01"), price, None)], "listing_id long, date date, price double, x string")
    assert incremental.drift(rows(100.0), rows(100.00000000000001), KEYS).count() == 0
    assert incremental.drift(rows(100.0), rows(100.1), KEYS).count() == 1
    assert incremental.drift(rows(None), rows(100.0), KEYS).count() == 1


def test_a_merge_shuffles_stored_rows_once(spark, tmp_path):
    path = _stored(spark, str(tmp_path / "fact"))
    rows = spark.read.parquet(path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with updates too large to broadcast
    try:
        merged = tables._replace_matched(rows, rows, KEYS, ["_month"], ["_month", *KEYS])
        steps = re.findall(r"^\(\d+\) (\w+)", plan_text(merged), re.MULTILINE)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert steps.count("Exchange") == 1 and not [s for s in steps if "Join" in s]
    assert _rows(merged) == _rows(rows)


def test_null_keys_match_nothing_in_a_merge(spark, tmp_path):
    path = str(tmp_path / "fact")
    schema = "listing_id long, date date, v int"
    day = d("2024-05-01")
    tables.write_table(
        spark.createDataFrame([(1, day, 1), (None, day, 2), (1, None, 3)], schema), path, KEYS, partition_of="date"
    )
    rows = spark.createDataFrame([(1, day, 4), (1, day, 5), (None, day, 6)], schema)
    tables.upsert(spark, path, rows, KEYS, partition_of="date", cluster_by=KEYS)
    assert sorted(r.v for r in tables.read_table(spark, path).collect()) == [2, 3, 4, 5, 6]


def test_drift_moves_the_rows_of_a_listing_together(spark):
    rows = spark.createDataFrame([(1, d("2024-05-01"), 1.0)], "listing_id long, date date, price double")
    moved = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_text(incremental.drift(rows, rows, KEYS)))
    assert len(moved) == 1 and moved[0].startswith("listing_id#") and "date" not in moved[0]


def test_a_large_table_is_sorted_in_tasks_of_bounded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    path = str(tmp_path / "t")
    tables.write_table(spark.range(1000).selectExpr("id AS k", "'same' AS v"), path, cluster_by=["k"])
    per_file = [r["count"] for r in spark.read.parquet(path).groupBy("_metadata.file_name").count().collect()]
    assert sum(per_file) == 1000 and max(per_file) <= 200
    tables.upsert(spark, path, spark.range(500, 1500).selectExpr("id AS k", "'new' AS v"), ["k"], cluster_by=["k"])
    per_file = [r["count"] for r in spark.read.parquet(path).groupBy("_metadata.file_name").count().collect()]
    assert sum(per_file) == 1500 and max(per_file) <= 200
