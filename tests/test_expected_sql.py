"""Every job that has expected-result SQL returns what DuckDB computes from the same tables.

The SQL states each result in the plain join-and-group form (for example,
as-of values as range joins and aggregates), independently of the Spark
plans.  Runs on the sf0.001 tables and, for the quicker jobs, on the copy
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from nightledger import jobs
from nightledger.oracles import expected_sql

from .sql_compare import compare

SQL = expected_sql()

# Jobs that write and merge stored tables several times; they run on sf0.001 only.
STORING = {
    "merge_upsert", "update_batches_replay", "fact_stream_incremental_build", "check_equal_rowcount",
    "fact_drift_audit", "incremental_lookback", "schema_sync", "check_suite", "gated_build",
    "table_full_refresh", "clustered_write", "calendar_apply_updates", "calendar_updates_stream_upsert",
    "reviews_stream_running_score", "amenity_changes_stream_latest", "intermediate_layer_build",
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql_small(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    msg = compare(getattr(jobs, name)(spark, folder), SQL[name], folder)
    assert msg is None, msg


@pytest.mark.parametrize("name", sorted(set(SQL) - STORING))
def test_matches_expected_sql_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    msg = compare(getattr(jobs, name)(spark, folder), SQL[name], folder)
    assert msg is None, msg
