"""The command-line entry finds every job and runs one."""

from __future__ import annotations

import os

from nightledger.__main__ import available_jobs, main


def test_cli_lists_jobs_and_writes_output(spark, data_dir, tmp_path):
    jobs = available_jobs()
    assert {"listing_day_fact", "check_suite", "merge_upsert"} <= set(jobs)
    out = str(tmp_path / "scan")
    assert main(["source_scan", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    got = {r.source: r.row_count for r in spark.read.parquet(out).collect()}
    assert set(got) == {"listings", "listing_calendar", "generated_reviews", "amenities_changelog"}


def test_a_second_merge_continues_from_the_target(spark, data_dir, tmp_path):
    source, target = os.path.join(data_dir, "sf0.001"), str(tmp_path / "fact")
    counts = []
    for run in ("first", "second"):
        out = str(tmp_path / run)
        assert main(["merge_upsert", source, "--target", target, "--output", out]) == 0
        counts.append(spark.read.parquet(out).count())
    assert counts[0] == counts[1] == spark.read.parquet(target).count()
