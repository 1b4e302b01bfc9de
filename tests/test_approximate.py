"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from nightledger import jobs
from nightledger.plans import analytics

from .conftest import plan_text


def test_price_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    fact = jobs.listing_day_fact(spark, folder)
    prices = defaultdict(list)
    for r in fact.where("nightly_price is not null").select("neighborhood", "date", "nightly_price").collect():
        prices[(r.neighborhood, r.date.replace(day=1))].append(r.nightly_price)
    got = analytics.approx_price_quantiles(fact).collect()
    assert len(got) == len(prices)
    for r in got:
        vals = sorted(prices[(r.neighborhood, r.month)])
        n = len(vals)
        assert r.nights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_booked_listings_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    fact = jobs.listing_day_fact(spark, folder)
    exact = defaultdict(set)
    for r in fact.where("reservation_id is not null and reservation_id <> 'NULL'").select("neighborhood", "date", "listing_id").collect():
        exact[(r.neighborhood, r.date.replace(day=1))].add(r.listing_id)
    got = analytics.approx_distinct_booked_listings(fact).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r.neighborhood, r.month)])
        assert abs(r.booked_listings - n) <= max(1, 0.05 * n)


def test_top_reviewed_listings_are_the_heaviest(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = jobs.approx_top_reviewed_listings(spark, folder).collect()
    counts = defaultdict(int)
    for r in spark.read.parquet(f"{folder}/generated_reviews.parquet").where("id is not null").select("listing_id").collect():
        counts[r.listing_id] += 1
    assert len(got) == min(100, len(counts))
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(r.review_rows == counts[r.listing_id] for r in got)
    hundredth = sorted(counts.values(), reverse=True)[len(got) - 1]
    assert all(counts[r.listing_id] >= hundredth for r in got)
    assert [r.review_rows for r in got] == sorted((r.review_rows for r in got), reverse=True)


def test_fact_plan_has_no_python_or_pairwise_operators(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = plan_text(jobs.listing_day_fact(spark, folder))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters" in plan
    windows = [block for block in plan.split("\n\n") if block.split("\n", 1)[0].endswith(") Window")]
    assert windows
    for block in windows:
        args = block.split("Arguments:", 1)[1]
        assert "], [], [" not in args, "a window without partition keys runs in one task"
