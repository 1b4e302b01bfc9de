"""Faulty rows set aside on hand-made sources (all rows are made up for the tests)."""

from __future__ import annotations

import pytest

from nightledger import jobs
from nightledger.operators import tables

from .conftest import GOLDEN_CALENDAR, GOLDEN_CHANGES, GOLDEN_LISTINGS, GOLDEN_REVIEWS, d, golden_frames, ts, write_sources

LISTINGS = [
    *GOLDEN_LISTINGS, GOLDEN_LISTINGS[0],  # an exact repeat
    (5, "No host", None, *GOLDEN_LISTINGS[0][3:]),
    (6, "Two prices", 10, *GOLDEN_LISTINGS[0][3:]), (6, "Two names", 10, *GOLDEN_LISTINGS[0][3:]),
]
CALENDAR = [
    *GOLDEN_CALENDAR, GOLDEN_CALENDAR[1],
    (5, d("2024-03-01"), True, "NULL", 10.0, 1, 30), (99, d("2024-03-01"), True, "NULL", 10.0, None, 30),
    (3, d("2024-03-10"), None, "NULL", 10.0, 1, 30), (3, d("2024-03-11"), True, "NULL", None, 9, 3),
    (3, d("2024-03-12"), True, "NULL", 10.0, 1, 30), (3, d("2024-03-12"), True, "NULL", 11.0, 1, 30),
]
REVIEWS = [
    *GOLDEN_REVIEWS, GOLDEN_REVIEWS[0], (None, 1, 1, d("2024-03-02")),
    (20, 1, 0, d("2024-03-01")), (21, 1, 5, d("2024-03-01")), (21, 1, 4, d("2024-03-01")), (22, 6, 9, d("2024-03-01")),
]
CHANGES = [*GOLDEN_CHANGES, (1, None, "[]"), (6, ts("2024-03-01 00:00:00"), "[]"),
           (1, ts("2024-03-02 12:00:00"), '["Lockbox"]')]  # an earlier change on a day with another


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    frames = golden_frames(spark, LISTINGS, CALENDAR, REVIEWS, CHANGES)
    return write_sources(frames, str(tmp_path_factory.mktemp("faulty")))


def test_the_build_gets_past_faulty_rows(spark, folder, tmp_path):
    path = str(tmp_path / "fact")
    fact = {(r.listing_id, str(r.date)): r for r in jobs.quarantined_fact_build(spark, folder, target=path).collect()}
    assert set(fact) == {(row[0], str(row[1])) for row in GOLDEN_CALENDAR}
    assert len(fact) == tables.read_table(spark, path).count()
    night = fact[1, "2024-03-02"]  # the later change of the day applies; the review with a score of 0 is left out
    assert (night.has_wifi, night.has_lockbox, night.avg_review_score) == (True, False, 4.0)
    again = jobs.quarantined_fact_build(spark, folder, target=path)
    assert again.count() == len(fact)
