"""New reviews and changes merged into the stored fact, and rolling counts from sketches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from nightledger import jobs
from nightledger.functions.conversions import is_booked
from nightledger.operators import tables
from nightledger.plans import audiences

from .conftest import golden_frames, write_sources
from .sql_compare import normalized


def test_new_events_change_only_the_nights_they_affect(spark, tmp_path):
    # Known are the reviews and changes up to March 1st; the golden rows hold later ones.
    folder = write_sources(golden_frames(spark), str(tmp_path / "sources"))
    path = str(tmp_path / "fact")
    until = dt.date(2024, 3, 1)
    got = sorted((r.listing_id, str(r.date), r.score_before, r.score_after, r.amenities_changed)
                 for r in jobs.new_events_refresh(spark, folder, target=path, known_until=until).collect())
    assert got == [
        (1, "2024-03-02", 5.0, 4.0, True), (1, "2024-03-05", 5.0, 3.25, True), (2, "2024-03-02", None, 2.0, True),
    ]
    stored = normalized(tables.read_table(spark, path).collect())
    assert stored == normalized(jobs.listing_day_fact(spark, folder).collect())
    assert jobs.new_events_refresh(spark, folder, target=path, known_until=until).count() == 0
    assert normalized(tables.read_table(spark, path).collect()) == stored


def test_the_refreshed_fact_equals_a_rebuilt_one_on_odd_rows(spark, data_dir, tmp_path):
    folder, path = os.path.join(data_dir, "odd"), str(tmp_path / "fact")
    assert jobs.new_events_refresh(spark, folder, target=path).count() > 0
    assert normalized(tables.read_table(spark, path).collect()) == normalized(jobs.listing_day_fact(spark, folder).collect())


def test_rolling_counts_of_listings_stay_within_their_error(spark, data_dir):
    fact = jobs.listing_day_fact(spark, os.path.join(data_dir, "sf0.01")).select("neighborhood", "date", "listing_id", "reservation_id")
    rows = fact.where(is_booked("reservation_id")).distinct().persist()
    got = {(r.neighborhood, r.date): r for r in audiences.trailing_booked_listings(audiences.daily_booked_listings(rows), [7, 28, 365]).collect()}
    for n in (7, 28, 365):
        reach = F.explode(F.sequence("date", F.date_add("date", n - 1)))
        exact = rows.select("neighborhood", "listing_id", reach.alias("date")).groupBy("neighborhood", "date").agg(
            F.count_distinct("listing_id").alias("n")).collect()
        held = {(r.neighborhood, r.date): r.n for r in exact}
        assert all(abs(r[f"booked_{n}"] - held.get(key, 0)) <= max(1, 0.05 * held.get(key, 0)) for key, r in got.items())
    days = rows.groupBy("neighborhood").agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("n")).agg(F.sum("n")).first()[0]
    assert len(got) == days
    rows.unpersist()
