"""Incremental maintenance of the stored fact from calendar deliveries.

Calendar deliveries re-send windows of nights; a later ``loaded_at``
supersedes an earlier one for the same (listing_id, date).  The fact rows of
the delivered nights are rebuilt from the latest delivered calendar values
with all listings, reviews and changes, and merged into the stored fact by
(listing_id, date).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger import schemas
from nightledger.functions.conversions import date_cutoff, utc_date
from nightledger.operators import tables
from nightledger.plans import models, staging

log = logging.getLogger(__name__)

NIGHT = schemas.FACT_KEYS
CALENDAR_RAW = [f.name for f in schemas.CALENDAR_COLUMNS]


def latest_deliveries(updates: DataFrame) -> DataFrame:
    """The delivered version with the greatest ``loaded_at`` of each night (eight raw columns)."""
    return tables.latest_versions(updates.select(*CALENDAR_RAW, "loaded_at"), NIGHT, "loaded_at")


def apply_updates(calendar: DataFrame, updates: DataFrame) -> DataFrame:
    """The current calendar: scraped rows of nights never delivered (repeats
    kept) plus the latest delivered version of every delivered night."""
    delivered = latest_deliveries(updates)
    untouched = calendar.join(delivered.select(*NIGHT), on=NIGHT, how="left_anti")
    return untouched.select(*CALENDAR_RAW).unionByName(delivered.select(*CALENDAR_RAW))


def update_rows(
    raw: dict[str, DataFrame],
    delivered_calendar: DataFrame,
    extra_listing_columns: list[str] | None = None,
    conditions: DataFrame | None = None,
) -> DataFrame:
    """Fact rows rebuilt for the nights of the given raw calendar rows.

    Nights of unlisted ids give no row; same-day amenity ties give several.
    ``conditions`` are those of ``store_conditions``, if they cover the nights.
    """
    stg = staging.stage_all({**raw, "listing_calendar": delivered_calendar})
    if conditions is not None:
        return models.fact_from_enriched(models.enriched_from_conditions(
            stg["stg_calendar"], conditions, stg["stg_listings"], extra_listing_columns
        ))
    # Deliveries re-send a small share of listings: the sweep drops the other
    # listings' events right after pre-aggregating them, before the window.
    return models.listing_day_fact(
        stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"],
        stg["stg_amenities_changelog"], extra_listing_columns=extra_listing_columns, few_listings=True,
    )


def store_conditions(
    spark: SparkSession, fact_path: str, raw: dict[str, DataFrame], updates: DataFrame
) -> DataFrame:
    """The amenities and review mean on every delivered night, kept in the table's ``.conditions`` folder.

    They do not depend on what a delivery says about a night, so a series of merges
    needs one pass over the reviews and changes instead of one for each delivery.
    """
    stg = staging.stage_all({**raw, "listing_calendar": updates})
    changes = stg["stg_amenities_changelog"]
    state = models.night_state(stg["stg_calendar"], stg["stg_generated_reviews"], changes, few_listings=True)
    conditions = models.night_conditions(state, changes)
    path = fact_path.rstrip("/") + ".conditions"
    conditions.write.mode("overwrite").parquet(path)
    return spark.read.schema(conditions.schema).parquet(path)


def delivery_update_rows(
    raw: dict[str, DataFrame], updates: DataFrame, conditions: DataFrame | None = None
) -> DataFrame:
    """Fact rows for every delivered night, from its latest delivered version."""
    return update_rows(raw, latest_deliveries(updates).select(*CALENDAR_RAW), conditions=conditions)


def merge_deliveries(
    spark: SparkSession,
    fact_path: str,
    raw: dict[str, DataFrame],
    updates: DataFrame,
    conditions: DataFrame | None = None,
) -> int:
    """Merge the rebuilt delivered nights into the stored fact.

    Returns how many update keys several update rows write (amenity ties or
    repeated listing rows); the merge keeps all those rows, and
    the table's ``.duplicate_keys`` folder lists the keys.
    """
    rows = delivery_update_rows(raw, updates, conditions)
    merged = tables.upsert(spark, fact_path, rows, NIGHT, partition_of="date", cluster_by=NIGHT)
    report = fact_path.rstrip("/") + ".duplicate_keys"
    tables.duplicate_keys(merged, NIGHT).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report).count()


def lookback(df: DataFrame, date_col: str, as_of: dt.date | str | None, days: int = 7) -> DataFrame:
    """Rows dated on or after ``as_of - days`` (all later dates included).

    ``as_of`` of None means today; pass a fixed date wherever results are
    compared.  Apply it to the spine of a rebuild, never to the events.
    """
    return df.where(F.col(date_col) >= date_cutoff(as_of, days))


def lookback_rows(
    raw: dict[str, DataFrame], current_calendar: DataFrame, as_of: dt.date | str, days: int
) -> DataFrame:
    """Fact rows rebuilt over the current calendar for nights on or after
    ``as_of - days``.  The spine is narrowed, never the events, so reviews
    and changes of any date still count toward those nights."""
    return update_rows(raw, lookback(current_calendar, "date", as_of, days))


def delivery_days(updates: DataFrame) -> DataFrame:
    """One row per delivery: the UTC date of its ``loaded_at``."""
    return updates.select(utc_date("loaded_at").alias("delivery")).distinct()


def replay_deliveries(
    spark: SparkSession,
    fact_path: str,
    progress_path: str,
    raw: dict[str, DataFrame],
    updates: DataFrame,
) -> list[dt.date]:
    """Apply deliveries one by one in delivery order, recording each one.

    A delivery is the set of update rows whose ``loaded_at`` falls on one
    UTC date.  After each merge the delivery date is appended to a progress
    table; a restarted run skips the recorded ones and resumes after the
    last, and a finished run changes nothing.  Each merge is idempotent, so
    a stop between a merge and its record only repeats that merge.
    Returns the deliveries applied by this call.

    The Spark driver collects only the list of delivery dates, one per day.
    """
    done: set[dt.date] = set()
    if tables.table_exists(spark, progress_path):
        done = {r.delivery for r in spark.read.parquet(progress_path).collect()}
    last_done = max(done, default=dt.date.min)
    pending = sorted(r.delivery for r in delivery_days(updates).collect() if r.delivery > last_done)
    if not pending:
        return []
    conditions = store_conditions(spark, fact_path, raw, updates.where(utc_date("loaded_at") >= F.lit(pending[0])))
    applied = []
    for day in pending:
        batch = updates.where(utc_date("loaded_at") == F.lit(day))
        merge_deliveries(spark, fact_path, raw, batch, conditions)
        spark.createDataFrame([(day,)], "delivery date").write.mode("append").parquet(progress_path)
        applied.append(day)
        log.info("applied delivery %s", day)
    return applied


def drift(stored: DataFrame, fresh: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """Keys whose stored rows and fresh rows differ as multisets of all values.

    NULLs compare equal to NULLs, and floating-point values within the relative
    ``tolerance``.  The few rows of a key are compared side by side, in order of
    their exact values first.  Output: ``keys``, ``stored_rows``, ``fresh_rows``
    (row counts, 0 when absent).
    """
    floats = [f.name for f in fresh.schema.fields if f.dataType.typeName() in ("double", "float")]
    exact = [c for c in fresh.columns if c not in floats and c not in keys]
    row = F.struct(*exact, *floats)

    def side(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(*keys, F.lit(is_stored).alias("_stored"), row.alias("_row"))

    def rows(is_stored: bool) -> F.Column:
        return F.sort_array(F.collect_list(F.when(F.col("_stored") == is_stored, F.col("_row"))))

    def same(a: F.Column, b: F.Column) -> F.Column:
        equal = F.lit(True)
        for c in exact:
            equal = equal & a[c].eqNullSafe(b[c])
        for c in floats:
            near = F.abs(a[c] - b[c]) <= tolerance * F.greatest(F.abs(a[c]), F.abs(b[c]))
            equal = equal & (a[c].eqNullSafe(b[c]) | F.coalesce(near, F.lit(False)))
        return equal

    # By the first key alone: rows that share it are much alike, and compress well when they travel together.
    both = side(stored, True).unionByName(side(fresh, False)).repartition(keys[0]).groupBy(*keys).agg(
        rows(True).alias("_s"), rows(False).alias("_f")
    )
    matched = F.forall(F.arrays_zip("_s", "_f"), lambda pair: same(pair["_s"], pair["_f"]))
    return both.where((F.size("_s") != F.size("_f")) | ~matched).select(
        *keys, F.size("_s").cast("long").alias("stored_rows"), F.size("_f").cast("long").alias("fresh_rows")
    )
