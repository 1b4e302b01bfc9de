"""Scheduled runs against one lasting fact, with a log of what each run changed.

A run takes the deliveries that have arrived by its time and that no earlier run took,
and merges their nights.  Beside the stored fact, ``<fact>.runs`` keeps a part for each run in

* ``taken``: the update rows it has taken, which ties every delivery to one run;
* ``planned``: its counts, noted before the merge changes what they compare with;
* ``log``: its counts once it has finished.

Each of them is written whole or not at all, in this order.  So a run that was stopped
goes on where it stopped when it is started again: it takes the same rows, its merge
gives the same table, and its counts stay those of the first attempt.  A finished run
does nothing when repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger import schemas
from nightledger.operators import tables
from nightledger.plans import incremental, models, staging

NIGHT = schemas.FACT_KEYS
COUNTS = "run_at timestamp, delivered_nights long, replaced_nights long, new_nights long, stored_rows long"
UPDATES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CALENDAR_UPDATES.fields)


def _parts(spark: SparkSession, fact_path: str, kind: str, schema: str) -> DataFrame:
    """What all runs have written of one kind, with the name of each one's ``run``."""
    path = f"{fact_path.rstrip('/')}.runs/{kind}"
    schema = f"{schema}, run string"
    return spark.read.schema(schema).parquet(path) if tables.table_exists(spark, path) else spark.createDataFrame([], schema)


def _write_part(df: DataFrame, fact_path: str, kind: str, run: str) -> None:
    df.write.mode("overwrite").parquet(f"{fact_path.rstrip('/')}.runs/{kind}/run={run}")


def run_log(spark: SparkSession, fact_path: str) -> DataFrame:
    """One row for each finished run on a stored fact."""
    return _parts(spark, fact_path, "log", COUNTS).drop("run")


def taken_updates(spark: SparkSession, fact_path: str) -> DataFrame:
    """The update rows that the runs on a stored fact have taken, each with its ``run``."""
    return _parts(spark, fact_path, "taken", UPDATES)


def _plan(spark: SparkSession, fact_path: str, raw: dict, updates: DataFrame, run_at: dt.datetime, run: str) -> None:
    """Fix what the run takes, and count its nights against the fact as it stands."""
    version = [*NIGHT, "loaded_at"]
    earlier = taken_updates(spark, fact_path).where(F.col("run") != run).select(*version)
    arrived = updates.where(F.col("loaded_at") <= F.lit(run_at))
    _write_part(arrived.join(earlier, version, "left_anti").select(*updates.columns), fact_path, "taken", run)
    nights = taken_updates(spark, fact_path).where(F.col("run") == run).select(*NIGHT).distinct()
    listed = nights.join(raw["listings"].select(F.col("id").alias("listing_id")), "listing_id", "left_semi")
    held = tables.stored_keys(spark, fact_path, listed, NIGHT, "date")
    delivered, updated, replaced = nights.count(), listed.count(), held.count()
    row = (run_at, delivered, replaced, updated - replaced, None)
    _write_part(spark.createDataFrame([row], COUNTS), fact_path, "planned", run)


def _name(run_at: dt.datetime) -> str:
    return run_at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def scheduled_runs(
    spark: SparkSession, fact_path: str, raw: dict[str, DataFrame], updates: DataFrame, times: list[dt.datetime]
) -> None:
    """The runs of several times, one after the other; those that have finished before do nothing.

    The amenities and review means of all nights they take are computed once, for all of them.
    """
    finished = {r.run for r in _parts(spark, fact_path, "log", COUNTS).select("run").collect()}
    due = [t for t in times if _name(t) not in finished]
    if not due:
        return
    taken = taken_updates(spark, fact_path)
    of_due = F.col("run").isin([_name(t) for t in due])  # taken by runs that were stopped
    version = [*NIGHT, "loaded_at"]
    arrived = updates.where(F.col("loaded_at") <= F.lit(max(due))).join(
        taken.where(~of_due).select(*version), version, "left_anti"
    )
    nights = arrived.select(*updates.columns).unionByName(taken.where(of_due).drop("run"))
    conditions = incremental.store_conditions(spark, fact_path, raw, nights)
    for run_at in due:
        scheduled_run(spark, fact_path, raw, updates, run_at, conditions)


def scheduled_run(
    spark: SparkSession,
    fact_path: str,
    raw: dict[str, DataFrame],
    updates: DataFrame,
    run_at: dt.datetime,
    conditions: DataFrame | None = None,
) -> None:
    """One run at its scheduled time on a stored fact; does nothing if it has finished before.

    A delivery that arrives late is taken by the next run, but never replaces a newer
    version of a night that an earlier run has merged.  ``conditions`` are those of
    ``incremental.store_conditions``, if they cover the nights it takes.
    """
    run = _name(run_at)
    if not _parts(spark, fact_path, "log", COUNTS).where(F.col("run") == run).isEmpty():
        return
    tables.finish_merge(spark, fact_path)
    if _parts(spark, fact_path, "planned", COUNTS).where(F.col("run") == run).isEmpty():
        _plan(spark, fact_path, raw, updates, run_at, run)
    planned = _parts(spark, fact_path, "planned", COUNTS).where(F.col("run") == run)
    if planned.first().delivered_nights:
        taken = taken_updates(spark, fact_path)
        own = taken.where(F.col("run") == run).drop("run")
        newest = taken.join(own.select(*NIGHT).distinct(), NIGHT, "left_semi").groupBy(*NIGHT).agg(
            F.max("loaded_at").alias("loaded_at")
        )
        due = own.join(newest, [*NIGHT, "loaded_at"], "left_semi").select(*updates.columns)
        incremental.merge_deliveries(spark, fact_path, raw, due, conditions)
    stored_rows = tables.read_table(spark, fact_path).count()
    _write_part(planned.drop("run").withColumn("stored_rows", F.lit(stored_rows).cast("long")), fact_path, "log", run)


def rebuild(spark: SparkSession, fact_path: str, raw: dict[str, DataFrame]) -> None:
    """Create the stored fact anew, with every delivery that a run has taken; the log stays."""
    calendar = incremental.apply_updates(raw["listing_calendar"], taken_updates(spark, fact_path).drop("run"))
    stg = staging.stage_all({**raw, "listing_calendar": calendar})
    fact = models.listing_day_fact(
        stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"], stg["stg_amenities_changelog"]
    )
    tables.write_table(fact, fact_path, cluster_by=NIGHT, partition_of="date")
