"""Every version of each calendar night with the time it was valid.

The stored table keeps all versions, also deliveries that changed nothing (``changed``
is false): when one arrives late and takes its place among the others, they may turn out
to be changes after all.  ``valid_versions`` leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger import schemas
from nightledger.operators import tables

NIGHT = schemas.FACT_KEYS
VALUES = ["available", "reservation_id", "price", "minimum_nights", "maximum_nights"]


def versions(rows: DataFrame) -> DataFrame:
    """Calendar rows with ``valid_from`` put in order: adds ``changed`` and ``valid_to``.

    Rows without ``valid_from`` are their night's first version.  A later version that
    repeats the single row before it changes nothing.  Exact repeats count once.  All steps
    share one placement of the rows by night, and a night has few versions.
    """
    night = Window.partitionBy(*NIGHT)
    in_order = night.orderBy(F.col("valid_from").asc_nulls_first())
    counted = rows.select(*NIGHT, *VALUES, "valid_from").repartition(*NIGHT).distinct().withColumn(
        "_rows", F.count("*").over(Window.partitionBy(*NIGHT, "valid_from"))
    )
    own = F.struct(*VALUES, F.lit(1).cast("long").alias("_rows"))
    before = F.lag(F.struct(*VALUES, "_rows")).over(in_order)
    placed = counted.withColumn("changed", F.col("valid_from").isNull() | ~own.eqNullSafe(before))
    following = in_order.rowsBetween(1, Window.unboundedFollowing)
    return placed.withColumn("valid_to", F.min(F.when(F.col("changed"), F.col("valid_from"))).over(following)).drop("_rows")


def _delivered(updates: DataFrame) -> DataFrame:
    return updates.select(*NIGHT, *VALUES, F.col("loaded_at").alias("valid_from"))


def start_history(calendar: DataFrame, updates: DataFrame, path: str) -> None:
    """Store a new history of the scraped calendar and the deliveries so far."""
    scraped = calendar.select(*NIGHT, *VALUES, F.lit(None).cast("timestamp").alias("valid_from"))
    tables.write_table(versions(scraped.unionByName(_delivered(updates))), path, cluster_by=NIGHT, partition_of="date")


def add_deliveries(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Put deliveries in their place in a stored history, whenever they arrive.

    Only the nights with a version that the history lacks are written again, so taking a
    delivery twice changes nothing.
    """
    tables.finish_merge(spark, path)
    stored = tables.read_table(spark, path)
    new = _delivered(updates).join(stored.select(*NIGHT, "valid_from"), [*NIGHT, "valid_from"], "left_anti")
    known = stored.join(new.select(*NIGHT).distinct(), NIGHT, "left_semi")
    rows = versions(known.select(*new.columns).unionByName(new)).select(*stored.columns)
    tables.upsert(spark, path, rows, NIGHT, partition_of="date", cluster_by=NIGHT)


def valid_versions(stored: DataFrame) -> DataFrame:
    """The versions of a stored history that changed something, with the time each was valid."""
    return stored.where("changed").select(
        *NIGHT, *VALUES, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def calendar_at(stored: DataFrame, instant: object) -> DataFrame:
    """The distinct calendar rows as they stood at an instant."""
    at = F.lit(instant)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    going_on = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return stored.where(F.col("changed") & begun & going_on).select(*NIGHT, *VALUES)
