"""Keeping a stored fact current when reviews and amenity changes arrive.

An event can only change its listing's nights from its day on.  Those nights are rebuilt,
compared with what is stored, and only the ones that differ are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger import schemas
from nightledger.functions.conversions import utc_date
from nightledger.operators import tables
from nightledger.plans import incremental

NIGHT = schemas.FACT_KEYS
SCORE = "avg_review_score"


def nights_after(calendar: DataFrame, reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Calendar rows on or after the first of the given events of their listing."""
    days = reviews.select("listing_id", F.col("review_date").alias("_day")).unionByName(
        changes.select("listing_id", utc_date("change_at").alias("_day"))
    )
    first = days.groupBy("listing_id").agg(F.min("_day").alias("_day"))
    return calendar.join(first, "listing_id").where("date >= _day").select(*calendar.columns)


def changed_nights(stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Nights whose rows differ: ``score_before``, ``score_after`` and ``amenities_changed``.

    ``amenities_changed`` tells whether anything but the score differs, as multisets of rows.
    """
    rest = F.struct(*[c for c in rebuilt.columns if c not in (*NIGHT, SCORE)])
    sides = stored.select(*NIGHT, F.lit(False).alias("_new"), SCORE, rest.alias("_rest")).unionByName(
        rebuilt.select(*NIGHT, F.lit(True).alias("_new"), SCORE, rest.alias("_rest"))
    )

    def side(new: bool, col: str) -> Column:
        return F.when(F.col("_new") == new, F.col(col))

    nights = sides.groupBy(*NIGHT).agg(
        F.max(side(False, SCORE)).alias("score_before"), F.max(side(True, SCORE)).alias("score_after"),
        (~F.sort_array(F.collect_list(side(False, "_rest"))).eqNullSafe(F.sort_array(F.collect_list(side(True, "_rest"))))).alias("amenities_changed"),
    )
    near = F.abs(F.col("score_before") - F.col("score_after")) <= tolerance * F.greatest("score_before", "score_after")
    same_score = F.coalesce(near, F.col("score_before").isNull() & F.col("score_after").isNull())
    return nights.where(F.col("amenities_changed") | ~same_score)


def merge_new_events(
    spark: SparkSession, fact_path: str, raw: dict[str, DataFrame], reviews: DataFrame, changes: DataFrame
) -> DataFrame:
    """Rebuild the nights that new events affect and merge those that change; returns them.

    ``raw`` holds all events, the new ones included; ``reviews`` and ``changes`` are the
    new ones.  The changed nights are listed in the table's ``.changed`` folder, and a
    stopped run can simply be repeated.
    """
    beside = fact_path.rstrip("/")
    affected = nights_after(raw["listing_calendar"], reviews, changes)
    incremental.update_rows(raw, affected).write.mode("overwrite").parquet(f"{beside}.rebuilt")
    rebuilt = spark.read.parquet(f"{beside}.rebuilt")
    tables.finish_merge(spark, fact_path)
    stored = tables.read_table(spark, fact_path).join(rebuilt.select(*NIGHT).distinct(), NIGHT, "left_semi")
    changed_nights(stored.select(*rebuilt.columns), rebuilt).write.mode("overwrite").parquet(f"{beside}.changed")
    changed = spark.read.parquet(f"{beside}.changed")
    rows = rebuilt.join(changed.select(*NIGHT), NIGHT, "left_semi").select(*rebuilt.columns)
    tables.upsert(spark, fact_path, rows, NIGHT, partition_of="date", cluster_by=NIGHT)
    return changed
