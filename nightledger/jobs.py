"""Runnable jobs: each takes a Spark session and the folder holding the raw
sources (one ``<source>.parquet`` per source) and returns a DataFrame.

Jobs that store tables write them under a new folder in the shared
checkpoint location (``storage.job_dir``) and return what they read back.
Fixed parameters (cut-off dates, run times) are arguments with the values a
daily run on the sample data would use; none reads today's date.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger import schemas, storage
from nightledger.functions import text
from nightledger.functions import conversions
from nightledger.functions.conversions import utc_date
from nightledger.operators import quality, tables, temporal
from nightledger.plans import (
    analytics,
    audiences,
    build,
    forecast,
    history,
    incremental,
    models,
    namespaces,
    prices,
    quarantine,
    refresh,
    schedule,
    staging,
    stays,
    trends,
)
from nightledger.plans import checks as declared
from nightledger.sources import publish_view, read_source, read_sources
from nightledger.streaming import jobs as streams

log = logging.getLogger(__name__)

NIGHT = schemas.FACT_KEYS
LOOKBACK_AS_OF = dt.date(2025, 4, 7)
LOOKBACK_DAYS = 7
#: The daily runs, at 06:00 UTC, in which the sample's deliveries arrive.
RUNS = [dt.datetime(2025, 3, 31, 6, tzinfo=dt.timezone.utc) + dt.timedelta(days=n) for n in range(9)]
KNOWN_UNTIL = dt.date(2024, 12, 31)
FRESHNESS_AS_OF = dt.datetime(2025, 4, 8, 6, 0, 0, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- helpers

def _staged(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return staging.stage_all(read_sources(spark, source_dir))


def _fact(stg: dict[str, DataFrame], **kw) -> DataFrame:
    return models.listing_day_fact(
        stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"],
        stg["stg_amenities_changelog"], **kw,
    )


def _enriched(stg: dict[str, DataFrame]) -> DataFrame:
    return models.listing_calendar_enriched(
        stg["stg_calendar"], stg["stg_listings"], stg["stg_generated_reviews"], stg["stg_amenities_changelog"]
    )


def _fact_without_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact for reports that do not use the review mean; the reviews are not read."""
    return _fact({**_staged(spark, source_dir), "stg_generated_reviews": None}).drop("avg_review_score")


def _spine(stg: dict[str, DataFrame]) -> DataFrame:
    # Repeated nights are fine: the sweep groups the spine itself.
    return stg["stg_calendar"].select(*NIGHT)


def _current_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.apply_updates(
        read_source(spark, "listing_calendar", source_dir), read_source(spark, "calendar_updates", source_dir)
    )


def _stored_full_refresh(
    spark: SparkSession, source_dir: str, label: str, target: str | None = None, keep: bool = True
) -> str:
    """The path of a stored fact: a new table, or ``target``.

    A fact that ``target`` already holds is kept, for the caller to merge into,
    unless ``keep`` is false.
    """
    path = target or storage.job_dir(spark, label) + "/fct_listing_day"
    if target and keep and tables.table_exists(spark, target):
        return path
    tables.write_table(_fact(_staged(spark, source_dir)), path, cluster_by=NIGHT, partition_of="date")
    return path


def _stored_after_merge(spark: SparkSession, source_dir: str, label: str, target: str | None = None) -> str:
    path = _stored_full_refresh(spark, source_dir, label, target)
    raw = read_sources(spark, source_dir)
    n = incremental.merge_deliveries(spark, path, raw, read_source(spark, "calendar_updates", source_dir))
    if n:
        log.warning("%d update keys were written by more than one update row", n)
    return path


def _stored_after_lookback(spark: SparkSession, source_dir: str, label: str, target: str | None = None) -> str:
    path = _stored_full_refresh(spark, source_dir, label, target)
    raw = read_sources(spark, source_dir)
    rows = incremental.lookback_rows(raw, _current_calendar(spark, source_dir), LOOKBACK_AS_OF, LOOKBACK_DAYS)
    tables.upsert(spark, path, rows, NIGHT, partition_of="date", cluster_by=NIGHT)
    return path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- sources and staging

def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the four raw sources, read whole with its declared schema."""
    return _union([
        read_source(spark, name, source_dir).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("source"), "row_count")
        for name in schemas.CORE_SOURCES
    ])


def stage_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed listings, published as ``stg_listings``."""
    return publish_view(staging.stage_listings(read_source(spark, "listings", source_dir)), "stg_listings")


def stage_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed calendar nights, published as ``stg_calendar``."""
    return publish_view(staging.stage_calendar(read_source(spark, "listing_calendar", source_dir)), "stg_calendar")


def stage_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed reviews with an id, published as ``stg_generated_reviews``."""
    return publish_view(
        staging.stage_reviews(read_source(spark, "generated_reviews", source_dir)), "stg_generated_reviews"
    )


def stage_amenity_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed amenity change log, published as ``stg_amenities_changelog``."""
    return publish_view(
        staging.stage_amenity_changes(read_source(spark, "amenities_changelog", source_dir)),
        "stg_amenities_changelog",
    )


def view_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged calendar as ``staging.stg_calendar`` and read it back by name."""
    namespaces.publish_staging(spark, source_dir)
    return spark.newSession().table("staging.stg_calendar")


def filter_null_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw review rows that have a review id."""
    return staging.drop_null_keys(read_source(spark, "generated_reviews", source_dir), ["id"])


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen staged listing attributes the enriched calendar uses."""
    return models.project_listing_attributes(staging.stage_listings(read_source(spark, "listings", source_dir)))


def cast_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly cast listing ids, host dates and ratings; bad values fail the job."""
    return staging.stage_listings(read_source(spark, "listings", source_dir)).select(
        "listing_id", "host_id", "host_since", "review_score_rating"
    )


def cast_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first number in bathroom text, as text and as a double; never fails."""
    return read_source(spark, "listings", source_dir).select(
        F.col("id").alias("listing_id"), "bathrooms_text",
        text.first_number_text("bathrooms_text").alias("number_text"),
        text.bathroom_count("bathrooms_text").alias("number"),
    )


def timestamp_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each amenity change instant with its UTC calendar day."""
    return read_source(spark, "amenities_changelog", source_dir).select(
        "listing_id", "change_at", utc_date("change_at").alias("change_date")
    )


def date_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged calendar nights on or after 2025-04-07 minus 7 days."""
    cal = staging.stage_calendar(read_source(spark, "listing_calendar", source_dir))
    return cal.where(F.col("date") >= conversions.date_cutoff(LOOKBACK_AS_OF, LOOKBACK_DAYS))


# ---------------------------------------------------------------- column functions

def text_like_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each host verification text matches ``%government_id%`` in any case."""
    return read_source(spark, "listings", source_dir).select(
        F.col("id").alias("listing_id"), "host_verifications",
        text.like_ci("host_verifications", "government_id").alias("matches"),
    )


def amenity_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten amenity flags of every change-log row."""
    ch = read_source(spark, "amenities_changelog", source_dir)
    return ch.select("listing_id", "change_at", *[c.alias(n) for n, c in text.amenity_flags("amenities").items()])


def verification_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten host-verification flags of every listing row."""
    ls = read_source(spark, "listings", source_dir)
    return ls.select(
        F.col("id").alias("listing_id"),
        *[c.alias(n) for n, c in text.verification_flags("host_verifications").items()],
    )


def bathroom_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of bathrooms parsed from each listing's bathroom text."""
    return read_source(spark, "listings", source_dir).select(
        F.col("id").alias("listing_id"), "bathrooms_text", text.bathroom_count("bathrooms_text").alias("bathrooms")
    )


def bathroom_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared or private bathroom from each listing's bathroom text."""
    return read_source(spark, "listings", source_dir).select(
        F.col("id").alias("listing_id"), "bathrooms_text", text.bathroom_type("bathrooms_text").alias("bathroom_type")
    )


def booked_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each calendar night's revenue: its price when booked, else 0."""
    cal = read_source(spark, "listing_calendar", source_dir)
    return cal.select("listing_id", "date", "reservation_id", "price",
                      conversions.booked_revenue("reservation_id", "price").alias("revenue"))


# ---------------------------------------------------------------- aggregations, windows, joins

def distinct_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (listing_id, date) nights of the calendar."""
    return temporal.distinct_spine(read_source(spark, "listing_calendar", source_dir), NIGHT)


def group_max_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest amenity change day on or before each distinct night."""
    stg = _staged(spark, source_dir)
    return temporal.latest_change_day(_spine(stg), stg["stg_amenities_changelog"], ["listing_id"], "date", "change_at")


def group_avg_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows and mean score per listing and review day."""
    reviews = staging.stage_reviews(read_source(spark, "generated_reviews", source_dir))
    return temporal.group_mean(reviews, ["listing_id", "review_date"], "review_score", "review_rows", "avg_review_score")


def cumulative_mean_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean of each listing's review scores as of each distinct night."""
    stg = _staged(spark, source_dir)
    return temporal.cumulative_mean(
        _spine(stg), stg["stg_generated_reviews"], ["listing_id"], "date", "review_date", "review_score",
        count_name="review_count", mean_name="avg_review_score",
    )


def join_inner_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar nights inner-joined to listings on listing id."""
    stg = _staged(spark, source_dir)
    return stg["stg_calendar"].join(stg["stg_listings"], on="listing_id", how="inner").select(
        "listing_id", "date", "nightly_price", "listing_name", "host_id"
    )


def join_left_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar nights left-joined to the daily review means on (listing_id, date)."""
    stg = _staged(spark, source_dir)
    daily = models.reviews_daily(stg["stg_calendar"], stg["stg_generated_reviews"])
    return stg["stg_calendar"].select("listing_id", "date", "nightly_price").join(daily, on=NIGHT, how="left")


def join_left_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct night paired with each of the listing's reviews dated on or before it."""
    stg = _staged(spark, source_dir)
    reviews = stg["stg_generated_reviews"].select("listing_id", "review_id", "review_score", "review_date")
    return temporal.range_join(_spine(stg), reviews, ["listing_id"], "date", "review_date").select(
        "listing_id", "date", "review_id", "review_score", "review_date"
    )


def join_latest_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amenity lists recorded on each night's latest change day."""
    stg = _staged(spark, source_dir)
    changes = stg["stg_amenities_changelog"]
    days = temporal.latest_change_day(_spine(stg), changes, ["listing_id"], "date", "change_at")
    return temporal.join_latest_payload(days, changes, ["listing_id"], "change_at", "amenities_json").select(
        "listing_id", "date", "last_change_date", "amenities_json"
    )


def join_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backward as-of join of nights to the change log at day precision, all ties kept."""
    stg = _staged(spark, source_dir)
    return temporal.asof_join(
        _spine(stg), stg["stg_amenities_changelog"], ["listing_id"], "date", "change_at", "amenities_json"
    )


def join_asof_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backward as-of join keeping exactly the latest change per night."""
    stg = _staged(spark, source_dir)
    return temporal.asof_join(
        _spine(stg), stg["stg_amenities_changelog"], ["listing_id"], "date", "change_at", "amenities_json",
        ties="latest",
    ).select("listing_id", "date", "change_at", "amenities_json")


# ---------------------------------------------------------------- models

def amenities_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amenity list and flags in force on each night, published as ``int_amenities_daily``."""
    stg = _staged(spark, source_dir)
    return publish_view(models.amenities_daily(stg["stg_calendar"], stg["stg_amenities_changelog"]), "int_amenities_daily")


def reviews_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score to date on each night, published as ``int_reviews_daily``."""
    stg = _staged(spark, source_dir)
    return publish_view(models.reviews_daily(stg["stg_calendar"], stg["stg_generated_reviews"]), "int_reviews_daily")


def listing_calendar_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched calendar, published as ``int_listing_calendar_enriched``."""
    return publish_view(_enriched(_staged(spark, source_dir)), "int_listing_calendar_enriched")


def listing_day_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listing-night fact: attributes, flags, revenue and review mean to date."""
    return _fact(_staged(spark, source_dir))


def model_catalog(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish all models in their layers' namespaces; every column as a later session finds it."""
    path = target or storage.job_dir(spark, "model_catalog") + "/fct_listing_day"
    tables.write_table(listing_day_fact(spark, source_dir), path, cluster_by=NIGHT)
    namespaces.publish_models(spark, source_dir, path)
    return namespaces.documented_columns(spark.newSession())


# ---------------------------------------------------------------- stored tables

def table_full_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the fact, store it replacing any earlier table, and read it back."""
    return tables.read_table(spark, _stored_full_refresh(spark, source_dir, "table_full_refresh", target, keep=False))


def clustered_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact range-clustered and sorted by (listing_id, date); read it back."""
    path = storage.job_dir(spark, "clustered_write") + "/fct_listing_day"
    tables.write_table(_fact(_staged(spark, source_dir)), path, cluster_by=NIGHT)
    return tables.read_table(spark, path)


def merge_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the rebuilt delivered nights into the stored fact; read it back."""
    return tables.read_table(spark, _stored_after_merge(spark, source_dir, "merge_upsert", target))


def calendar_apply_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the calendar with the latest delivered version of each night; read it back."""
    path = storage.job_dir(spark, "calendar_apply_updates") + "/listing_calendar_current"
    tables.write_table(_current_calendar(spark, source_dir), path, cluster_by=NIGHT, partition_of="date")
    return tables.read_table(spark, path)


def incremental_lookback(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge only the rebuilt nights on or after the cut-off into the stored fact."""
    return tables.read_table(spark, _stored_after_lookback(spark, source_dir, "incremental_lookback", target))


def schema_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge update rows in a new layout (no ``beds``, plus ``host_location``)
    into the stored fact, which adopts the layout without back-filling."""
    path = _stored_full_refresh(spark, source_dir, "schema_sync")
    raw = read_sources(spark, source_dir)
    delivered = incremental.latest_deliveries(read_source(spark, "calendar_updates", source_dir))
    rows = incremental.update_rows(raw, delivered.select(*incremental.CALENDAR_RAW), ["host_location"]).drop("beds")
    tables.upsert(spark, path, rows, NIGHT, partition_of="date", cluster_by=NIGHT)
    return tables.read_table(spark, path)


def update_batches_replay(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Apply the deliveries one by one in delivery order, recording progress."""
    path = _stored_full_refresh(spark, source_dir, "update_batches_replay", target)
    incremental.replay_deliveries(
        spark, path, path + ".progress", read_sources(spark, source_dir),
        read_source(spark, "calendar_updates", source_dir),
    )
    return tables.read_table(spark, path)


def scheduled_daily_runs(
    spark: SparkSession, source_dir: str, target: str | None = None, full_refresh: bool = False
) -> DataFrame:
    """Nine daily runs on one stored fact; returns the log of what each one changed.

    The fact and its log stay at ``target``: repeated runs change nothing there.  With
    ``full_refresh`` the fact is rebuilt first, with the deliveries taken so far.
    """
    path = target or storage.job_dir(spark, "scheduled_daily_runs") + "/fct_listing_day"
    raw, updates = read_sources(spark, source_dir), read_source(spark, "calendar_updates", source_dir)
    if full_refresh or not tables.table_exists(spark, path):
        schedule.rebuild(spark, path, raw)
    schedule.scheduled_runs(spark, path, raw, updates, RUNS)
    return schedule.run_log(spark, path)


def new_events_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None, known_until: dt.date = KNOWN_UNTIL
) -> DataFrame:
    """Merge the nights that reviews and amenity changes after ``known_until`` affect; returns them.

    A fact that ``target`` holds is brought up to date.  Otherwise one is stored first
    from the events up to that day.
    """
    path = target or storage.job_dir(spark, "new_events_refresh") + "/fct_listing_day"
    raw = read_sources(spark, source_dir)
    review_day, change_day = F.col("review_date"), utc_date("change_at")
    if not tables.table_exists(spark, path):
        known = {
            **raw, "generated_reviews": raw["generated_reviews"].where(review_day <= known_until),
            "amenities_changelog": raw["amenities_changelog"].where(change_day <= known_until),
        }
        tables.write_table(_fact(staging.stage_all(known)), path, cluster_by=NIGHT, partition_of="date")
    return refresh.merge_new_events(
        spark, path, raw, raw["generated_reviews"].where(review_day > known_until),
        raw["amenities_changelog"].where(change_day > known_until),
    )


def fact_drift_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights where the look-back-merged fact differs from a full rebuild."""
    stored = tables.read_table(spark, _stored_after_lookback(spark, source_dir, "fact_drift_audit"))
    raw = read_sources(spark, source_dir)
    fresh = incremental.update_rows(raw, _current_calendar(spark, source_dir))
    return incremental.drift(stored, fresh, NIGHT)


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the declared not-null columns of the raw sources."""
    raw = read_sources(spark, source_dir)
    uses = [c for c in declared.STAGING_CHECKS if c.kind == quality.NOT_NULL and c.relation in raw]
    report = quality.run_checks(raw, uses)
    return report.select("relation", F.col("columns").alias("column_name"), "failures")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of declared-unique raw columns that occur more than once."""
    return _union([
        quality.unique(read_source(spark, rel, source_dir), "id").select(
            F.lit(rel).alias("relation"), F.lit("id").alias("column_name"), "value", "occurrences"
        )
        for rel in ("listings", "generated_reviews")
    ])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values outside each declared accepted set, with row counts."""
    uses = [("listing_calendar", "available", list(declared.BOOLEANS)),
            ("generated_reviews", "review_score", list(declared.SCORES))]
    return _union([
        quality.accepted_values(read_source(spark, rel, source_dir), col, values).select(
            F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
            F.col("value").cast("string").alias("value"), "occurrences",
        )
        for rel, col, values in uses
    ])


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child listing ids with no listing, per child source, with their row counts."""
    listings = read_source(spark, "listings", source_dir)
    return _union([
        quality.relationships(read_source(spark, rel, source_dir), "listing_id", listings, "id").select(
            F.lit(rel).alias("relation"), "listing_id", "orphan_rows"
        )
        for rel in ("listing_calendar", "generated_reviews", "amenities_changelog")
    ])


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """(listing_id, date) pairs repeated in the daily models or the enriched calendar."""
    stg = _staged(spark, source_dir)
    # The three relations share one night state: keep it while they are checked,
    # store the findings, and release it.
    state = models.night_state(
        stg["stg_calendar"], stg["stg_generated_reviews"], stg["stg_amenities_changelog"]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    path = storage.job_dir(spark, "check_unique_combination") + "/repeated_nights"
    try:
        frames = {
            "int_amenities_daily": models.amenities_daily_from_state(state, stg["stg_amenities_changelog"]),
            "int_reviews_daily": models.reviews_daily_from_state(state),
            "int_listing_calendar_enriched": models.enriched_from_state(
                stg["stg_calendar"], state, stg["stg_listings"], stg["stg_amenities_changelog"]
            ),
        }
        found = _union([
            quality.unique_combination(df, NIGHT).select(F.lit(rel).alias("relation"), "listing_id", "date", "occurrences")
            for rel, df in frames.items()
        ])
        tables.write_table(found, path)
    finally:
        state.unpersist()
    return tables.read_table(spark, path)


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched nights whose maximum stay is below the minimum stay."""
    enriched = _enriched({**_staged(spark, source_dir), "stg_generated_reviews": None})
    return quality.expression_is_true(enriched, declared.STAY_RULE).select(
        "listing_id", "date", "minimum_nights", "maximum_nights"
    )


def check_equal_rowcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the merged fact and of the enriched current calendar."""
    fact = tables.read_table(spark, _stored_after_merge(spark, source_dir, "check_equal_rowcount"))
    stg = staging.stage_all({**read_sources(spark, source_dir), "listing_calendar": _current_calendar(spark, source_dir)})
    counts = quality.equal_rowcount(fact, _enriched({**stg, "stg_generated_reviews": None}))
    return counts.select(F.col("count_a").alias("count_fact"), F.col("count_b").alias("count_enriched"), "failures")


def duplicate_update_keys_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights that several rebuilt update rows would write."""
    raw = read_sources(spark, source_dir)
    delivered = incremental.latest_deliveries(read_source(spark, "calendar_updates", source_dir))
    stg = staging.stage_all({**raw, "listing_calendar": delivered.select(*incremental.CALENDAR_RAW)})
    # Reviews never repeat a night, so the largest source is not read.
    rows = _fact({**stg, "stg_generated_reviews": None}, few_listings=True)
    return tables.duplicate_keys(rows, NIGHT)


def source_freshness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """How recent each time-stamped source is at 2025-04-08 06:00 UTC."""
    return analytics.source_freshness(
        read_source(spark, "generated_reviews", source_dir),
        read_source(spark, "amenities_changelog", source_dir),
        read_source(spark, "calendar_updates", source_dir),
        FRESHNESS_AS_OF,
    )


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 41 declared checks over sources, staged and intermediate views and
    the fully refreshed stored fact."""
    raw = read_sources(spark, source_dir)
    stage = build.staging_layer(raw)
    path = storage.job_dir(spark, "check_suite") + "/fct_listing_day"
    inter = build.intermediate_layer(stage.frames, path + ".enriched")
    mart = build.mart_layer(spark, inter.frames[build.ENRICHED], path, full_refresh=True)
    return _union([stage.report, inter.report, mart.report])


def staging_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged views in their namespace and run the 24 source and staging checks."""
    namespaces.publish_staging(spark, source_dir)
    return build.staging_layer(read_sources(spark, source_dir)).report


def intermediate_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the intermediate views and run the 12 intermediate checks."""
    stage = build.staging_layer(read_sources(spark, source_dir))
    copy = storage.job_dir(spark, "intermediate_layer_build") + "/enriched"
    return build.intermediate_layer(stage.frames, copy).report


def stored_mart_checks(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The 5 mart checks on the stored fact at ``target`` as it stands, which they only read.

    Without a target they check the fact that ``merge_upsert`` leaves.
    """
    path = target or _stored_after_merge(spark, source_dir, "stored_mart_checks")
    raw = {**read_sources(spark, source_dir), "listing_calendar": _current_calendar(spark, source_dir)}
    # Only the rows of the enriched calendar count here, and reviews never repeat one.
    enriched = _enriched({**staging.stage_all(raw), "stg_generated_reviews": None})
    return build.mart_checks(tables.read_table(spark, path), enriched)


def quarantined_fact_build(
    spark: SparkSession, source_dir: str, target: str | None = None, full_refresh: bool = False
) -> DataFrame:
    """The daily build on the source rows that break no check; returns the stored fact.

    ``<fact>.sources`` keeps the other rows, with the checks they break.  Of several
    changes on one day only the latest applies, so each night has one row.
    """
    path = target or storage.job_dir(spark, "quarantined_fact_build") + "/fct_listing_day"
    remaining = quarantine.set_aside(spark, read_sources(spark, source_dir), path + ".sources")
    report = build.gated_build(spark, remaining, path, full_refresh, ties="latest").collect()
    if failed := quality.failed(report):
        raise RuntimeError(f"the remaining rows break checks: {failed}")
    return tables.read_table(spark, path)


def gated_build(
    spark: SparkSession, source_dir: str, target: str | None = None, full_refresh: bool = False
) -> DataFrame:
    """The daily layered build with its gates.

    It merges into the fact that ``target`` holds, or replaces it with ``full_refresh``;
    without a target it starts a new table.
    """
    path = target or storage.job_dir(spark, "gated_build") + "/fct_listing_day"
    return build.gated_build(spark, read_sources(spark, source_dir), path, full_refresh)


# ---------------------------------------------------------------- reports

def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing nights inside each listing's calendar span."""
    return analytics.calendar_gaps(read_source(spark, "listing_calendar", source_dir))


def reservation_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays per listing and reservation code: first and last night, nights, revenue."""
    return analytics.reservation_stays(read_source(spark, "listing_calendar", source_dir))


def stay_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays and revenue per month of first night and stay length."""
    return analytics.stay_length_distribution(read_source(spark, "listing_calendar", source_dir))


def listing_month_occupancy_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly occupancy and revenue per listing from the fact."""
    return analytics.listing_month_occupancy_revenue(_fact_without_scores(spark, source_dir))


def neighborhood_day_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily supply, bookings, revenue and mean price per neighborhood."""
    return analytics.neighborhood_day_summary(_fact_without_scores(spark, source_dir))


def host_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, nights, booked nights and revenue per host."""
    return analytics.host_revenue_summary(_fact_without_scores(spark, source_dir))


def host_portfolio_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings offered, nights booked and revenue per host and night."""
    return analytics.host_portfolio_daily(_fact_without_scores(spark, source_dir))


def marketplace_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy, daily rate and revenue by month, neighborhood, property and room type, with all subtotals."""
    return analytics.marketplace_metrics(_fact_without_scores(spark, source_dir))


def trailing_booked_listings(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """About how many listings were booked in the last 28, 91 and 365 days, per neighborhood and day.

    The daily summaries are stored at ``target``, where other periods can be asked of them.
    """
    path = target or storage.job_dir(spark, "trailing_booked_listings") + "/daily_booked_listings"
    tables.write_table(audiences.daily_booked_listings(_fact_without_scores(spark, source_dir)), path)
    return audiences.trailing_booked_listings(tables.read_table(spark, path), [28, 91, 365])


def amenity_flag_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights and revenue by each amenity flag's value."""
    return analytics.amenity_flag_revenue_summary(_fact_without_scores(spark, source_dir))


def amenity_validity_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing's amenity lists as validity ranges."""
    return analytics.amenity_validity_ranges(
        staging.stage_amenity_changes(read_source(spark, "amenities_changelog", source_dir))
    )


def listing_review_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stated review counts and ratings against the review events."""
    return analytics.listing_review_reconciliation(
        read_source(spark, "listings", source_dir),
        staging.stage_reviews(read_source(spark, "generated_reviews", source_dir)),
    )


def approx_price_quantiles_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile nightly price per neighborhood and month."""
    return analytics.approx_price_quantiles(_fact_without_scores(spark, source_dir))


def approx_distinct_booked_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct booked listings per neighborhood and month."""
    return analytics.approx_distinct_booked_listings(_fact_without_scores(spark, source_dir))


def approx_top_reviewed_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 listings with the most review events."""
    return analytics.top_reviewed_listings(staging.stage_reviews(read_source(spark, "generated_reviews", source_dir)))


def calendar_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each delivered night version changed: booked, freed, rebooked, repriced or new."""
    return analytics.calendar_change_events(
        read_source(spark, "listing_calendar", source_dir), read_source(spark, "calendar_updates", source_dir)
    )


def bookable_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shortest and longest stay a guest can book from each possible check-in night."""
    return stays.bookable_stays(_current_calendar(spark, source_dir))


def stranded_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of open nights that no bookable stay covers, with their asking price."""
    return stays.stranded_nights(_current_calendar(spark, source_dir))


def booking_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights and revenue on the books per month after each calendar delivery."""
    return trends.booking_pace(
        read_source(spark, "listing_calendar", source_dir), read_source(spark, "calendar_updates", source_dir)
    )


def review_score_drift(spark: SparkSession, source_dir: str, threshold: float = 0.25) -> DataFrame:
    """Listings whose review mean to date moves by more than a threshold within a month."""
    stg = _staged(spark, source_dir)
    return trends.review_score_drift(stg["stg_calendar"], stg["stg_generated_reviews"], threshold)


def amenity_gain_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy and revenue per night before and after listings gain each amenity."""
    changes = staging.stage_amenity_changes(read_source(spark, "amenities_changelog", source_dir))
    return trends.amenity_gain_effect(read_source(spark, "listing_calendar", source_dir), changes)


def calendar_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every version of each calendar night with the time it was valid.

    The history is stored at ``target``; a later call adds the deliveries it lacks.
    """
    path = target or storage.job_dir(spark, "calendar_history") + "/calendar_history"
    updates = read_source(spark, "calendar_updates", source_dir)
    if target and tables.table_exists(spark, target):
        history.add_deliveries(spark, path, updates)
    else:
        history.start_history(read_source(spark, "listing_calendar", source_dir), updates, path)
    return history.valid_versions(tables.read_table(spark, path))


def market_price_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each open night's price among the comparable listings a guest could book instead."""
    return prices.market_price_position(
        read_source(spark, "listings", source_dir), _current_calendar(spark, source_dir)
    )


def seasonal_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """How prices vary by month and weekday for the same listings."""
    return prices.seasonal_price_index(read_source(spark, "listing_calendar", source_dir))


def occupancy_forecast(spark: SparkSession, source_dir: str, as_of: dt.date = LOOKBACK_AS_OF) -> DataFrame:
    """How likely each open night from ``as_of`` on is to be booked."""
    raw = {**read_sources(spark, source_dir), "listing_calendar": _current_calendar(spark, source_dir)}
    work = storage.job_dir(spark, "occupancy_forecast") + "/past_nights"
    return forecast.occupancy_forecast(staging.stage_all(raw), as_of, work)


# ---------------------------------------------------------------- streams
# With a ``target`` folder, a stream keeps its table and progress there, and a later call
# goes on from where the last one ended.

def calendar_updates_stream_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stream the deliveries into a table of the latest version of each night."""
    base = target or storage.job_dir(spark, "calendar_updates_stream")
    q = streams.calendar_updates_upsert(spark, source_dir, base + "/calendar_current", base + "/_checkpoint")
    q.awaitTermination()
    return tables.read_table(spark, base + "/calendar_current")


def reviews_stream_running_score(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stream the reviews into per-listing totals."""
    base = target or storage.job_dir(spark, "reviews_stream_totals")
    q = streams.review_totals(spark, source_dir, base + "/review_totals", base + "/_checkpoint")
    q.awaitTermination()
    return tables.read_table(spark, base + "/review_totals")


def amenity_changes_stream_latest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stream the change log into each listing's current amenity list."""
    base = target or storage.job_dir(spark, "amenity_changes_stream")
    q = streams.current_amenities(spark, source_dir, base + "/current_amenities", base + "/_checkpoint")
    q.awaitTermination()
    return tables.read_table(spark, base + "/current_amenities")


def reviews_stream_daily_counts_watermark(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stream reviews into daily counts per listing, closed by a watermark."""
    base = target or storage.job_dir(spark, "reviews_stream_daily")
    q = streams.daily_review_counts(spark, source_dir, base + "/daily_review_counts", base + "/_checkpoint")
    q.awaitTermination()
    return spark.read.schema("listing_id bigint, review_date date, review_count bigint").parquet(
        base + "/daily_review_counts"
    )


def fact_stream_incremental_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stream the deliveries into the stored fact, newest version per night winning."""
    path = _stored_full_refresh(spark, source_dir, "fact_stream", target)
    q = streams.fact_incremental(
        spark, source_dir, read_sources(spark, source_dir), path, path + ".versions", path + ".checkpoint"
    )
    q.awaitTermination()
    return tables.read_table(spark, path)
