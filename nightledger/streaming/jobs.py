"""Streaming maintenance of stored tables.

Each job reads a source with ``readStream`` and its declared schema and
keeps a stored table current.  Progress lives in a checkpoint folder: a
restarted query resumes after the last committed micro-batch, and every
sink write is idempotent, so a batch replayed after a failure changes
nothing further.  ``availableNow`` runs process what has landed and stop;
any other trigger keeps the query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightledger import schemas
from nightledger.functions.conversions import utc_date, utc_midnight
from nightledger.operators import tables
from nightledger.plans import incremental, staging
from nightledger.sources import read_stream

NIGHT = schemas.FACT_KEYS


def _start(stream: DataFrame, checkpoint: str, handler=None, output_mode: str = "update",
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _keyed_upsert(spark: SparkSession, table_path: str, keys: list[str]):
    """A batch handler that replaces the batch's keys in a bucket-partitioned table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if tables.table_exists(spark, table_path):
            tables.upsert(spark, table_path, batch, keys, cluster_by=keys, bucket_of=keys[0])
        else:
            tables.write_table(batch, table_path, cluster_by=keys, bucket_of=keys[0])

    return handle


def calendar_updates_upsert(
    spark: SparkSession, location: str, table_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep a table with the latest delivered version of every listing-night.

    A row replaces the stored version only when its ``loaded_at`` is
    greater, so late arrivals never win.  The table is partitioned by month
    of the night, so a batch rewrites only the months it touches.
    """
    stream = read_stream(spark, "calendar_updates", location, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.upsert_latest(spark, table_path, batch, NIGHT, "loaded_at", partition_of="date")

    return _start(stream, checkpoint, handle, "append", available_now)


def review_totals(
    spark: SparkSession, location: str, table_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep per-listing review totals: rows, scored rows, mean score, latest date.

    Rows without a review id are dropped.  The totals live in the query's
    state store; each batch emits the listings whose totals changed, and
    those rows replace their keys in a table partitioned by a hash bucket of
    the listing, so a batch rewrites only the buckets it touches.  The rows
    carry whole totals, so arrival order and replays do not change the table.
    """
    reviews = staging.stage_reviews(read_stream(spark, "generated_reviews", location, max_files_per_trigger))
    totals = reviews.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_score").alias("scored_reviews"),
        F.avg("review_score").alias("avg_score"),
        F.max("review_date").alias("latest_review_date"),
    )

    return _start(totals, checkpoint, _keyed_upsert(spark, table_path, ["listing_id"]), "update", available_now)


def current_amenities(
    spark: SparkSession, location: str, table_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep each listing's current amenity list: the change with the greatest
    instant, equal instants broken by the greater list (a list beats NULL).

    The pick is a ``max`` kept in the state store, so an older change that
    arrives late never replaces a newer one.  Changed listings replace their
    rows in a table partitioned by a hash bucket of the listing.
    """
    changes = staging.stage_amenity_changes(
        read_stream(spark, "amenities_changelog", location, max_files_per_trigger)
    ).where(F.col("change_at").isNotNull())
    latest = changes.groupBy("listing_id").agg(
        F.max(F.struct(F.col("change_at").alias("a"), F.col("amenities_json").alias("p"))).alias("_m")
    ).select("listing_id", F.col("_m.a").alias("change_at"), F.col("_m.p").alias("amenities_json"))

    return _start(latest, checkpoint, _keyed_upsert(spark, table_path, ["listing_id"]), "update", available_now)


def daily_review_counts(
    spark: SparkSession, location: str, table_path: str, checkpoint: str,
    lateness: str = "3 days", max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Emit review counts per listing and review day once the watermark passes the day.

    The event time is the review day at 00:00 UTC.  A day's count is
    appended once, after the latest event time seen moves more than
    ``lateness`` past the end of the day; rows arriving after that are
    dropped by the watermark.  Appends go to a Parquet file sink, which
    commits each batch exactly once.
    """
    reviews = staging.stage_reviews(read_stream(spark, "generated_reviews", location, max_files_per_trigger))
    counts = (
        reviews.where(F.col("review_date").isNotNull())
        .withColumn("event_time", utc_midnight("review_date"))
        .withWatermark("event_time", lateness)
        .groupBy("listing_id", F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("review_count"))
        .select("listing_id", utc_date(F.col("window.start")).alias("review_date"), "review_count")
    )
    writer = (
        counts.writeStream.format("parquet").option("path", table_path)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def fact_incremental(
    spark: SparkSession, location: str, raw: dict[str, DataFrame], fact_path: str,
    versions_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Rebuild and merge fact rows for calendar deliveries as they arrive.

    A night is rebuilt only from a version newer than the one already
    applied (tracked per night in ``versions_path``), so late rows never
    win.  The fact is merged first and the versions second: a batch
    replayed after a stop in between only repeats an idempotent merge.
    """
    stream = read_stream(spark, "calendar_updates", location, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = incremental.latest_deliveries(batch)
        if tables.table_exists(spark, versions_path):
            applied = tables.read_table(spark, versions_path).withColumnRenamed("loaded_at", "_applied")
            latest = latest.join(applied, on=NIGHT, how="left").where(
                F.col("_applied").isNull() | (F.col("loaded_at") > F.col("_applied"))
            ).drop("_applied")
        latest = latest.persist()
        try:
            rows = incremental.update_rows(raw, latest.select(*incremental.CALENDAR_RAW))
            tables.upsert(spark, fact_path, rows, NIGHT, partition_of="date", cluster_by=NIGHT)
            tables.upsert_latest(
                spark, versions_path, latest.select(*NIGHT, "loaded_at"), NIGHT, "loaded_at", partition_of="date"
            )
        finally:
            latest.unpersist()

    return _start(stream, checkpoint, handle, "append", available_now)
