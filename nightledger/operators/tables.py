"""Stored tables on plain Parquet: full refresh, keyed merge, schema sync,
clustered layout and latest-version upserts.

Plain Parquet has no row-level updates, so a keyed merge rewrites whole
partitions.  Date-keyed tables are partitioned by a hidden month column
derived from a date that is part of the key, so a row never moves between
partitions and a merge touches only the months its updates fall in:

1. the updates and the stored rows of the months they touch are copied as they
   are, next to the table;
2. both copies are sorted together, which brings the rows of a key side by side;
   stored rows that an update replaces are dropped there, and the rest replaces just
   those months in the table (``partitionOverwriteMode=dynamic``).

So a merge shuffles the wide rows once, whatever the number of updates.

The table's ``.merges`` entry tells whether the last copies are complete and whether
they have been applied.  A merge that stops while it replaces months leaves complete copies, which
are applied before anything else happens to the table; one that stops earlier has not
touched it.  One writer at a time is assumed.  A change of columns rewrites the whole
table, in the same two steps.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger.operators import tasks

PARTITION = "_month"
BUCKET = "_bucket"
HIDDEN = (PARTITION, BUCKET)
BUCKETS = 64
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
MERGE_LOG = (
    "merge string, staged_schema string, keys array<string>, parts array<string>, order array<string>, "
    "whole boolean, applied boolean"
)


def month_key(day: Column | str) -> Column:
    """The month of a date as an integer ``yyyymm``: the partition value."""
    c = F.col(day) if isinstance(day, str) else day
    return (F.year(c) * 100 + F.month(c)).cast("int")


def bucket_key(col: Column | str, buckets: int = BUCKETS) -> Column:
    """A hash bucket of a key, ``0 .. buckets - 1``: the partition value of keyed tables."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def _layout(
    df: DataFrame, partition_of: str | None, cluster_by: list[str] | None, bucket_of: str | None = None
) -> tuple[DataFrame, list[str]]:
    parts: list[str] = []
    if partition_of:
        df = df.withColumn(PARTITION, month_key(partition_of))
        parts = [PARTITION]
    elif bucket_of:
        df = df.withColumn(BUCKET, bucket_key(bucket_of))
        parts = [BUCKET]
    if cluster_by:
        order = parts + list(cluster_by)
        df = tasks.by_range(df, df.count(), order).sortWithinPartitions(*order)
    return df, parts


def write_table(
    df: DataFrame,
    path: str,
    cluster_by: list[str] | None = None,
    partition_of: str | None = None,
    bucket_of: str | None = None,
) -> None:
    """Create or fully replace a table: all earlier rows and columns go.

    ``cluster_by`` range-partitions and sorts the rows, so each file holds a
    sorted, non-overlapping key range.  ``partition_of`` names a date column
    whose month partitions the table; ``bucket_of`` names a key whose hash
    bucket partitions it instead.  The overwrite is static whatever the
    session's partition overwrite mode is, so no old partition survives.
    A rerun after a stop writes the same rows again.  An unfinished merge is given up.

    Finding the key ranges reads the rows once more, so they are first copied as they
    are, next to the table, and their plan runs once.
    """
    _settle(df.sparkSession, path)
    if cluster_by:
        df.write.mode("overwrite").parquet(_beside(path, "staging"))
        df = df.sparkSession.read.schema(df.schema).parquet(_beside(path, "staging"))
    out, parts = _layout(df, partition_of, cluster_by, bucket_of)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table without its hidden partition column, in its stored column order."""
    df = spark.read.parquet(path)
    return df.drop(*[c for c in HIDDEN if c in df.columns])


def _has_files(spark: SparkSession, path: str) -> bool:
    """False when the path holds no table; any other error in reading it is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return False
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at the path; finishes a merge that was stopped."""
    finish_merge(spark, path)
    return _has_files(spark, path)


def _beside(path: str, kind: str) -> str:
    return f"{path.rstrip('/')}.{kind}"


def _log(spark: SparkSession, path: str, row: tuple) -> None:
    # One entry is enough: the next merge begins only when the last one has been applied.
    spark.createDataFrame([row], MERGE_LOG).coalesce(1).write.mode("overwrite").parquet(_beside(path, "merges"))


def _unfinished(spark: SparkSession, path: str) -> list:
    """The logged merge whose copies are complete but not applied, if there is one."""
    if not _has_files(spark, _beside(path, "merges")):
        return []
    return spark.read.schema(MERGE_LOG).parquet(_beside(path, "merges")).where("NOT applied").collect()


def _settle(spark: SparkSession, path: str) -> None:
    for row in _unfinished(spark, path):
        _log(spark, path, (*row[:-1], True))


def finish_merge(spark: SparkSession, path: str) -> None:
    """Apply the copies of a merge that was stopped while it replaced partitions."""
    for row in _unfinished(spark, path):
        _apply(spark, path, row)


def _apply(spark: SparkSession, path: str, row: tuple) -> None:
    """Put the merged copies in place of the partitions they hold, or of the whole table."""
    _, schema, keys, parts, order, whole, _ = row
    read = spark.read.schema(T.StructType.fromJson(json.loads(schema)))
    merged = _replace_matched(
        read.parquet(_beside(path, "staging")), read.parquet(_beside(path, "updates")), keys, parts, order
    )
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    _log(spark, path, (*row[:-1], True))


def _replace_matched(
    stored: DataFrame, updates: DataFrame, keys: list[str], parts: list[str], order: list[str]
) -> DataFrame:
    """All updates and the stored rows whose key no update has, range-partitioned and sorted by ``order``.

    The ranges keep equal keys together, so finding the replaced rows needs no join and no further shuffle.
    """
    rows = stored.count() + updates.count()
    both = stored.withColumn("_new", F.lit(False)).unionByName(updates.withColumn("_new", F.lit(True)))
    updated = F.max("_new").over(Window.partitionBy(*parts, *keys))
    # A window groups NULL keys, which match nothing here.
    matched = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]) & F.col("_updated")
    return (
        tasks.by_range(both, rows, order).withColumn("_updated", updated).where(F.col("_new") | ~matched)
        .drop("_new", "_updated").sortWithinPartitions(*order)
    )


def sync_schema(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """Stored rows in a new layout: removed columns dropped, kept ones cast to
    their new type, new ones NULL (old rows are not back-filled)."""
    cols = []
    for f in schema.fields:
        if f.name in stored.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    cols += [F.col(c) for c in HIDDEN if c in stored.columns]
    return stored.select(*cols)


def duplicate_keys(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that more than one update row would write: ``keys``, ``occurrences``."""
    return (
        updates.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _same_layout(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _in_same_partitions(stored: DataFrame, rows: DataFrame, hidden: str) -> DataFrame:
    """Stored rows of the partitions that the given rows fall in.

    There is at most one partition per month of the key's date range, or per hash bucket,
    so broadcasting them is bounded by the calendar or the bucket count, not by the data.
    """
    return stored.join(F.broadcast(rows.select(hidden).distinct()), on=hidden, how="left_semi")


def stored_keys(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], partition_of: str) -> DataFrame:
    """The distinct ``keys`` of the given rows that the table holds; reads only their months."""
    stored = spark.read.parquet(path)
    if PARTITION in stored.columns:
        stored = _in_same_partitions(stored, rows.withColumn(PARTITION, month_key(partition_of)), PARTITION)
    return rows.select(*keys).distinct().join(stored.select(*keys), on=keys, how="left_semi")


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    partition_of: str | None = None,
    cluster_by: list[str] | None = None,
    bucket_of: str | None = None,
) -> DataFrame:
    """Keyed merge into a stored table: replace matched keys, insert new ones,
    keep the rest, delete nothing.  Returns the update rows, read from their stored copy.

    Keys compare by plain equality, so NULL keys never match.  An empty
    update set leaves the table as it is.  Every update
    row is written, so several update rows for one key all land (see
    ``duplicate_keys`` to report them first).  When the updates carry a
    different column layout, the table adopts it (``sync_schema``).
    """
    finish_merge(spark, path)
    stored = spark.read.parquet(path)
    stored_schema = T.StructType([f for f in stored.schema.fields if f.name not in HIDDEN])
    # Follow the stored layout: a table written without month or bucket partitions stays so.
    if PARTITION not in stored.columns:
        partition_of = None
    if BUCKET not in stored.columns:
        bucket_of = None
    rows, parts = _layout(updates, partition_of, None, bucket_of)
    # The updates are read several times below, so their plan runs once, into a copy.
    rows.write.mode("overwrite").parquet(_beside(path, "updates"))
    upd = spark.read.schema(rows.schema).parquet(_beside(path, "updates"))
    new_layout = not _same_layout(stored_schema, updates.schema)
    if new_layout:
        touched = sync_schema(stored, updates.schema)
    elif parts:
        touched = _in_same_partitions(stored, upd, parts[0])
    else:
        touched = stored
    # Joins on a column move it first; every write keeps the layout's order.
    touched = touched.select(*updates.columns, *parts)
    touched.write.mode("overwrite").parquet(_beside(path, "staging"))
    order = parts + list(cluster_by or keys)
    row = (uuid.uuid4().hex, touched.schema.json(), list(keys), parts, order, new_layout or not parts, False)
    _log(spark, path, row)
    _apply(spark, path, row)
    return upd.drop(*parts)


def latest_versions(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the one with the greatest version (ties broken by the
    remaining columns, so the pick is deterministic)."""
    others = [c for c in df.columns if c not in keys and c != version]
    best = F.max(F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others])).alias("_b")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_b.{c}").alias(c) for c in others], F.col("_b._v").alias(version)
    ).select(*df.columns)


def upsert_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    version: str,
    partition_of: str | None = None,
) -> None:
    """Merge a batch into a table holding the latest version of each key.

    A batch row replaces the stored row only when its version is greater,
    so rows that arrive late never win and replaying a batch changes nothing.
    """
    if not table_exists(spark, path):
        write_table(latest_versions(batch, keys, version), path, cluster_by=keys, partition_of=partition_of)
        return
    stored = read_table(spark, path)
    if partition_of:
        months = batch.select(month_key(partition_of).alias(PARTITION))
        stored = _in_same_partitions(spark.read.parquet(path), months, PARTITION).drop(PARTITION)
    touched = stored.join(batch.select(*keys).distinct(), on=keys, how="left_semi")
    best = latest_versions(touched.unionByName(batch), keys, version)
    upsert(spark, path, best, keys, partition_of=partition_of, cluster_by=keys)
