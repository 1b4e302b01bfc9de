"""Resolve logical source names to locations and read them with declared schemas.

A location is a folder holding one Parquet dataset per source, named
``<source>.parquet`` (a single file or a folder of part files).  Reading
with the declared schema skips schema inference and keeps the types stable
whatever the files hold; column pruning and filters still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger import schemas


def source_path(location: str, name: str) -> str:
    """Path of a logical source under a location."""
    if name not in schemas.SOURCES:
        raise KeyError(f"unknown source {name!r}; known: {sorted(schemas.SOURCES)}")
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read one whole source with its declared schema."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(source_path(location, name))


def read_sources(
    spark: SparkSession, location: str, names: list[str] | None = None
) -> dict[str, DataFrame]:
    """Read several sources; by default the four the daily build needs."""
    return {n: read_source(spark, n, location) for n in (names or schemas.CORE_SOURCES)}


def read_stream(
    spark: SparkSession, name: str, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a source as a stream of the files that land under its path.

    The path is given as a glob, which matches its exact name only, so that it may be
    a single file as well as a folder that loaders keep adding part files to.
    """
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source_path(location, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model under its name so later models and jobs can read it.

    The view stores no rows: it is the model's plan, so reading it by name
    reflects the sources at read time and Catalyst inlines it into the plans
    that read it.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
