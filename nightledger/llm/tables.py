"""Small helpers the corpus operators share: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger import storage

# A word is a run of characters other than the ASCII white space \x20 and \x09-\x0D.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from that copy, so neither a lost executor nor a second
    use computes it again.
    """
    path = storage.job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
