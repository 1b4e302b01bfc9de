"""How many tasks share the rows of a large shuffle.

Spark merges shuffle partitions by their compressed size.  The nights of a listing are so
alike that a few dozen compressed megabytes hold millions of them, which take gigabytes to
sort.  So large shuffles here are divided by rows: a task's memory then stays the same
however large the tables get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def by_key(df: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal keys together; few rows are left for Spark to place."""
    if rows <= ROWS_PER_TASK:
        return df
    # With fewer partitions than the session's own number, a join would shuffle the rows again.
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(-(-rows // ROWS_PER_TASK), least), *keys)


def by_range(df: DataFrame, rows: int, order: list[str]) -> DataFrame:
    """``df``, of about ``rows`` rows, range-partitioned by ``order``."""
    if rows <= ROWS_PER_TASK:
        return df.repartitionByRange(*order)
    return df.repartitionByRange(-(-rows // ROWS_PER_TASK), *order)
