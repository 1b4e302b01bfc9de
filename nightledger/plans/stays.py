"""What guests can book: possible stays for each check-in night, and nights no stay covers.

Both reports order a listing's nights by date in one window, which is bounded by the
span of the calendar.  Runs of nights are found from the difference between the date
and the row number, so no night is joined to other nights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_runs(calendar: DataFrame) -> DataFrame:
    """Open nights with the stay limits that a check-in on them would have.

    A night is open when it is available in all its rows.  ``open_nights`` counts the open
    nights from this one to the end of its run; where rows of a night differ, the greatest
    minimum and the least maximum count.  ``asking_price`` is the least price.
    """
    nights = calendar.groupBy("listing_id", "date").agg(
        F.bool_and(F.coalesce("available", F.lit(False))).alias("_open"),
        F.greatest(F.max("minimum_nights"), F.lit(1)).alias("shortest_stay"),
        F.min("maximum_nights").alias("_most"),
        F.min("price").alias("asking_price"),
    )
    by_date = Window.partitionBy("listing_id").orderBy("date")
    runs = nights.where("_open").withColumn("_run", F.date_sub("date", F.row_number().over(by_date)))
    run_end = F.max("date").over(Window.partitionBy("listing_id", "_run"))
    open_nights = (F.datediff(run_end, "date") + 1).cast("long")
    return runs.withColumn("open_nights", open_nights).select(
        "listing_id", "date", "open_nights", "shortest_stay",
        F.least("open_nights", "_most").alias("longest_stay"), "asking_price",
    )


def bookable_stays(calendar: DataFrame) -> DataFrame:
    """The shortest and longest stay for each night on which a stay can begin."""
    return open_runs(calendar).where("longest_stay >= shortest_stay").select(
        "listing_id", F.col("date").alias("check_in"), "open_nights", "shortest_stay", "longest_stay"
    )


def stranded_nights(calendar: DataFrame) -> DataFrame:
    """Runs of open nights that no bookable stay covers, with their asking price.

    A night is covered when some stay that begins on or before it can last that long: the
    latest possible last night so far, a running maximum, is not before it.
    """
    by_date = Window.partitionBy("listing_id").orderBy("date")
    last_night = F.when(
        F.col("longest_stay") >= F.col("shortest_stay"), F.date_add("date", F.col("longest_stay").cast("int") - 1)
    )
    reached = F.max(last_night).over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nights = open_runs(calendar).withColumn("_reached", reached)
    stranded = nights.where("_reached IS NULL OR _reached < date")
    runs = stranded.withColumn("_run", F.date_sub("date", F.row_number().over(by_date)))
    return runs.groupBy("listing_id", "_run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count("*").alias("nights"),
        F.sum("asking_price").alias("asking_revenue"),
    ).drop("_run")
