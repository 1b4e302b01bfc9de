"""Casts, time-zone-independent date handling, cut-offs and revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def strict_cast(col: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast that fails the query on a value that does not convert.

    Spark's plain ``cast`` only fails in ANSI mode; this form fails in either
    mode, so staging never turns bad input into NULL.  Fractional values cast
    to an integer type are rounded half away from zero first.  A cast to the
    type the column already has is left out of the plan.
    """
    if source == target:
        return col
    value = col
    if isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)) and isinstance(
        target, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
    ):
        value = F.round(col)
    converted = value.try_cast(target)
    return F.when(col.isNull() | converted.isNotNull(), converted).otherwise(
        F.raise_error(
            F.concat(F.lit(f"cannot cast {name} to {target.simpleString()}: "), col.cast("string"))
        ).cast(target)
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day: Column | str) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    c = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(c).cast("long") * F.lit(86_400))


def date_cutoff(as_of: dt.date | str | Column | None, days: int) -> Column:
    """``as_of`` minus ``days`` days; ``as_of`` defaults to today's date.

    Pass a fixed date wherever results are compared, never today's date.
    """
    if as_of is None:
        base = F.current_date()
    elif isinstance(as_of, Column):
        base = as_of
    else:
        base = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    return F.date_sub(base, days)


def is_booked(reservation_id: Column | str) -> Column:
    """True when the reservation field marks a booking.

    Unbooked nights carry either a real NULL or the four-letter text
    ``NULL``; the comparison is exact, so ``null`` and ``''`` count as booked.
    """
    c = F.col(reservation_id) if isinstance(reservation_id, str) else reservation_id
    return F.coalesce(c != F.lit("NULL"), F.lit(False))


def booked_revenue(reservation_id: Column | str, price: Column | str) -> Column:
    """The night's price when it is booked, else 0; a booked night without price is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(is_booked(reservation_id), p).otherwise(F.lit(0).cast("double"))
