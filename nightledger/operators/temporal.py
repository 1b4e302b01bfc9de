"""Point-in-time operators over a daily spine: as-of joins and running means.

A daily spine is a set of (key, day) pairs, such as the nights of a
calendar.  Events (reviews, change-log rows) are attached to it "as of" each
day: only events on or before the day count.

Written naively, that is a range join, ``event.day <= spine.day``, which
forms D x E pairs for a key with D days and E events and puts every pair of
a busy key into one task.  The sweep below gives the same answers from at
most D + E' rows per key, where E' is the number of distinct event days:

1. reduce the events to one row per (key, day) with partial aggregation, so
   a key holding a third of all events still contributes one row per day;
2. tag event rows 0 and spine rows 1 and union them;
3. run one window per key ordered by (day, tag) from the first row to the
   current one, so same-day events come before the spine row (inclusive);
4. keep one spine row of each day.

The spine's other columns and the payload of the latest changes can travel
through the same window, which saves the joins that would fetch them back.

Every key's window then holds its spine rows and a few rows per distinct event
day, however many events there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.conversions import utc_date
from nightledger.operators import tasks

_EVENT, _SPINE = 0, 1


@dataclass(frozen=True)
class ValueEvents:
    """Events whose values are averaged as of each spine day.

    Rows with a NULL day or a NULL value never count.
    """

    frame: DataFrame
    day: str
    value: str


@dataclass(frozen=True)
class ChangeEvents:
    """Change-log rows; each holds the full state from its instant on.

    The change day is the UTC date of ``at``; rows with a NULL instant never
    apply.  A NULL payload is a value (it resets the state), not a gap.

    ``carry`` names change columns to attach to the spine rows, as
    ``join_latest_payload`` does; ``ties`` says which changes of one day apply.
    """

    frame: DataFrame
    at: str
    payload: str
    carry: tuple[str, ...] = ()
    ties: str = "all"


def _keys_present(by: list[str]) -> Column:
    """Events with a NULL key can never match a spine row by equality."""
    return reduce(lambda a, b: a & b, [F.col(b).isNotNull() for b in by])


def distinct_spine(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key combinations, e.g. the (listing_id, date) nights of a calendar."""
    return df.select(*keys).distinct()


def group_mean(df: DataFrame, keys: list[str], value: str, count_name: str, mean_name: str) -> DataFrame:
    """Row count and unrounded mean of the non-NULL values per key; NULL keys group together."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name)
    )


def sweep(
    spine: DataFrame,
    by: list[str],
    day: str,
    values: ValueEvents | None = None,
    changes: ChangeEvents | None = None,
    spine_keys_only: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per distinct (by, day) of the spine with the state as of that day.

    The spine may hold repeated rows: step 4 removes them, so callers need no
    separate ``distinct`` (which would cost a shuffle).

    Output columns: ``by``, ``day``, then

    * with ``values``: ``value_count`` (events on or before the day) and
      ``value_mean`` (their mean, NULL when there are none);
    * with ``changes``: ``last_change_date`` (the latest change day on or
      before the day, NULL when there is none) and the columns the changes carry.
      Several change rows in force repeat the row.

    ``keep`` names further spine columns to keep.  Every spine row is then
    returned, repeated ones too, with these columns after ``day``.

    ``spine_keys_only`` drops, after the pre-aggregation, the event rows of
    keys that have no spine row.  Use it when the spine covers few keys (a
    rebuild of some nights): the semi join shares the window's partitioning
    by key, so it adds no shuffle of the events, and the window then runs
    only for the spine's keys.
    """
    keys = [F.col(b) for b in by]
    nights = spine.select(*keys, F.col(day).alias("_day"), F.lit(_SPINE).alias("_tag"), *(keep or []))
    parts: list[DataFrame] = []
    aggs: list[Column] = []
    running: list[Column] = []
    names: list[str] = []
    in_order = Window.partitionBy(*by).orderBy("_day", "_tag")
    w = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if values is not None:
        v = values.frame
        parts.append(
            v.where(_keys_present(by) & F.col(values.day).isNotNull() & F.col(values.value).isNotNull()).select(
                *keys,
                F.col(values.day).alias("_day"),
                F.col(values.value).alias("_v"),
            )
        )
        aggs += [F.sum("_v").alias("_v_sum"), F.count("_v").alias("_v_cnt")]
        running += [
            F.coalesce(F.sum("_v_cnt").over(w), F.lit(0)).alias("value_count"),
            F.try_divide(F.sum("_v_sum").over(w), F.sum("_v_cnt").over(w)).alias("value_mean"),
        ]
        names += ["value_count", "value_mean"]
    if changes is not None:
        c = changes.frame
        parts.append(
            c.where(_keys_present(by) & F.col(changes.at).isNotNull()).select(
                *keys,
                utc_date(changes.at).alias("_day"),
                utc_date(changes.at).alias("_chg_day"),
            )
        )
        aggs.append(F.max("_chg_day").alias("_chg_day"))
        running.append(F.max("_chg_day").over(w).alias("last_change_date"))
        names.append("last_change_date")
    if not aggs:
        raise ValueError("sweep needs value events, change events or both")
    events = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), parts
    ).groupBy(*by, "_day").agg(*aggs).withColumn("_tag", F.lit(_EVENT))
    points = events.unionByName(nights, allowMissingColumns=True)
    if changes is not None and changes.carry:
        # A day's change rows travel as one array, which holds until the next change day.
        carried = list(changes.carry)
        in_force = _rows_in_force(changes.frame, by, changes.at, changes.payload, changes.ties, carried).groupBy(
            *by, F.col("last_change_date").alias("_day")
        ).agg(F.collect_list(F.struct(*carried)).alias("_changes"))
        points = points.unionByName(in_force.withColumn("_tag", F.lit(_EVENT)), allowMissingColumns=True)
        running.append(F.last("_changes", ignorenulls=True).over(w).alias("_changes"))
    rows = spine.count() + sum(e.frame.count() for e in (values, changes) if e is not None)
    points = tasks.by_key(points, rows, by)
    if spine_keys_only:
        # Placed like the points, so that neither side of the join is shuffled again.
        points = points.join(tasks.by_key(spine.select(*by), rows, by).distinct(), on=by, how="left_semi")
    if keep is None:
        before = F.lag(F.struct("_day", "_tag")).over(in_order)
        running.append(before.eqNullSafe(F.struct("_day", "_tag")).alias("_repeated"))
    states = points.select(*by, "_day", "_tag", *(keep or []), *running).where(F.col("_tag") == _SPINE)
    if keep is None:
        states = states.where(~F.col("_repeated"))
    out = [*by, F.col("_day").alias(day), *(keep or []), *names]
    if changes is None or not changes.carry:
        return states.select(*out)
    return states.select(*out, F.explode_outer("_changes").alias("_change")).select(
        *by, day, *(keep or []), *names, *[F.col(f"_change.{c}").alias(c) for c in changes.carry]
    )


def cumulative_mean(
    spine: DataFrame,
    events: DataFrame,
    by: list[str],
    on: str,
    event_on: str,
    value: str,
    count_name: str = "value_count",
    mean_name: str = "value_mean",
) -> DataFrame:
    """For each distinct (by, on) of the spine: count and mean of the events on or before it.

    Events before the spine starts and on days the spine lacks count too; a
    later event never changes an earlier day.
    """
    out = sweep(spine, by, on, values=ValueEvents(events, event_on, value))
    return out.withColumnsRenamed({"value_count": count_name, "value_mean": mean_name})


def latest_change_day(
    spine: DataFrame, changes: DataFrame, by: list[str], on: str, change_at: str
) -> DataFrame:
    """For each distinct (by, on): ``last_change_date``, the latest change day on or before it."""
    return sweep(spine, by, on, changes=ChangeEvents(changes, change_at, change_at))


def change_days(changes: DataFrame, by: list[str], change_at: str) -> DataFrame:
    """Change-log rows with a non-NULL instant and their UTC change day (``change_date``)."""
    return changes.where(F.col(change_at).isNotNull()).withColumn(
        "change_date", utc_date(change_at)
    )


def _rows_in_force(
    changes: DataFrame, by: list[str], change_at: str, payload: str, ties: str, carry: list[str]
) -> DataFrame:
    """The change rows that apply from each change day (``last_change_date``) on."""
    dated = change_days(changes, by, change_at).where(_keys_present(by))
    if ties == "all":
        return dated.select(*by, F.col("change_date").alias("last_change_date"), change_at, *carry)
    if ties != "latest":
        raise ValueError("ties must be 'all' or 'latest'")
    rest = [c for c in carry if c != payload]
    best = F.max(F.struct(F.col(change_at).alias("_a"), F.col(payload).alias("_p"), *[F.col(c) for c in rest]))
    return (
        dated.groupBy(*by, F.col("change_date").alias("last_change_date"))
        .agg(best.alias("_m"))
        .select(*by, "last_change_date", F.col("_m._a").alias(change_at),
                *[F.col("_m._p" if c == payload else f"_m.{c}").alias(c) for c in carry])
    )


def join_latest_payload(
    days: DataFrame,
    changes: DataFrame,
    by: list[str],
    change_at: str,
    payload: str,
    ties: str = "all",
    carry: list[str] | None = None,
) -> DataFrame:
    """Attach the change rows recorded on each row's ``last_change_date``.

    ``ties="all"`` keeps every change row of that day, so two changes on one
    day (or a repeated row) repeat the spine row.  ``ties="latest"`` keeps
    one: the greatest instant, equal instants broken by the greater payload
    with a non-NULL payload beating NULL.  A row with no change day gets one
    row with NULL change columns.  The join key includes the day, so a
    listing with many changes spreads over its change days.

    ``carry`` names the change columns to fetch (default: the payload).
    Columns derived from the payload are best computed on the change rows
    and carried, since there are far fewer change rows than spine rows.
    """
    right = _rows_in_force(changes, by, change_at, payload, ties, list(carry) if carry is not None else [payload])
    # One left join: its right side for a key is one listing's change rows of
    # one day, and adaptive execution can split a large left-side partition.
    return days.join(right, on=[*by, "last_change_date"], how="left")


def asof_join(
    spine: DataFrame,
    changes: DataFrame,
    by: list[str],
    on: str,
    change_at: str,
    payload: str,
    ties: str = "all",
) -> DataFrame:
    """Backward, inclusive as-of join at day precision with no tolerance.

    Each distinct (by, on) of the spine gets the change rows of the latest
    change day on or before it (see ``join_latest_payload`` for ``ties``).
    Output: ``by``, ``on``, ``change_date``, ``change_at``, ``payload``.
    """
    days = latest_change_day(spine, changes, by, on, change_at)
    return join_latest_payload(days, changes, by, change_at, payload, ties).select(
        *by, on, F.col("last_change_date").alias("change_date"), change_at, payload
    )


def range_join(
    spine: DataFrame,
    events: DataFrame,
    by: list[str],
    on: str,
    event_on: str,
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Left join each distinct (by, on) to every event of its key dated on or before it.

    This is the quadratic form the sweep replaces; it is kept for callers
    that need the pairs themselves.  Events with a NULL day never pair; a
    spine row with no earlier event gets one row of NULL event columns.

    A key with more than ``rows_per_task`` events is split: its events are
    spread over ``ceil(n / rows_per_task)`` salts and its spine rows are
    copied once per salt, so no task holds all of a hot key's pairs.  There
    are at most ``events / rows_per_task`` hot keys; Spark decides by their
    size how to join them.
    """
    ev = events.where(F.col(event_on).isNotNull())
    ev_cols = [c for c in ev.columns if c not in by]
    nights = spine.select(*by, on).distinct()
    per_key = ev.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min(event_on).alias("_first"))
    hot = per_key.where(F.col("_n") > rows_per_task).select(
        *by, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_salts")
    )
    salted_ev = (
        ev.join(hot, on=by, how="left")
        .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
        .withColumn("_salt", F.pmod(F.xxhash64(*ev.columns), F.col("_salts")).cast("int"))
        .drop("_salts")
    )
    salted_nights = (
        nights.join(hot, on=by, how="left")
        .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
        .drop("_salts")
    )
    pairs = (
        salted_nights.alias("n")
        .join(
            salted_ev.alias("e"),
            on=[F.col(f"n.{b}") == F.col(f"e.{b}") for b in by]
            + [F.col("n._salt") == F.col("e._salt"), F.col(f"e.{event_on}") <= F.col(f"n.{on}")],
            how="inner",
        )
        .select(*[F.col(f"n.{b}").alias(b) for b in by], F.col(f"n.{on}").alias(on),
                *[F.col(f"e.{c}").alias(c) for c in ev_cols])
    )
    lonely = (
        nights.join(per_key.select(*by, "_first"), on=by, how="left")
        .where(F.col("_first").isNull() | (F.col("_first") > F.col(on)))
        .select(*by, on, *[F.lit(None).cast(ev.schema[c].dataType).alias(c) for c in ev_cols])
    )
    return pairs.unionByName(lonely)
