"""Lookup and temporal joins: interval joins, as-of joins and counts over validity intervals."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from latchwork.functions.time import ONE_MICROSECOND, shift_timestamp, window_start
from latchwork.functions.values import all_not_null, array_literal
from latchwork.operators.timeline import Timeline, forward_fill, running_sum
from latchwork.plans.broadcast import broadcast_if_small, is_broadcastable
from latchwork.plans.hot_keys import HotKeys
from latchwork.plans.scratch import materialize

# Bin size multiplier for unsalted keys in a streaming interval join, where replicas add state.
_COLD_KEY_CELL_FACTOR = 12

# Up to this many versions, comparing each row with all versions of its key is faster than a sort.
MAX_BROADCAST_VERSIONS = 1_000


def lookup(
    df: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_table`` with one row per key.

    A small table is broadcast. Otherwise hot keys are salted by the column ``spread_by``. Detecting
    them takes an extra pass over ``df``; omit ``spread_by`` if that is too expensive. The table is
    then materialized, which gives Spark its actual size and lets it split skewed partitions.
    """
    if is_broadcastable(lookup_table):
        joined = df.join(broadcast(lookup_table), list(keys), how)
    elif spread_by:
        joined = HotKeys(df, keys).join(df, lookup_table, how, spread_by)
    else:
        joined = df.join(
            broadcast_if_small(materialize(lookup_table, "lookup")), list(keys), how
        )
    return joined.select(
        *df.columns, *(name for name in joined.columns if name not in df.columns)
    )


class SaltStep(NamedTuple):
    """A key's salt count (``lanes``), effective from the time bin at ``start`` epoch microseconds."""

    start: int
    lanes: int


SaltSchedule = Mapping[str, Sequence[SaltStep]]


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    salt_schedule: SaltSchedule | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join rows with equal ``key`` whose timestamps differ by at most ``tolerance``.

    Supports batch and streaming input. Time is split into bins of twice the tolerance, and the
    bin is part of the join key. This distributes a hot key across its bins and compares each row
    only with rows close to it in time. Each row of ``right``, ideally the smaller side, is
    replicated to the two bins it can match. For large batch input, bins skewed by a burst are
    salted by the column ``spread_by`` of ``left``, which defaults to ``left_time``.

    A live micro-batch falls in a single bin, so a streaming join also salts its hot keys using
    ``salt_schedule``: each row of ``left`` gets one salt value, and each row of ``right`` is
    replicated to all of them. Other keys then use much larger bins, so few of their rows are
    duplicated in state.
    """
    bin_size = max(2 * tolerance, ONE_MICROSECOND)
    bins = [
        _cell(key, shift_timestamp(right_time, dt), bin_size, salt_schedule)
        for dt in (-tolerance, tolerance)
    ]
    row_hash = F.hash(*left.columns)
    needs_skew_join = not (
        left.isStreaming or right.isStreaming or is_broadcastable(left)
    )
    left = left.withColumn("_cell", _cell(key, col(left_time), bin_size, salt_schedule))
    right = right.withColumn("_cell", explode(array_distinct(array(*bins))))
    extra_keys = ["_cell"]
    if salt_schedule is not None:
        left = left.withColumn("_lane", pmod(row_hash, col("_cell.lanes")))
        right = right.withColumn(
            "_lane", explode(sequence(lit(0), col("_cell.lanes") - 1))
        )
        extra_keys.append("_lane")
    if needs_skew_join:
        joined = HotKeys(left, [key, *extra_keys]).join(
            left, right, "inner", spread_by or left_time
        )
    else:
        joined = left.join(right, [key, *extra_keys])
    in_range = col(right_time).between(
        col(left_time) - tolerance, col(left_time) + tolerance
    )
    return joined.filter(in_range).drop(*extra_keys)


def _cell(
    key: str, time: Column, bin_size: timedelta, salt_schedule: SaltSchedule | None
) -> Column:
    """Return the start of the bin for ``time``, plus the key's salt count if given a schedule."""
    if salt_schedule is None:
        return window_start(time, bin_size)
    hot_keys = array_literal(list(salt_schedule), "array<string>")
    all_steps = array_literal(
        list(salt_schedule.values()), "array<array<array<bigint>>>"
    )
    key_steps = get(all_steps, array_position(hot_keys, col(key)).cast("int") - 1)
    started_steps = F.filter(key_steps, lambda step: step[0] <= unix_micros(time))
    num_salts = coalesce(try_element_at(started_steps, lit(-1))[1], lit(1))
    cold_bin_start = window_start(time, bin_size * _COLD_KEY_CELL_FACTOR)
    bin_start = when(num_salts > 1, window_start(time, bin_size)).otherwise(
        cold_bin_start
    )
    return struct(bin_start.alias("start"), num_salts.alias("lanes"))


def as_of_join(
    df: DataFrame,
    changelog: DataFrame,
    key: str,
    columns: Sequence[Column | str],
    how: str = "left",
    at: Column | str = "event_time",
    row_id: Column | str = "seq",
) -> DataFrame:
    """Add ``columns`` from the version of each row's key that was valid at the timestamp ``at``.

    A version is valid from its ``event_time`` onward, with ties broken by highest ``seq``. If the
    changelog has a ``tombstone`` column, a true value marks the key as deleted. ``how`` is ``left``
    or ``inner``. ``row_id`` is an integer tiebreaker for rows with the same key and timestamp.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"an as-of join is 'left' or 'inner', not {how!r}")
    values = struct(*columns)
    if "tombstone" in changelog.columns:
        values = when(~col("tombstone"), values)
    versions = changelog.filter(col(key).isNotNull()).select(
        key,
        *_position("event_time", "seq", is_probe=False),
        struct(values.alias("values")).alias("_version"),
    )
    probes = df.select("*", *_position(at, row_id, is_probe=True))
    if _can_broadcast_versions(versions):
        joined = _broadcast_as_of_join(probes, versions, key)
    else:
        joined = _sorted_as_of_join(probes, versions, key)
    if how == "inner":
        joined = joined.filter(col("_version.values").isNotNull())
    return joined.select(*df.columns, "_version.values.*")


class ValidityInterval(NamedTuple):
    """The interval [``start``, ``end``) in which an event is active; unbounded without ``end``."""

    start: Column
    end: Column | None = None


def count_active_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    intervals: Mapping[str, ValidityInterval],
    at: Column | str = "event_time",
    row_id: Column | str = "seq",
) -> DataFrame:
    """For each named interval, count the events with a row's key that are active at ``at``.

    Uses a sweep line instead of a pairwise join. Each event adds 1 at the start of its interval
    and subtracts 1 at the end, and each row reads the running sum, so the cost is one sort however
    dense a key is. Events need a ``seq`` column. Those with a null key, a null start or an empty
    interval are never counted.
    """
    sweep_events = []
    for name, (start, end) in intervals.items():
        if end is None:
            sweep_events.append(_build_sweep_event(start, name, 1, intervals))
        else:
            sweep_events.append(
                _build_sweep_event(when(start < end, start), name, 1, intervals)
            )
            sweep_events.append(
                _build_sweep_event(when(start < end, end), name, -1, intervals)
            )
    deltas = (
        events.filter(all_not_null(keys))
        .select(*keys, "seq", inline(array(*sweep_events)))
        .filter(col("_time").isNotNull())
        .select(*keys, *_position("_time", "seq", is_probe=False), *intervals)
    )
    probes = df.select(
        "*",
        *_position(at, row_id, is_probe=True),
        *(lit(0).alias(name) for name in intervals),
    )
    combined = probes.unionByName(deltas, allowMissingColumns=True)
    running_totals = {name: running_sum(col(name)) for name in intervals}
    with_counts = Timeline(combined, keys, _SORT_COLUMNS).scan(
        combined, **running_totals
    )
    return with_counts.filter(col("_probe") == 1).select(*df.columns, *intervals)


# Sort order of the combined timeline. At equal timestamps, changes sort before probe rows.
_SORT_COLUMNS = ("_instant", "_probe", "_id")


def _position(time: Column | str, row_id: Column | str, is_probe: bool) -> list[Column]:
    id_column = col(row_id) if isinstance(row_id, str) else row_id
    sort_exprs = (unix_micros(time), lit(int(is_probe)), id_column.cast("long"))
    return [
        expr.alias(name) for expr, name in zip(sort_exprs, _SORT_COLUMNS, strict=True)
    ]


def _build_sweep_event(
    time: Column, counter: str, delta: int, intervals: Mapping[str, ValidityInterval]
) -> Column:
    deltas = (lit(delta if name == counter else 0).alias(name) for name in intervals)
    return struct(time.alias("_time"), *deltas)


def _can_broadcast_versions(versions: DataFrame) -> bool:
    limit = MAX_BROADCAST_VERSIONS
    return (
        is_broadcastable(versions)
        and len(versions.select("_id").take(limit + 1)) <= limit
    )


def _broadcast_as_of_join(
    probes: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Broadcast each version with its validity interval to avoid shuffling the probe rows."""
    valid_until = lead("_instant").over(Window.partitionBy(key).orderBy(*_SORT_COLUMNS))
    version_intervals = versions.select(
        col(key).alias("_key"),
        col("_instant").alias("_from"),
        valid_until.alias("_until"),
        "_version",
    )
    join_conditions = [
        col(key) == col("_key"),
        col("_instant") >= col("_from"),
        col("_until").isNull() | (col("_instant") < col("_until")),
    ]
    return probes.join(broadcast(version_intervals), join_conditions, "left")


def _sorted_as_of_join(probes: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Sort probe rows and versions into one timeline and forward-fill the versions."""
    combined = probes.unionByName(versions, allowMissingColumns=True)
    filled = Timeline(combined, [key], _SORT_COLUMNS).scan(
        combined, _version=forward_fill(col("_version"))
    )
    return filled.filter(col("_probe") == 1)
