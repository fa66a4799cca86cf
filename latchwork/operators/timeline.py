"""Running aggregates over each key's ordered rows, with hot keys spread across many tasks.

A standard window puts all rows of a key in one task. Here a hot key is split into consecutive
slices. Each slice is windowed independently and then merged with the aggregate of the preceding
slices. If there are no hot keys, the plan is a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from latchwork.plans.hot_keys import HotKeys
from latchwork.plans.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed slice by slice.

    ``accumulate`` is the window function. ``summarize`` aggregates a whole slice, given the value
    and the row's position. ``resume`` merges the aggregate of the preceding slices with the
    current slice's result.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    resume: Callable[[Column, Column], Column]
    include_current: bool = True
    reverse: bool = False


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of a non-null ``value``, including the current row."""
    return RunningAggregate(
        value,
        accumulate=F.sum,
        summarize=lambda column, _: F.sum(column),
        resume=lambda prefix, current: coalesce(prefix, lit(0)) + current,
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum of ``value``, including the current row."""
    return RunningAggregate(
        value,
        accumulate=F.max,
        summarize=lambda column, _: F.max(column),
        resume=greatest,
    )


def forward_fill(value: Column) -> RunningAggregate:
    """Return the nearest non-null ``value`` at or before each row."""
    return _nearest_non_null(value, include_current=True, reverse=False)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null ``value`` before each row."""
    return _nearest_non_null(value, include_current=False, reverse=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null ``value`` after each row."""
    return _nearest_non_null(value, include_current=False, reverse=True)


def _nearest_non_null(
    value: Column, include_current: bool, reverse: bool
) -> RunningAggregate:
    agg_func = min_by if reverse else max_by
    return RunningAggregate(
        value,
        accumulate=lambda column: last(column, ignorenulls=True),
        summarize=lambda column, position: agg_func(
            column, when(column.isNotNull(), position)
        ),
        resume=lambda prefix, current: coalesce(current, prefix),
        include_current=include_current,
        reverse=reverse,
    )


class TimelineScan(Protocol):
    """A callable that computes running aggregates in one pass over a timeline."""

    def __call__(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""


class Timeline:
    """A skew-aware window partitioned by ``keys`` and sorted by non-null integer ``order_by`` columns.

    The constructor samples ``df`` once to detect hot keys. The timeline can then scan any
    DataFrame with the same key and ordering columns.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_by)
        self._hot = HotKeys(df, keys, order_by)

    def chain(
        self, df: DataFrame, transform: Callable[[DataFrame, TimelineScan], DataFrame]
    ) -> DataFrame:
        """Apply a ``transform`` made of dependent scans, reading ``df`` at most twice.

        Non-hot keys go through all scans in one shuffle. Only the rows of hot keys are sliced.
        They are materialized before each scan, which also reads them for the per-slice aggregates.
        """

        def scan_unsliced(df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
            return self._window(df, self.keys, aggs)

        def scan_sliced(df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
            return self.scan(materialize(df, "hot-rows"), **aggs)

        if not self._hot:
            return transform(df, scan_unsliced)
        is_hot = self._hot.is_hot()
        hot_df = transform(df.filter(is_hot), scan_sliced).drop(SLICE_COLUMN)
        return transform(df.filter(~is_hot), scan_unsliced).unionByName(hot_df)

    def scan(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. May also add the helper column ``_slice``."""
        if not self._hot:
            return self._window(df, self.keys, aggs)
        if SLICE_COLUMN not in df.columns:
            df = self._hot.with_slice(df, SLICE_COLUMN)
        partition_by = [*self.keys, SLICE_COLUMN]
        # One row per slice of a hot key, so hot_keys.MAX_SLICES bounds the broadcast size.
        prefix_df = broadcast(self._carried(df, partition_by, aggs))
        merged_cols = {
            name: agg.resume(col("_carried")[name], col(name))
            for name, agg in aggs.items()
        }
        return (
            self._window(df, partition_by, aggs)
            .join(prefix_df, struct(*partition_by) == col("_group"), "left")
            .withColumns(merged_cols)
            .drop("_group", "_carried")
        )

    def _window(
        self, df: DataFrame, partition_by: list[str], aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        def build_window_expr(agg: RunningAggregate) -> Column:
            window_spec = _build_window_spec(
                partition_by, self.order, agg.reverse, agg.include_current
            )
            return agg.accumulate(agg.value).over(window_spec)

        return df.withColumns(
            {name: build_window_expr(agg) for name, agg in aggs.items()}
        )

    def _carried(
        self, df: DataFrame, partition_by: list[str], aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each aggregate over the preceding slices, for every slice of a hot key."""
        position = struct(*self.order)
        slice_aggs = [
            agg.summarize(agg.value, position).alias(name) for name, agg in aggs.items()
        ]
        prefix_aggs = [
            agg.accumulate(col(name))
            .over(
                _build_window_spec(
                    self.keys, [SLICE_COLUMN], agg.reverse, include_current=False
                )
            )
            .alias(name)
            for name, agg in aggs.items()
        ]
        return (
            df.filter(self._hot.is_hot())
            .groupBy(partition_by)
            .agg(*slice_aggs)
            .select(
                struct(*partition_by).alias("_group"),
                struct(*prefix_aggs).alias("_carried"),
            )
        )


def _build_window_spec(
    partition_by: list[str], order_by: list[str], reverse: bool, include_current: bool
) -> WindowSpec:
    sort_cols = [desc(name) if reverse else asc(name) for name in order_by]
    frame_end = Window.currentRow if include_current else -1
    return (
        Window.partitionBy(partition_by)
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
