"""Aggregations over epoch-aligned time windows, for batch and streaming DataFrames."""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from latchwork.functions.time import (
    ONE_MICROSECOND,
    format_duration,
    shift_timestamp,
    window_end,
    window_start,
)
from latchwork.functions.values import all_not_null

# Larger groups duplicate fewer rows, but use more memory and exceed Spark's codegen limits.
_WINDOWS_PER_GROUP = 12


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    size: timedelta,
    slide: timedelta | None = None,
    time_col: str = "event_time",
) -> DataFrame:
    """Aggregate by key and window, adding ``window_start`` and an exclusive ``window_end``.

    Windows are tumbling unless ``slide`` makes them overlap. Rows with a null key are dropped.
    """
    window = F.window(time_col, format_duration(size), format_duration(slide or size))
    agg_df = df.filter(all_not_null(keys)).groupBy(*keys, window).agg(*aggs)
    return agg_df.select(
        *keys,
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *agg_df.columns[len(keys) + 1 :],
    )


def pane_size(size: timedelta, slide: timedelta) -> timedelta:
    """Return the largest tumbling window size that evenly divides both ``size`` and ``slide``."""
    return math.gcd(size // ONE_MICROSECOND, slide // ONE_MICROSECOND) * ONE_MICROSECOND


def explode_panes_to_windows(
    panes_df: DataFrame, size: timedelta, slide: timedelta
) -> DataFrame:
    """Explode each aggregated pane into one row per containing window, with that window's bounds.

    This lets each input row be aggregated once rather than once per window. Partitioning is preserved.
    """
    first_start = window_end(shift_timestamp("window_start", -size), slide)
    last_start = window_start("window_start", slide)
    starts = sequence(
        unix_micros(first_start), unix_micros(last_start), lit(slide // ONE_MICROSECOND)
    )
    start = timestamp_micros("window_start")
    return panes_df.withColumn("window_start", explode(starts)).withColumns(
        {"window_start": start, "window_end": shift_timestamp(start, size)}
    )


def hopping_counts(
    df: DataFrame,
    key: str,
    conditions: Mapping[str, Column],
    size: timedelta,
    slide: timedelta,
) -> DataFrame:
    """Count a batch DataFrame's rows matching each condition, per non-null ``key`` and hopping window.

    Each group of consecutive windows is aggregated into one row, with a sum per window and
    condition. Groups overlap just enough to cover all rows of their windows. This needs only one
    shuffle, allows partial aggregation before it, and spreads a hot key across its groups.
    """
    pane = pane_size(size, slide)
    group_slide = _WINDOWS_PER_GROUP * slide
    pane_index = _count_intervals_between("window.start", "event_time", pane)
    pane_offsets = range(0, group_slide // pane, slide // pane)
    window_filters = [
        pane_index.between(offset, offset + size // pane - 1) for offset in pane_offsets
    ]
    flagged_df = df.withColumns(
        {name: when(cond, 1).otherwise(0) for name, cond in conditions.items()}
    )
    # The sum is null for an empty window, and 0 for a window whose rows all fail the condition.
    sums = [
        array(
            *(F.sum(when(in_window, col(name))) for in_window in window_filters)
        ).alias(name)
        for name in conditions
    ]
    groups_df = aggregate_windows(
        flagged_df, [key], sums, group_slide + size - slide, group_slide
    )

    last_start = shift_timestamp("window_start", group_slide - slide)
    exploded_df = explode_panes_to_windows(
        groups_df.withColumn("window_start", last_start), group_slide, slide
    )
    window_index = _count_intervals_between(
        window_start("window_start", group_slide), "window_start", slide
    )
    counts = {name: col(name)[window_index] for name in conditions}
    windows_df = exploded_df.withColumns(
        {"window_end": shift_timestamp("window_start", size), **counts}
    )
    return windows_df.filter(all_not_null(list(conditions)))


def tumbling_count(
    df: DataFrame, key: str, size: timedelta, output_col: str
) -> DataFrame:
    """Count rows per non-null ``key`` and tumbling window into ``output_col``."""
    return aggregate_windows(df, [key], [count("*").alias(output_col)], size)


def _count_intervals_between(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    return floor(
        (unix_micros(end) - unix_micros(start)) / (interval // ONE_MICROSECOND)
    )
