"""Hourly consumer lag metrics for each topic partition."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from latchwork.functions.time import ONE_MICROSECOND, window_start
from latchwork.operators.timeline import Timeline, running_sum
from latchwork.plans.scratch import materialize
from latchwork.topics.messages import COORDINATES, PARTITION

_HOUR = timedelta(hours=1)
_PARTITION_HOUR_KEYS = [*PARTITION, "hour"]


def compute_hourly_backlog(deliveries: DataFrame) -> DataFrame:
    """Count received and pending messages per partition for each UTC hour that has either.

    A message is pending from its ``event_time`` until the ``ingest_time`` of its first delivery.
    ``peak_backlog`` is the maximum number pending at once, ``end_backlog`` is the number pending at
    the end of the hour, and ``oldest_wait_ms`` is the age of the oldest of those. Each hour's
    opening backlog is derived from counts, so changes only need to be sorted within an hour.
    """
    produced_at = min_by("event_time", struct("ingest_time", "event_time")).alias(
        "event_time"
    )
    received_at = F.min("ingest_time").alias("ingest_time")
    first_deliveries = deliveries.groupBy(*COORDINATES).agg(produced_at, received_at)
    messages = materialize(first_deliveries.drop("topic_offset"), "arrivals")
    hour_end = col("hour") + _HOUR // ONE_MICROSECOND
    return (
        _totals(messages)
        .join(_compute_peak_increase(messages), _PARTITION_HOUR_KEYS, "left")
        .select(
            *PARTITION,
            timestamp_micros("hour").alias("hour_start"),
            "received",
            (col("opening") + zeroifnull("rise")).alias("peak_backlog"),
            "end_backlog",
            floor((hour_end - unix_micros("oldest")) / 1_000).alias("oldest_wait_ms"),
        )
    )


def _totals(messages: DataFrame) -> DataFrame:
    """Compute hourly totals, pre-aggregating messages by hour range before exploding the ranges."""
    first_hour = _hour_start_micros(least("event_time", "ingest_time")).alias("first")
    spans = messages.groupBy(
        *PARTITION, first_hour, _hour_start_micros("ingest_time").alias("last")
    ).agg(count("*").alias("messages"), F.min("event_time").alias("oldest"))
    hour = col("hour")

    def sum_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("messages")).otherwise(0))

    exploded = spans.withColumn(
        "hour", explode(sequence("first", "last", lit(_HOUR // ONE_MICROSECOND)))
    )
    return exploded.groupBy(_PARTITION_HOUR_KEYS).agg(
        sum_messages_if(hour == col("last")).alias("received"),
        sum_messages_if(hour > col("first")).alias("opening"),
        sum_messages_if(hour < col("last")).alias("end_backlog"),
        F.min(when(hour < col("last"), col("oldest"))).alias("oldest"),
    )


def _compute_peak_increase(messages: DataFrame) -> DataFrame:
    """Compute each hour's peak backlog relative to the backlog at the end of the previous hour."""
    delta_structs = [
        struct(col(time_column).alias("time"), lit(delta).alias("change"))
        for time_column, delta in (("event_time", 1), ("ingest_time", -1))
    ]
    deltas = (
        messages.filter(col("ingest_time") > col("event_time"))
        .select(*PARTITION, inline(array(*delta_structs)))
        .withColumns(
            {"hour": _hour_start_micros("time"), "instant": unix_micros("time")}
        )
    )
    net_deltas = deltas.groupBy(*_PARTITION_HOUR_KEYS, "instant").agg(
        F.sum("change").alias("change")
    )
    timeline = Timeline(deltas, _PARTITION_HOUR_KEYS, ["instant"])
    running_totals = timeline.scan(net_deltas, level=running_sum(col("change")))
    # The opening backlog counts toward the peak only if no change falls exactly on the hour start.
    baseline = when(F.min("instant") > col("hour"), 0)
    return running_totals.groupBy(_PARTITION_HOUR_KEYS).agg(
        greatest(F.max("level"), baseline).alias("rise")
    )


def _hour_start_micros(timestamp: Column | str) -> Column:
    return unix_micros(window_start(timestamp, _HOUR))
