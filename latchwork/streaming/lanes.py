"""Salt the hot keys of a streaming range join to spread them over several state partitions.

Rows already in the join state cannot be repartitioned. However, the join key includes a time cell,
so a key's salt count can change for any cell that its rows have not reached yet. On each start, a
job measures the traffic since the previous start and appends such steps to the salt schedule, so
matching rows are never separated.
"""

import math
import time
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)

from latchwork.functions.time import ONE_MICROSECOND, shift_timestamp, window_end
from latchwork.operators.joins import SaltStep, SaltSchedule
from latchwork.operators.union import union_all
from latchwork.plans.hot_keys import estimate_hot_key_shares
from latchwork.sources.files import HadoopPath
from latchwork.streaming.job import StreamJob

# The maximum load per salt value, as a fraction of the average partition's load.
_TARGET_LOAD_PER_SALT = 0.5
_MIN_START_MICROS = -(2**62)
_SALT_PLAN_DIR = "lanes"


def plan_salting(
    job: StreamJob,
    key: str,
    within: timedelta,
    traffic_df: DataFrame,
    input_dfs: Sequence[DataFrame],
    hot_keys: Sequence[str] = (),
    max_micros: int | None = None,
) -> SaltSchedule:
    """Return the salt schedule for a join that is about to start, preserving all earlier steps.

    Keys are salted according to their share of ``traffic_df``; explicit ``hot_keys`` get enough
    salts for every partition. ``input_dfs`` must contain every row that the join may have consumed.
    Each DataFrame needs the ``key`` and ``event_time`` columns. Passing ``max_micros``, the
    input's latest event time in epoch microseconds, saves a scan.
    """
    num_plans = len(HadoopPath(job.spark, f"{job.progress}/{_SALT_PLAN_DIR}").names())
    plan = job.recall(f"{_SALT_PLAN_DIR}/{num_plans - 1}") or {
        "measured_until": _MIN_START_MICROS,
        "steps": {},
    }
    schedule = {
        value: [SaltStep(*step) for step in steps]
        for value, steps in plan["steps"].items()
    }

    since = timestamp_micros(lit(plan["measured_until"]))
    recent_df = (
        traffic_df.filter(col("event_time") >= since) if num_plans else traffic_df
    )
    num_partitions = job.state_partitions()
    shares = estimate_hot_key_shares(
        recent_df, key, _TARGET_LOAD_PER_SALT / num_partitions
    ) | dict.fromkeys(hot_keys, 1.0)
    current_salts = {value: steps[-1].lanes for value, steps in schedule.items()}
    required_salts = {
        value: _compute_salt_count(share, num_partitions)
        for value, share in shares.items()
    }
    increases = {
        value: count
        for value, count in required_salts.items()
        if count > current_salts.get(value, 1)
    }
    cell_starts = (
        _find_first_unused_cells(input_dfs, key, list(increases), within)
        if num_plans and increases
        else {}
    )
    for value, count in increases.items():
        schedule.setdefault(value, []).append(
            SaltStep(cell_starts.get(value, _MIN_START_MICROS), count)
        )

    # Ignore future timestamps, so producer clock skew cannot hide traffic from the next measurement.
    if max_micros is None or max_micros > time.time_ns() // 1_000:
        past_df = recent_df.filter(col("event_time") <= current_timestamp())
        (max_micros,) = past_df.select(F.max(unix_micros("event_time"))).first()
    updated_plan = {
        "measured_until": max_micros or plan["measured_until"],
        "steps": schedule,
    }
    job.decide_once(f"{_SALT_PLAN_DIR}/{num_plans}", lambda: updated_plan)
    return schedule


def _compute_salt_count(share: float, num_partitions: int) -> int:
    """Return the salt count, rounded up to a power of two so slowly growing keys need few steps."""
    return (
        1
        << (math.ceil(share * num_partitions / _TARGET_LOAD_PER_SALT) - 1).bit_length()
    )


def _find_first_unused_cells(
    input_dfs: Sequence[DataFrame], key: str, key_values: list[str], within: timedelta
) -> dict[str, int]:
    """For each given key that has rows, return the start of the first cell past their join range."""
    combined_df = union_all(df.select(key, "event_time") for df in input_dfs)
    cell_start = window_end(
        shift_timestamp(F.max("event_time"), within), max(2 * within, ONE_MICROSECOND)
    )
    starts_df = (
        combined_df.filter(col(key).isin(key_values))
        .groupBy(key)
        .agg(unix_micros(cell_start))
    )
    return dict(starts_df.collect())
