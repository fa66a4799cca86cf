"""Burst detection: flag users whose failed logins exceed a threshold within a time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    lit,
    session_window,
)

from latchwork.functions.logins import has_user_id, is_failure, is_successful_login
from latchwork.functions.time import (
    ONE_MICROSECOND,
    format_duration,
    shift_timestamp,
    window_start,
)
from latchwork.operators.joins import ValidityInterval, count_active_events, lookup
from latchwork.operators.windows import aggregate_windows, tumbling_count
from latchwork.plans.scratch import materialize
from latchwork.rules import ALERT_PREFIX, DEFAULT_BURST_RULE, BurstRule


def failures(logins: DataFrame) -> DataFrame:
    """Return failed logins that have a user ID. Retries are not deduplicated."""
    return logins.filter(is_failure() & has_user_id())


def count_failures(
    logins: DataFrame, window: timedelta = DEFAULT_BURST_RULE.window
) -> DataFrame:
    """Compute ``failed_count`` per user and tumbling window, in batch or streaming mode."""
    return tumbling_count(failures(logins), "user_id", window, "failed_count")


def format_alert_message() -> Column:
    """Build the alert message from a row's ``failed_count``."""
    return concat(lit(ALERT_PREFIX), col("failed_count").cast("string"))


def build_alerts(
    counts_df: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Filter to counts above the threshold and add the ``alert`` message."""
    return counts_df.filter(col("failed_count") > rule.threshold).withColumn(
        "alert", format_alert_message()
    )


def alerts(logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE) -> DataFrame:
    """Return one alert per user and window containing a burst, in batch or streaming mode."""
    return build_alerts(count_failures(logins, rule.window), rule)


def get_alerted_windows(
    logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Return the ``user_id`` and ``window_start`` of each alert, for joining back to logins.

    The result is materialized because Spark's skew join optimization does not apply to a join
    directly on an aggregate.
    """
    return materialize(alerts(logins, rule).select("user_id", "window_start"), "alerts")


def merge_alert_episodes(
    logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Merge each user's consecutive alert windows into a single episode."""
    episode = session_window("window_start", format_duration(rule.window)).alias(
        "episode"
    )
    aggregations = {
        "alert_windows": count("*"),
        "failed_count": F.sum("failed_count"),
        "peak_count": F.max("failed_count"),
    }
    return (
        alerts(logins, rule)
        .groupBy("user_id", episode)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            "user_id",
            col("episode.start").alias("episode_start"),
            col("episode.end").alias("episode_end"),
            *aggregations,
        )
    )


def detect_sliding_bursts(
    logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Return failed logins whose count over a trailing sliding window exceeds the threshold.

    ``missed`` flags those whose tumbling window raises no alert.
    """
    failed_logins = failures(logins).select("seq", "user_id", "event_time")
    sliding_interval = ValidityInterval(
        col("event_time"), shift_timestamp("event_time", rule.window)
    )
    counts_df = count_active_events(
        failed_logins, failed_logins, ["user_id"], {"trailing_count": sliding_interval}
    )
    alerted_windows = get_alerted_windows(logins, rule).withColumn("missed", lit(False))
    return (
        counts_df.filter(col("trailing_count") > rule.threshold)
        .withColumn("window_start", window_start("event_time", rule.window))
        .join(alerted_windows, ["user_id", "window_start"], "left")
        .select(*counts_df.columns, col("missed").isNull().alias("missed"))
    )


def takeovers(logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE) -> DataFrame:
    """Return successful logins right after a burst, with the count of failures from the same IP."""
    failed_logins = failures(logins)
    successful_logins = logins.filter(is_successful_login() & has_user_id()).select(
        "seq", "login_id", "user_id", "event_time", "device", "ip"
    )
    post_failure_interval = ValidityInterval(
        shift_timestamp("event_time", ONE_MICROSECOND),
        shift_timestamp("event_time", rule.window + ONE_MICROSECOND),
    )
    counts_df = count_active_events(
        successful_logins,
        failed_logins,
        ["user_id"],
        {"prior_failures": post_failure_interval},
    )
    suspect_logins = materialize(
        counts_df.filter(col("prior_failures") > rule.threshold), "takeovers"
    )
    join_keys = ["user_id", "ip"]
    same_ip_failures = lookup(
        failed_logins,
        suspect_logins.select(join_keys).distinct(),
        join_keys,
        "left_semi",
        spread_by="seq",
    )
    return count_active_events(
        suspect_logins,
        same_ip_failures,
        join_keys,
        {"same_ip_failures": post_failure_interval},
    )


def detect_ip_sprays(
    logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Return IPs whose number of accounts with failed logins in a window exceeds the threshold."""
    aggregations = [
        count_if(is_failure()).alias("failed"),
        bool_or(is_successful_login()).alias("entered"),
    ]
    per_user_df = aggregate_windows(
        logins.filter(is_failure() | is_successful_login()),
        ["ip", "user_id"],
        aggregations,
        rule.window,
    )
    per_ip_df = per_user_df.groupBy("ip", "window_start").agg(
        count_if(col("failed") > 0).alias("failed_users"),
        F.sum("failed").alias("failed_count"),
        count_if("entered").alias("succeeded_users"),
    )
    return per_ip_df.filter(col("failed_users") > rule.threshold)
