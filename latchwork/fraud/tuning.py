"""Backtests for the detector's settings. Each evaluates all candidate values in a single pass."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from latchwork.fraud import bursts
from latchwork.functions.logins import is_failure
from latchwork.functions.time import shift_timestamp, window_end, window_start
from latchwork.operators.timeline import Timeline, running_max
from latchwork.operators.windows import aggregate_windows
from latchwork.plans.scratch import materialize
from latchwork.rules import DEFAULT_BURST_RULE, BurstRule

GRACE_SECONDS = (0, 60, 600, 3_600, 86_400)
THRESHOLDS = tuple(range(1, 21))


def evaluate_thresholds(
    logins: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    window: timedelta = DEFAULT_BURST_RULE.window,
) -> DataFrame:
    """Compute alert volume and agreement with analyst labels for each threshold.

    Every window, user and reviewed login has a peak: the highest window failure count it belongs
    to. Any threshold below that peak flags it, so one histogram of peaks covers all thresholds.
    """
    counts = bursts.count_failures(logins, window).filter(
        col("failed_count") > min(thresholds)
    )
    peaks = _compute_peak_counts(
        materialize(counts.drop("window_end"), "counts"), logins, reviews, window
    )
    capped_peak = least("peak", lit(max(thresholds) + 1)).alias("peak")
    histogram = peaks.groupBy("kind", capped_peak).count()
    is_flagged = col("peak") > col("threshold")

    def sum_counts(kind: str, condition: Column) -> Column:
        return F.sum(when((col("kind") == kind) & condition, col("count")).otherwise(0))

    return (
        histogram.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            sum_counts("window", is_flagged).alias("alerts"),
            sum_counts("user", is_flagged).alias("alerted_users"),
            sum_counts("fraud", is_flagged).alias("true_positives"),
            sum_counts("harmless", is_flagged).alias("false_positives"),
            sum_counts("fraud", ~is_flagged).alias("false_negatives"),
        )
    )


def evaluate_grace_periods(
    logins: DataFrame,
    grace_seconds: Sequence[int] = GRACE_SECONDS,
    rule: BurstRule = DEFAULT_BURST_RULE,
) -> DataFrame:
    """Count the failures dropped as late, and the alerts lost as a result, for each grace period.

    Stream time is the maximum ``event_time`` of all failures received so far. A failure is late
    once stream time has reached the end of its window plus the grace period.
    """
    failures = bursts.failures(logins).select("seq", "user_id", "event_time")
    with_stream_time = Timeline(failures, [], ["seq"]).scan(
        failures, stream_time=running_max(col("event_time"))
    )
    window_end_time = window_end("event_time", rule.window)
    late_counts = [
        count_if(
            col("stream_time")
            >= shift_timestamp(window_end_time, timedelta(seconds=grace))
        )
        for grace in grace_seconds
    ]
    window_counts = with_stream_time.groupBy("user_id", window_end_time).agg(
        count("*").alias("failures"), array(*late_counts).alias("late")
    )

    def build_metrics(grace: int, dropped_count: Column) -> Column:
        alert_count = count_if(col("failures") - dropped_count > rule.threshold)
        return struct(
            lit(grace).alias("grace_seconds"),
            zeroifnull(F.sum(dropped_count)).alias("dropped"),
            alert_count.alias("alerts"),
            (count_if(col("failures") > rule.threshold) - alert_count).alias(
                "lost_alerts"
            ),
        )

    metrics = [
        build_metrics(grace, col("late")[i]) for i, grace in enumerate(grace_seconds)
    ]
    return window_counts.agg(array(*metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def find_retry_inflated_alerts(
    logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Find alerts inflated by producer retries and flag those that deduplication would remove.

    ``attempts`` is the number of distinct ``login_id`` values in the window, plus the number of
    rows with a null ``login_id``.
    """
    attempt_count = count_distinct("login_id") + count_if(col("login_id").isNull())
    aggs = [count("*").alias("failed_count"), attempt_count.alias("attempts")]
    counts = aggregate_windows(bursts.failures(logins), ["user_id"], aggs, rule.window)
    return (
        counts.filter(col("failed_count") > greatest("attempts", lit(rule.threshold)))
        .withColumn("is_false_alert", col("attempts") <= rule.threshold)
        .drop("window_end")
    )


def _compute_peak_counts(
    counts: DataFrame, logins: DataFrame, reviews: DataFrame, window: timedelta
) -> DataFrame:
    """Return the ``kind`` and ``peak`` of each window and user in ``counts`` and each reviewed login."""
    peak = zeroifnull(F.max("failed_count")).alias("peak")
    reviewed_logins = (
        logins.join(reviews.filter(col("is_fraud").isNotNull()), "login_id")
        .select(
            "login_id",
            when(col("is_fraud"), "fraud").otherwise("harmless").alias("kind"),
            when(is_failure(), col("user_id")).alias("user_id"),
            window_start("event_time", window).alias("window_start"),
        )
        .join(counts, ["user_id", "window_start"], "left")
    )
    return (
        counts.select(lit("window").alias("kind"), col("failed_count").alias("peak"))
        .union(counts.groupBy("user_id").agg(peak).select(lit("user"), "peak"))
        .union(
            reviewed_logins.groupBy("login_id", "kind").agg(peak).select("kind", "peak")
        )
        # Add a placeholder row that no metric counts, so empty input still reports every threshold.
        .union(logins.sparkSession.range(1).select(lit("none"), "id"))
    )
