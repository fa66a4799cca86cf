"""Streaming jobs that apply the burst rule to decoded logins.

Every job writes its output in the micro-batch that changes a count, without waiting for the
window to close.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from latchwork.errors import NotReadyError
from latchwork.fraud import bursts
from latchwork.functions.time import ONE_MICROSECOND, window_end, window_start
from latchwork.plans.scratch import cached
from latchwork.rules import DEFAULT_BURST_RULE, BurstRule
from latchwork.schemas import LOG_POSITION_FIELDS, LONG, STRING, TIMESTAMP, layout
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.files import HadoopPath
from latchwork.sources.keyed_table import KeyedTable
from latchwork.streaming.job import StreamJob
from latchwork.streaming.lateness import get_late_rows_log, drop_late_rows
from latchwork.streaming.running_count import RunningCount

_WINDOW_KEY_FIELDS = {"user_id": STRING, "window_start": TIMESTAMP}
COUNT_SCHEMA = layout(**_WINDOW_KEY_FIELDS, window_end=TIMESTAMP, failed_count=LONG)
ALERT_SCHEMA = layout(
    **_WINDOW_KEY_FIELDS, window_end=TIMESTAMP, failed_count=LONG, alert=STRING
)
ALERT_UPDATE_SCHEMA = layout(
    seq=LONG, **_WINDOW_KEY_FIELDS, failed_count=LONG, alert=STRING
)

_ALERTS = "alerts"
_COUNTS = "counts"
_FAILURES = "failures"
_FAILURE_SCHEMA = layout(**LOG_POSITION_FIELDS, user_id=STRING, login_status=STRING)


def get_alert_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of latest alerts per user and window, written by ``start_alerts``."""
    return KeyedTable(
        spark, f"{output_dir}/{_ALERTS}", ALERT_SCHEMA, list(_WINDOW_KEY_FIELDS)
    )


def get_count_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of failure counts per user and window, written by ``start_counts``."""
    return KeyedTable(
        spark, f"{output_dir}/{_COUNTS}", COUNT_SCHEMA, list(_WINDOW_KEY_FIELDS)
    )


def start_alerts(
    job: StreamJob,
    logins: DataFrame,
    rule: BurstRule = DEFAULT_BURST_RULE,
    lateness: timedelta | None = None,
) -> KeyedTable:
    """Upsert an alert whenever a batch updates a user's window count to a value above the threshold."""
    alerts = bursts.alerts(
        _filter_on_time_failures(job, logins, rule.window, lateness), rule
    )
    return job.store_table(_ALERTS, alerts, list(_WINDOW_KEY_FIELDS))


def start_counts(
    job: StreamJob,
    logins: DataFrame,
    window: timedelta = DEFAULT_BURST_RULE.window,
    lateness: timedelta | None = None,
) -> KeyedTable:
    """Upsert the failure count per user and window, without applying a threshold.

    If ``lateness`` is set, a window closes after the first batch with a failure that far past the
    window end. Its state is then evicted, the stored table keeps its final count, and its late
    failures go to the log returned by ``get_late_failure_log``. ``fraud.raw_detector`` closes
    windows per row instead of per batch.
    """
    counts = bursts.count_failures(
        _filter_on_time_failures(job, logins, window, lateness), window
    )
    return job.store_table(_COUNTS, counts, list(_WINDOW_KEY_FIELDS))


def get_late_failure_log(job: StreamJob) -> BatchLog:
    """Return the log of failures dropped by the job's lateness limit, stored by arrival batch."""
    return get_late_rows_log(job, _FAILURES, _FAILURE_SCHEMA)


def _filter_on_time_failures(
    job: StreamJob, logins: DataFrame, window: timedelta, lateness: timedelta | None
) -> DataFrame:
    failures = bursts.failures(logins).select(_FAILURE_SCHEMA.names)
    return drop_late_rows(
        job, _FAILURES, failures, lateness, window_end("event_time", window)
    )


def open_windows(spark: SparkSession, checkpoint_root: str) -> DataFrame:
    """Return the counts in a ``start_counts`` job's state store as of its last committed batch.

    The state is read from the checkpoint, so this is safe to call while the job is running.
    """
    checkpoint = HadoopPath(spark, f"{checkpoint_root}/{_COUNTS}")
    committed_batch_ids = [
        int(name) for name in (checkpoint / "commits").names() if name.isdigit()
    ]
    if not committed_batch_ids:
        raise NotReadyError(f"the job in {checkpoint_root} has not counted a batch yet")
    state = (
        spark.read.format("statestore")
        .option("batchId", max(committed_batch_ids))
        .load(checkpoint.path)
    )
    return state.select("key.user_id", "key.window.*", "value.*").toDF(
        *COUNT_SCHEMA.names
    )


def failure_totals(
    count_table: KeyedTable, users: DataFrame, retention: timedelta | None = None
) -> DataFrame:
    """Return failure totals for each distinct ``user_id`` in ``users``, using only stored counts.

    ``current_failed_logins`` covers the latest window with a failure from any user.
    ``total_failed_logins`` covers all windows or, if ``retention`` is set, those that start less
    than ``retention`` before the latest one.
    """
    if not count_table.is_ready():
        raise NotReadyError(
            "no failed-login counts are stored yet; start the counting job first"
        )
    counts = count_table.read()
    start_micros = unix_micros("window_start")
    counts_with_age = counts.withColumn(
        "age", counts.select(F.max(start_micros)).scalar() - start_micros
    )
    if retention is not None:
        counts_with_age = counts_with_age.filter(
            col("age") < retention // ONE_MICROSECOND
        )
    totals = counts_with_age.groupBy("user_id").agg(
        F.sum("failed_count").alias("total_failed_logins"),
        F.sum(when(col("age") == 0, col("failed_count"))).alias(
            "current_failed_logins"
        ),
    )
    return users.select("user_id").distinct().join(totals, "user_id", "left").fillna(0)


def start_alert_steps(
    job: StreamJob, logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> BatchLog:
    """Append an alert for each failure above the threshold, e.g. the sixth, seventh and so on.

    Failures must arrive in ``seq`` order and are numbered in that order. None are dropped as late.
    """
    counter = RunningCount(
        job.spark,
        f"{job.output}/step_counts",
        layout(**_WINDOW_KEY_FIELDS),
        "window_start",
    )
    alert_log = job.log("alert_steps", ALERT_UPDATE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            running_counts = counter.number(batch, batch_id).withColumnRenamed(
                "number", "failed_count"
            )
            alert_log.append(bursts.build_alerts(running_counts, rule), batch_id)

    window_start_time = window_start("event_time", rule.window).alias("window_start")
    job.each_batch(
        "alert_steps",
        bursts.failures(logins).select("seq", "user_id", window_start_time),
        process_batch,
    )
    return alert_log
