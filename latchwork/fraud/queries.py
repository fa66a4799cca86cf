"""Entry points that run each fraud job on a directory of tables.

Streaming queries process all input with no lateness limit, unless they specifically cover lateness.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latchwork.fraud import bursts, investigation, live, networks, tuning
from latchwork.fraud.new_devices import start_new_device_alerts
from latchwork.fraud.raw_detector import start_raw_detector
from latchwork.functions.time import utc_date
from latchwork.session import default_settings
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob

# When the next day's data follows immediately, its batch can evict closed windows, so no-data
# micro-batches are unnecessary.
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def failed_login_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failed logins per user in ten-minute tumbling windows."""
    return bursts.count_failures(Tables(spark, sf_dir).read("login_events"))


def fraud_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the detector on the login stream and return the latest alert per user and window."""
    logins = Tables(spark, sf_dir).stream("login_events")
    with StreamJob.in_scratch(spark, "alerts") as job:
        alert_table = live.start_alerts(job, logins)
    return alert_table.read()


def fraud_detector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the detector on the raw login topic and return the latest alert per key and window."""
    with StreamJob.in_scratch(spark, "detector") as job:
        detector = start_raw_detector(
            job, Tables(spark, sf_dir).stream("topic_messages")
        )
    return detector.alerts.read()


def alert_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert for each failure above the threshold in every burst."""
    with StreamJob.in_scratch(spark, "alert-steps") as job:
        alert_log = live.start_alert_steps(
            job, Tables(spark, sf_dir).stream("login_events")
        )
    return alert_log.read()


def fraud_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failures in the login stream and return the totals for users in the request log."""
    tables = Tables(spark, sf_dir)
    with StreamJob.in_scratch(spark, "counts") as job:
        count_table = live.start_counts(job, tables.stream("login_events"))
    return live.failure_totals(count_table, _select_activity_requests(tables))


def read_window_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts left in the state store after the last login, with a 24-hour lateness limit."""
    logins = Tables(spark, sf_dir).stream("login_events")
    with StreamJob.in_scratch(spark, "window-state") as job:
        live.start_counts(job, logins, lateness=timedelta(hours=24))
    return live.open_windows(spark, job.progress)


def stream_new_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for known users who log in successfully from a new device type."""
    with StreamJob.in_scratch(spark, "new-devices") as job:
        alert_log = start_new_device_alerts(
            job, Tables(spark, sf_dir).stream("login_events")
        )
    return alert_log.read()


def alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge alerts in consecutive windows into episodes."""
    return bursts.merge_alert_episodes(Tables(spark, sf_dir).read("login_events"))


def sliding_fraud_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect bursts in a ten-minute sliding window and flag those that tumbling windows miss."""
    return bursts.detect_sliding_bursts(Tables(spark, sf_dir).read("login_events"))


def success_after_burst(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect likely account takeovers: successful logins right after a burst of failures."""
    return bursts.takeovers(Tables(spark, sf_dir).read("login_events"))


def ip_spray_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect IPs with failed logins against many accounts within ten minutes."""
    return bursts.detect_ip_sprays(Tables(spark, sf_dir).read("login_events"))


def alerts_with_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each alert with the user's point-in-time profile, department and risk level."""
    tables = Tables(spark, sf_dir)
    return investigation.enrich_alerts(
        bursts.alerts(tables.read("login_events")),
        tables.read("user_events"),
        tables.read("department_events"),
        tables.read("country_risk_events"),
    )


def detector_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the watch list of users flagged by the burst rule or the high-risk rule."""
    return investigation.build_watch_list(*_read_logins_users_and_risk(spark, sf_dir))


def daily_risk_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count logins, failures and users per day, country and risk level."""
    return investigation.aggregate_daily_risk(
        *_read_logins_users_and_risk(spark, sf_dir)
    )


def fraud_activity_at_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual and the already ingested failure count as of each logged request."""
    tables = Tables(spark, sf_dir)
    requests = _select_activity_requests(tables).distinct()
    return investigation.count_failures_as_of_request(
        requests, tables.read("login_events")
    )


def logins_after_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return login attempts on accounts that were deleted at the time."""
    tables = Tables(spark, sf_dir)
    logins = tables.read("login_events")
    users = tables.read("user_events")
    return investigation.find_deleted_account_logins(logins, users)


def top_attacked_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten accounts with the most failed logins each day."""
    return investigation.get_most_attacked_accounts(
        Tables(spark, sf_dir).read("login_events")
    )


def alert_threshold_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate alert volume and agreement with analyst labels for thresholds 1 to 20."""
    tables = Tables(spark, sf_dir)
    return tuning.evaluate_thresholds(
        tables.read("login_events"), tables.read("login_reviews")
    )


def grace_period_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count dropped failures and lost alerts for grace periods from zero to one day."""
    return tuning.evaluate_grace_periods(Tables(spark, sf_dir).read("login_events"))


def retry_inflated_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find alerts inflated by producer retries and flag the resulting false positives."""
    return tuning.find_retry_inflated_alerts(Tables(spark, sf_dir).read("login_events"))


def fraud_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group attacked accounts into fraud rings."""
    return networks.find_fraud_rings(Tables(spark, sf_dir).read("login_events"))


def alert_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the accounts linked to alerted accounts, with their distance in hops."""
    return networks.compute_alert_distances(Tables(spark, sf_dir).read("login_events"))


def suspicion_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score accounts and IPs by their graph proximity to confirmed fraud."""
    tables = Tables(spark, sf_dir)
    return networks.compute_suspicion_ranks(
        tables.read("login_events"), tables.read("login_reviews")
    )


def _read_logins_users_and_risk(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    tables = Tables(spark, sf_dir)
    return [
        tables.read(name)
        for name in ("login_events", "user_events", "country_risk_events")
    ]


def _select_activity_requests(tables: Tables) -> DataFrame:
    requests = tables.read("user_lookups").filter(col("endpoint") == "fraud-activity")
    return requests.select("request_id", "user_id", "request_time")
