"""Commands that start streaming jobs."""

from datetime import timedelta

from latchwork.adhoc.push import start_push_query
from latchwork.enrichment import live as enrichment
from latchwork.enrichment.derived_topics import start_derived_topics
from latchwork.enrichment.raw_topics import start_raw_enrichment
from latchwork.enrichment.risk_as_of import start_risk_as_of
from latchwork.fraud import live as fraud
from latchwork.fraud.new_devices import start_new_device_alerts
from latchwork.fraud.raw_detector import start_raw_detector
from latchwork.learning.live_scoring import start_live_scoring
from latchwork.logins import feeds, traffic
from latchwork.logins.daily_totals import start_daily_totals
from latchwork.logins.sessions import start_sessions
from latchwork.rules import BurstRule
from latchwork.sources.kafka import write_kafka
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.topics.ingest import start_ingest
from latchwork.topics.rollout import start_decoding
from latchwork.users.feeds import start_lifecycle, start_merged_users
from latchwork.users.replica import start_replica
from latchwork.users.service import start_user_table

Lateness = timedelta | None


def stream_ingest(job: StreamJob, tables: Tables) -> None:
    """Decode the record topics into a directory of tables for the other commands."""
    start_ingest(job, tables)


def stream_decode(job: StreamJob, tables: Tables) -> None:
    """Decode login and user messages, reprocessing them once a missing schema is registered."""
    start_decoding(job, tables)


def stream_departments(job: StreamJob, tables: Tables) -> None:
    """Enrich user records with their department."""
    enrichment.start_departments(job, tables)


def stream_activity(
    job: StreamJob, tables: Tables, lateness: Lateness, shared_accounts: list[str]
) -> None:
    """Join logins with user records and country risk."""
    enrichment.start_activity(job, tables, lateness, shared_accounts)


def stream_enrichment(
    job: StreamJob,
    tables: Tables,
    lateness: Lateness,
    salary_limit: float,
    shared_accounts: list[str],
) -> None:
    """Run the department, activity and high-risk enrichment streams."""
    enrichment.start_enrichment(job, tables, lateness, salary_limit, shared_accounts)


def stream_derived_topics(
    job: StreamJob, tables: Tables, lateness: Lateness, shared_accounts: list[str]
) -> None:
    """Publish the department and activity streams as Avro topics."""
    start_derived_topics(job, tables, lateness, shared_accounts)


def stream_raw_enrichment(
    job: StreamJob,
    tables: Tables,
    lateness: Lateness,
    salary_limit: float,
    shared_accounts: list[str],
) -> None:
    """Run the high-risk enrichment on Avro input topics and write an Avro output topic."""
    start_raw_enrichment(job, tables, lateness, salary_limit, shared_accounts)


def stream_risk(
    job: StreamJob, tables: Tables, patience: timedelta | None, flush: bool
) -> None:
    """Enrich user records with country risk as of their event time."""
    risk_join = start_risk_as_of(job, tables, patience)
    if flush:
        risk_join.flush()


def stream_alerts(
    job: StreamJob,
    tables: Tables,
    window: timedelta,
    threshold: int,
    lateness: Lateness,
) -> None:
    """Alert on bursts of failed logins."""
    fraud.start_alerts(
        job, tables.stream("login_events"), BurstRule(window, threshold), lateness
    )


def stream_alert_steps(
    job: StreamJob, tables: Tables, window: timedelta, threshold: int
) -> None:
    """Emit an alert for each failed login in a burst."""
    fraud.start_alert_steps(
        job, tables.stream("login_events"), BurstRule(window, threshold)
    )


def stream_raw_alerts(
    job: StreamJob,
    tables: Tables,
    window: timedelta,
    threshold: int,
    send_to: str | None,
) -> None:
    """Alert on bursts in the raw login topic, with no grace period."""
    rule = BurstRule(window, threshold)
    detector = start_raw_detector(job, tables.stream("topic_messages"), rule)
    if send_to:
        job.after_earlier_stages()
        alerts = detector.alert_messages()
        job.each_batch(
            "send", alerts, lambda batch_df, _: write_kafka(batch_df, send_to)
        )


def stream_counts(
    job: StreamJob, tables: Tables, window: timedelta, lateness: Lateness
) -> None:
    """Count failed logins per user and window, and report late events."""
    fraud.start_counts(job, tables.stream("login_events"), window, lateness)


def stream_new_devices(job: StreamJob, tables: Tables) -> None:
    """Alert when a known user logs in successfully from a new device type."""
    start_new_device_alerts(job, tables.stream("login_events"))


def stream_scores(job: StreamJob, tables: Tables) -> None:
    """Score logins for fraud, retraining as review labels arrive."""
    start_live_scoring(
        job, tables.stream("login_events"), tables.stream("login_reviews")
    )


def stream_user_table(job: StreamJob, tables: Tables) -> None:
    """Apply commands to the user table, and publish their change events."""
    commands = tables.stream("user_commands")
    start_user_table(job, tables.read("user_accounts"), commands, publish=True)


def stream_user_lifecycle(job: StreamJob, tables: Tables) -> None:
    """Apply commands to the user table, and enrich their change events."""
    start_lifecycle(job, tables)


def stream_replica(job: StreamJob, tables: Tables) -> None:
    """Merge user records into a replica of the user table."""
    start_replica(job, tables.read("user_accounts"), tables.stream("user_events"))


def stream_merged_users(job: StreamJob, tables: Tables) -> None:
    """Combine user records and the user table into one stream."""
    start_merged_users(job, tables)


def stream_failures(job: StreamJob, tables: Tables) -> None:
    """Write failed logins to a persisted stream."""
    feeds.start_failure_feed(job, tables.stream("login_events"))


def stream_unique_logins(job: StreamJob, tables: Tables) -> None:
    """Deduplicate logins resent by producer retries."""
    feeds.start_unique_feed(job, tables.stream("login_events"))


def stream_sessions(job: StreamJob, tables: Tables) -> None:
    """Group login attempts into sessions."""
    start_sessions(job, tables.stream("login_events"))


def stream_daily_totals(job: StreamJob, tables: Tables) -> None:
    """Maintain daily login totals per user."""
    start_daily_totals(job, tables.stream("login_events"))


def stream_login_stats(job: StreamJob, tables: Tables, lateness: Lateness) -> None:
    """Count failed and successful logins per user in hopping windows."""
    traffic.start_hopping_stats(job, tables.stream("login_events"), lateness)


def stream_attack_breadth(job: StreamJob, tables: Tables, lateness: Lateness) -> None:
    """Estimate the number of distinct accounts and IP addresses with failed logins."""
    traffic.start_attack_breadth(job, tables.stream("login_events"), lateness)


def stream_select(
    job: StreamJob, tables: Tables, statement: str, lateness: Lateness
) -> None:
    """Run a SELECT continuously until it reaches its limit."""
    start_push_query(job, tables, statement, lateness=lateness)


COMMANDS = (
    stream_ingest,
    stream_decode,
    stream_departments,
    stream_activity,
    stream_enrichment,
    stream_derived_topics,
    stream_raw_enrichment,
    stream_risk,
    stream_alerts,
    stream_alert_steps,
    stream_raw_alerts,
    stream_counts,
    stream_new_devices,
    stream_scores,
    stream_user_table,
    stream_user_lifecycle,
    stream_replica,
    stream_merged_users,
    stream_failures,
    stream_unique_logins,
    stream_sessions,
    stream_daily_totals,
    stream_login_stats,
    stream_attack_breadth,
    stream_select,
)
