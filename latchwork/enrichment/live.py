"""Streaming enrichment. Each output is persisted so that downstream jobs can read it as a stream.

Changelogs are reloaded for every micro-batch, so a change applies to subsequent records without a
restart. A change never emits rows or rewrites existing output by itself.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from latchwork.enrichment import activity, profiles
from latchwork.rules import JOIN_WINDOW, SALARY_LIMIT
from latchwork.schemas import USER_STREAM
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.streaming.lanes import plan_salting
from latchwork.streaming.lateness import drop_late_rows

USER_COLUMNS = ("seq", "event_time", "department_id", "user_id", "name", "salary")


class EnrichmentStreams(NamedTuple):
    """The three persisted output streams of the enrichment pipeline."""

    departments: BatchLog
    activity: BatchLog
    high_risk: BatchLog


def start_departments(
    job: StreamJob, tables: Tables, users: DataFrame | None = None
) -> BatchLog:
    """Left join each user record to its current department and persist the result.

    ``users`` is any stream with a ``department_id`` column; it defaults to ``user_events``.
    """
    if users is None:
        users = tables.stream("user_events", USER_STREAM).select(*USER_COLUMNS)

    def add_department(batch_df: DataFrame) -> DataFrame:
        return profiles.with_department(batch_df, tables.read("department_events"))

    return job.store_stream("user_department_stream", users, add_department)


def start_activity(
    job: StreamJob,
    tables: Tables,
    lateness: timedelta | None = None,
    shared_accounts: Sequence[str] = (),
) -> BatchLog:
    """Join the login and user streams within one hour, add country risk, and persist the result.

    If ``lateness`` is set, join state is retained for that duration plus the join window, and late
    rows are written under ``late``. Hot user keys are salted across multiple tasks to reduce skew.
    Each start adds the hot keys detected since the previous start, plus any ``shared_accounts``.
    """
    history_dfs = [tables.read("login_events"), tables.read("user_events")]
    salt_schedule = plan_salting(
        job, "user_id", JOIN_WINDOW, history_dfs[0], history_dfs, shared_accounts
    )
    logins = activity.select_login_columns(tables.stream("login_events"))
    users = activity.select_user_columns(tables.stream("user_events", USER_STREAM))
    joined_df = activity.join_logins_to_users(
        drop_late_rows(job, "logins", logins, lateness),
        drop_late_rows(job, "users", users, lateness),
        lanes=salt_schedule,
    )

    def add_risk(batch_df: DataFrame) -> DataFrame:
        enriched_df = profiles.with_risk(batch_df, tables.read("country_risk_events"))
        return enriched_df.select(activity.ACTIVITY_SCHEMA.names)

    return job.store_stream("user_activity_stream", joined_df, add_risk)


def start_high_risk(
    job: StreamJob, activity_log: BatchLog, salary_limit: float = SALARY_LIMIT
) -> BatchLog:
    """Read the activity log as a stream and persist its high-risk rows."""
    high_risk_df = activity_log.stream().filter(activity.is_high_risk(salary_limit))
    return job.store_stream("filtered_user_activity", high_risk_df)


def start_enrichment(
    job: StreamJob,
    tables: Tables,
    lateness: timedelta | None = None,
    salary_limit: float = SALARY_LIMIT,
    shared_accounts: Sequence[str] = (),
) -> EnrichmentStreams:
    """Start the department, activity and high-risk streams as a single job."""
    department_log = start_departments(job, tables)
    activity_log = start_activity(job, tables, lateness, shared_accounts)
    job.after_earlier_stages()
    return EnrichmentStreams(
        department_log, activity_log, start_high_risk(job, activity_log, salary_limit)
    )
