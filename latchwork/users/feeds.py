"""User record streams derived from other streams."""

from pyspark.sql.functions import timestamp_millis

from latchwork.enrichment.live import start_departments
from latchwork.operators.union import union_tagged
from latchwork.schemas import USER_FIELDS
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.users.service import UserStore, start_user_table


def start_merged_users(job: StreamJob, tables: Tables) -> BatchLog:
    """Union the user event log and the republished accounts table into one persisted stream."""
    event_time = timestamp_millis("created_timestamp").alias("event_time")
    merged = union_tagged(
        "producer",
        events=tables.stream("user_events").select("event_time", *USER_FIELDS),
        accounts=tables.stream("user_accounts").select(event_time, *USER_FIELDS),
    )
    return job.store_stream("user_stream", merged)


def start_lifecycle(job: StreamJob, tables: Tables) -> tuple[UserStore, BatchLog]:
    """Apply commands to the user table, then enrich its change stream with department data."""
    store = start_user_table(
        job, tables.read("user_accounts"), tables.stream("user_commands")
    )
    job.after_earlier_stages()
    events = store.events.stream().select(
        "seq", "op", "user_id", "name", "department_id", "salary"
    )
    return store, start_departments(job, tables, events)
