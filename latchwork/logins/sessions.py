"""Sessionize each user's login attempts by inactivity gap.

Spark's streaming session window emits a session only once the watermark has closed it, and
shuffles all of a user's rows to one task. This implementation also persists open sessions,
accepts arbitrarily late rows, and pre-aggregates rows before partitioning by user.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    when,
)

from latchwork.functions.logins import has_user_id, is_failure, is_successful_login
from latchwork.functions.time import earliest, shift_timestamp, window_start
from latchwork.operators.union import union_tagged
from latchwork.schemas import LONG, STRING, TIMESTAMP, layout
from latchwork.sources.keyed_table import KeyedTable
from latchwork.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)

_COUNT_COLUMNS = ("attempts", "failures", "successes")
SESSION_SCHEMA = layout(
    user_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
)


def start_sessions(
    job: StreamJob, logins: DataFrame, gap: timedelta = SESSION_GAP
) -> KeyedTable:
    """Maintain a table of sessions. Inactivity longer than ``gap`` starts a new session."""
    path = f"{job.output}/sessions"
    keys = ["user_id", "session_start"]
    table = KeyedTable(
        job.spark, path, SESSION_SCHEMA, keys, time="session_end", bucket_by=["user_id"]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = _fragments(batch, gap)
        min_session_end = shift_timestamp(earliest(batch, "event_time"), -gap)
        stored_sessions = table.rows_for(
            batch.select("user_id"), before=batch_id, since=min_session_end
        )
        mergeable_sessions = _filter_mergeable_sessions(
            stored_sessions, partial_sessions, gap
        )
        table.upsert(
            _merge_sessions(partial_sessions, mergeable_sessions, gap), batch_id
        )

    attempts = logins.filter(has_user_id()).select(
        "user_id", "event_time", "login_status"
    )
    job.each_batch("sessions", attempts, upsert_batch)
    return table


def _fragments(logins: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate logins into one partial session per user and window of length ``gap``.

    A user's rows within such a window always belong to the same session. The number of partial
    sessions per user is therefore bounded by the time range covered, not by their traffic.
    """
    partial_sessions = logins.groupBy("user_id", window_start("event_time", gap)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        count("*").alias("attempts"),
        count_if(is_failure()).alias("failures"),
        count_if(is_successful_login()).alias("successes"),
    )
    return partial_sessions.select(SESSION_SCHEMA.names)


def _filter_mergeable_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions that end late enough to merge with the new partial sessions."""
    earliest_starts = partial_sessions.groupBy("user_id").agg(
        F.min("session_start").alias("earliest")
    )
    is_mergeable = shift_timestamp("session_end", gap) >= col("earliest")
    return (
        stored_sessions.join(earliest_starts, "user_id")
        .filter(is_mergeable)
        .drop("earliest")
    )


def _merge_sessions(
    partial_sessions: DataFrame, stored_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge partial and stored sessions, emitting a tombstone for each superseded session key."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "origin")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_start = when(col("origin") == "stored", col("session_start"))
    sessions = (
        union_tagged("origin", arrived=partial_sessions, stored=stored_sessions)
        .withColumn(
            "follows_gap", col("session_start") > shift_timestamp(max_previous_end, gap)
        )
        .withColumn("session", count_if("follows_gap").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("first"),
            F.max("session_end").alias("session_end"),
            collect_list(stored_start).alias("stored_starts"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    session_starts = explode(array_union(array("first"), "stored_starts"))
    return sessions.withColumn("session_start", session_starts).withColumn(
        "tombstone", col("session_start") != col("first")
    )
