"""Persisted login streams for downstream jobs to consume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from latchwork.functions.logins import is_failure
from latchwork.schemas import LOG_POSITION_FIELDS, LOGIN_FIELDS, layout, drop_fields
from latchwork.sources.batch_log import BatchLog
from latchwork.streaming.first_seen import deduplicate_stream
from latchwork.streaming.job import StreamJob

LOGIN_SCHEMA = layout(**LOG_POSITION_FIELDS, **LOGIN_FIELDS)
FAILED_LOGIN_SCHEMA = drop_fields(LOGIN_SCHEMA, "login_status", "login_time")


def start_failure_feed(job: StreamJob, logins: DataFrame) -> BatchLog:
    """Start a feed of failed logins, including those without a user ID."""
    return job.store_stream(
        "failed_logins", logins.filter(is_failure()).select(FAILED_LOGIN_SCHEMA.names)
    )


def start_unique_feed(job: StreamJob, logins: DataFrame) -> BatchLog:
    """Start a feed deduplicated by ``login_id``, keeping the first row however late retries arrive.

    Logins must arrive in ``seq`` order. Rows with a null ID cannot be identified as duplicates,
    so all of them are kept.
    """
    log = job.log("unique_logins", LOGIN_SCHEMA)
    fallback_key = when(col("login_id").isNull(), col("seq")).alias("unnamed_seq")
    deduplicated = deduplicate_stream(
        logins.select(LOGIN_SCHEMA.names), ["login_id", fallback_key]
    )
    job.each_batch("unique", deduplicated, log.append, mode="update")
    return log
