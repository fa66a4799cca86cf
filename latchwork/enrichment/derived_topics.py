"""Publish the department and activity streams as Avro topics for external consumers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from latchwork.enrichment import live
from latchwork.enrichment.activity import ACTIVITY_FIELDS
from latchwork.functions.avro import RecordSchema
from latchwork.schemas import DOUBLE, STRING, TABLE_SCHEMAS
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.registry import SchemaRegistry
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.topics.formats import TopicFormat
from latchwork.topics.publishing import to_messages

_DEPARTMENT_FIELDS = {
    "department_id": STRING,
    "user_id": STRING,
    "name": STRING,
    "salary": DOUBLE,
    "department_name": STRING,
    "department_budget": DOUBLE,
}

DEPARTMENT_FORMAT = TopicFormat(
    "user_department_stream",
    "department_id",
    1_001,
    RecordSchema.of(_DEPARTMENT_FIELDS, True),
)
ACTIVITY_FORMAT = TopicFormat(
    "user_activity_stream",
    "country",
    1_002,
    RecordSchema.of(ACTIVITY_FIELDS, optional=True),
)

_NO_LOGIN_SEQ = -1


def start_derived_topics(
    job: StreamJob,
    tables: Tables,
    lateness: timedelta | None = None,
    shared_accounts: Sequence[str] = (),
) -> list[BatchLog]:
    """Start the department and activity streams, and publish each row once under ``topics``.

    Each message has ``user_seq`` and ``login_seq`` lineage columns; ``login_seq`` is -1 if there is
    no source login. The job's ``schema_versions`` output table holds the schemas needed to decode
    the topics.
    """
    registry = SchemaRegistry(
        (DEPARTMENT_FORMAT.registration(), ACTIVITY_FORMAT.registration())
    )
    schema_log = job.log("schema_versions.parquet", TABLE_SCHEMAS["schema_versions"])
    schema_log.append(registry.to_table(job.spark), batch_id=0)
    department_log = live.start_departments(job, tables)
    activity_log = live.start_activity(job, tables, lateness, shared_accounts)
    job.after_earlier_stages()
    return [
        _publish(
            job,
            department_log,
            DEPARTMENT_FORMAT,
            col("seq"),
            lit(_NO_LOGIN_SEQ).cast("long"),
        ),
        _publish(job, activity_log, ACTIVITY_FORMAT, col("user_seq"), col("login_seq")),
    ]


def _publish(
    job: StreamJob,
    source_log: BatchLog,
    topic_format: TopicFormat,
    user_seq: Column,
    login_seq: Column,
) -> BatchLog:
    lineage_columns = [user_seq.alias("user_seq"), login_seq.alias("login_seq")]
    messages = to_messages(source_log.stream(), topic_format)
    columns = ["topic", *lineage_columns, "event_time", "record_key", "payload"]
    return job.store_stream(f"topics/{topic_format.topic}", messages.select(columns))
