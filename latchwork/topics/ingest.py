"""Ingest encoded topics into the typed logs that all downstream jobs read."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    unix_micros,
    zeroifnull,
)

from latchwork.functions.avro import RecordSchema
from latchwork.operators.joins import lookup
from latchwork.operators.timeline import Timeline, running_max, running_sum
from latchwork.operators.union import union_tagged
from latchwork.plans.scratch import cached
from latchwork.schemas import (
    DEPARTMENT_FIELDS,
    LOGIN_FIELDS,
    RISK_FIELDS,
    TABLE_SCHEMAS,
    USER_FIELDS,
)
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.keyed_table import KeyedTable
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.topics.formats import CHANGELOG_TOPICS, TABLE_FORMATS
from latchwork.topics.messages import PARTITION, in_topics
from latchwork.topics.reader import TopicReader

TOPICS = [topic_format.topic for topic_format in TABLE_FORMATS.values()]

_SUPERSET_SCHEMA = RecordSchema.of(
    LOGIN_FIELDS | USER_FIELDS | DEPARTMENT_FIELDS | RISK_FIELDS, follows_renames=True
)


class IngestResult(NamedTuple):
    """The catalog of typed logs and the quarantine table of unreadable messages."""

    tables: Tables
    quarantine: KeyedTable

    def summary(self) -> DataFrame:
        """Return the message count and event time range per topic and ``outcome``."""
        logs = {
            fmt.topic: self.tables.read(name) for name, fmt in TABLE_FORMATS.items()
        }
        loaded = union_tagged(
            "topic", **{t: log.select("event_time") for t, log in logs.items()}
        )
        rejected = self.quarantine.read().select("topic", "event_time", "error")
        return (
            loaded.withColumn("outcome", lit("loaded"))
            .union(rejected)
            .groupBy("topic", "outcome")
            .agg(
                count("*").alias("messages"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
        )


def start_ingest(job: StreamJob, source: Tables) -> IngestResult:
    """Decode the four record topics into tables under ``job.output`` that other jobs can stream.

    Messages may arrive out of order, and redeliveries are deduplicated. A field is null if it is
    missing from the writer schema or has a different type there. ``seq`` numbers each topic's rows
    by micro-batch and then by event time, while preserving offset order within each partition.
    """
    sink = Tables(job.spark, job.output)
    logs = {
        name: BatchLog(job.spark, sink.path(name), TABLE_SCHEMAS[name])
        for name in TABLE_FORMATS
    }
    reader = TopicReader(job, source, TOPICS, _SUPERSET_SCHEMA, CHANGELOG_TOPICS)

    def write_batch(valid_df: DataFrame, batch_id: int) -> None:
        with cached(
            _assign_sequence_numbers(
                valid_df, reader.offsets.positions.read(before=batch_id)
            )
        ) as batch_df:
            for name, topic_format in TABLE_FORMATS.items():
                topic_df = in_topics(batch_df, topic_format.topic)
                if topic_format.topic not in CHANGELOG_TOPICS:
                    logs[name].append(topic_df, batch_id)
                # Skip empty changelog batches, since every lookup reads the full changelog.
                elif not topic_df.isEmpty():
                    logs[name].append(
                        topic_df.withColumn(topic_format.key, col("record_key")),
                        batch_id,
                    )

    for log in logs.values():
        log.folder.make()
    reader.start(write_batch)
    return IngestResult(sink, reader.quarantine)


def _assign_sequence_numbers(valid_df: DataFrame, positions: DataFrame) -> DataFrame:
    """Assign ``seq`` to a micro-batch, continuing from each topic's previous message count."""
    with_clock = Timeline(valid_df, PARTITION, ["topic_offset"]).scan(
        valid_df, clock=running_max(unix_micros("event_time"))
    )
    with_clock = with_clock.select(*valid_df.columns, "clock")
    ranked = Timeline(
        with_clock, ["topic"], ["clock", "topic_partition", "topic_offset"]
    ).scan(with_clock, place=running_sum(lit(1)))
    previous_counts = positions.groupBy("topic").agg(F.sum("messages").alias("earlier"))
    return lookup(ranked, previous_counts, ["topic"], "left").select(
        "topic",
        (zeroifnull("earlier") + col("place")).alias("seq"),
        "event_time",
        current_timestamp().alias("ingest_time"),
        "record_key",
        "tombstone",
        "record.*",
    )
