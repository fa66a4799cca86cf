"""Jobs that publish records to topics, migrate topic history and export topics as JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when

from latchwork.functions.avro import RecordSchema, encode_record
from latchwork.operators.validation import missing_fields
from latchwork.sources.registry import SchemaRegistry
from latchwork.sources.routed_output import write_with_quarantine
from latchwork.topics.decoding import as_json, decode_evolved
from latchwork.topics.formats import TEXT_TOPICS, TopicFormat
from latchwork.topics.messages import COORDINATES, in_topics, once_each

TOPIC_PARTITIONS = 6


def to_messages(records: DataFrame, topic_format: TopicFormat) -> DataFrame:
    """Add ``topic``, ``record_key`` and the framed ``payload`` to a batch or streaming DataFrame."""
    return records.withColumns(
        {
            "topic": lit(topic_format.topic),
            "record_key": col(topic_format.key),
            "payload": encode_record(topic_format.schema_id, topic_format.record),
        }
    )


def publish(
    log: DataFrame,
    topic_format: TopicFormat,
    path: str,
    partitions: int = TOPIC_PARTITIONS,
) -> tuple[DataFrame, DataFrame]:
    """Write a log to a new topic directory and return the published and quarantined messages.

    Messages with the same key share a ``topic_partition``, whose files are in ``seq`` order when
    sorted by name. A hot partition is written by multiple tasks. A ``tombstone`` requires only its
    key and gets a null payload. A row missing a required field is quarantined with its original
    values in ``record`` and the missing field names in ``missing_fields``.
    """
    field_names = topic_format.record.names
    is_delete = col("tombstone") if "tombstone" in log.columns else lit(False)
    missing_delete_key = when(is_delete, missing_fields([topic_format.key]))
    is_rejected = col("missing_fields") != ""
    partitioned = log.withColumn(
        "topic_partition", pmod(F.hash(topic_format.key), lit(partitions))
    )
    messages = (
        to_messages(
            partitioned.repartitionByRange("topic_partition", "seq"), topic_format
        )
        .withColumn("payload", when(~is_delete, col("payload")))
        .withColumn(
            "missing_fields",
            missing_delete_key.otherwise(missing_fields(topic_format.record.required)),
        )
        .withColumn("record", when(is_rejected, struct(*field_names)))
        .drop(*field_names)
    )
    accepted, rejected = write_with_quarantine(
        messages, is_rejected, path, ["topic_partition"], ["seq"]
    )
    return accepted.drop("missing_fields", "record", "tombstone"), rejected.drop(
        "payload"
    )


def migrate(
    messages: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    schema_id: int,
    schema: RecordSchema,
    path: str,
) -> tuple[DataFrame, DataFrame]:
    """Re-encode a topic's history with ``schema`` and return the migrated and quarantined messages.

    Partitions, offsets, timestamps, keys and tombstones are preserved. A message that cannot be
    migrated is quarantined with its original payload and an ``error``.
    """
    deduplicated = once_each(in_topics(messages, topic))
    envelope = struct(*deduplicated.columns, "error").alias("_message")
    decoded = decode_evolved(deduplicated, registry.for_topics(topic), schema).select(
        envelope, "record.*"
    )
    encoded = decoded.select(
        "_message.*", encode_record(schema_id, schema).alias("migrated")
    )
    migration_error = coalesce("error", when(col("migrated").isNull(), "missing_field"))
    is_delete = col("payload").isNull()
    rewritten = encoded.withColumns(
        {
            "payload": when(migration_error.isNull(), col("migrated")).otherwise(
                col("payload")
            ),
            "error": when(~is_delete, migration_error),
        }
    ).drop("migrated")
    accepted, rejected = write_with_quarantine(
        rewritten, col("error").isNotNull(), path
    )
    return accepted.drop("error"), rejected


def dump_json(messages: DataFrame, registry: SchemaRegistry, path: str) -> DataFrame:
    """Export every encoded topic as JSON Lines under ``path/lines``, partitioned by topic.

    The outcome of each message is written to ``path/messages`` and returned. Unreadable messages
    are quarantined there with their raw payloads.
    """
    encoded = once_each(messages.filter(~col("topic").isin(*TEXT_TOPICS)))
    is_rejected = col("error").isNotNull()
    outcomes = as_json(encoded, registry).select(
        *COORDINATES,
        "schema_id",
        "error",
        "record_json",
        when(is_rejected, col("payload")).alias("payload"),
    )
    accepted, rejected = write_with_quarantine(
        outcomes, is_rejected, f"{path}/messages"
    )
    accepted.select("topic", "record_json").write.partitionBy("topic").text(
        f"{path}/lines"
    )
    return accepted.unionByName(rejected)
