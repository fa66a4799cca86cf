"""Entry points that run the topic jobs against a directory of tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchwork.operators.union import union_all
from latchwork.plans.scratch import scratch_folder
from latchwork.sources.registry import SchemaRegistry
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.topics import compatibility, formats, ingest, publishing
from latchwork.topics.backlog import compute_hourly_backlog

_OFFSET_COLUMNS = ("topic_partition", "topic_offset")

# Time at which producers register their new schemas in the schema upgrade replay.
UPGRADE_AT = datetime(2024, 3, 4, tzinfo=UTC)


def consumer_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts of messages produced but not yet received, per partition."""
    return compute_hourly_backlog(Tables(spark, sf_dir).read("topic_deliveries"))


def schema_upgrade_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored messages that consumers on each schema version can and cannot read."""
    return compatibility.compute_upgrade_impact(
        *_load_messages_and_registry(spark, sf_dir)
    )


def topic_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the encoded topics as JSON Lines and return each message's JSON or error."""
    messages, registry = _load_messages_and_registry(spark, sf_dir)
    return publishing.dump_json(messages, registry, scratch_folder(spark, "dump")).drop(
        "payload"
    )


def publish_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish complete user records as Avro messages keyed by user ID and return the messages."""
    return _publish(Tables(spark, sf_dir), "user_events")


def publish_source_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish logins and both changelogs, with deletes as tombstones, and return the messages."""
    table_names = ("login_events", "department_events", "country_risk_events")
    published = union_all(_publish(Tables(spark, sf_dir), name) for name in table_names)
    return published.select("topic", "seq", "event_time", "record_key", "payload_hex")


def migrate_topic_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the login topic to its latest schema and return the migrated messages."""
    migrated, _ = publishing.migrate(
        *_load_messages_and_registry(spark, sf_dir, formats.LOGIN_TOPIC),
        formats.LOGIN_TOPIC,
        formats.LATEST_LOGIN_SCHEMA_ID,
        formats.LATEST_LOGIN_SCHEMA,
        f"{scratch_folder(spark, 'migrate')}/{formats.LOGIN_TOPIC}",
    )
    return migrated.select(*_OFFSET_COLUMNS, "event_time", "record_key", _payload_hex())


def ingest_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the record topics into typed logs and return a summary by topic and outcome."""
    with StreamJob.in_scratch(spark, "ingest") as job:
        result = ingest.start_ingest(job, Tables(spark, sf_dir))
    return result.summary()


def _publish(tables: Tables, table_name: str) -> DataFrame:
    topic_format = formats.TABLE_FORMATS[table_name]
    path = f"{scratch_folder(tables.spark, 'publish')}/{topic_format.topic}"
    published, _ = publishing.publish(
        tables.read(table_name).drop("ingest_time"), topic_format, path
    )
    return published.select("seq", "event_time", "topic", "record_key", _payload_hex())


def _load_messages_and_registry(
    spark: SparkSession, input_dir: str, *topics: str
) -> tuple[DataFrame, SchemaRegistry]:
    """Load all messages and the schema registry, limiting the registry to ``topics`` if given."""
    tables = Tables(spark, input_dir)
    registry = SchemaRegistry.load(tables.read("schema_versions"), topics or None)
    return tables.read("topic_messages"), registry


def _payload_hex() -> Column:
    return F.hex("payload").alias("payload_hex")
