"""Kafka source and sink for topic messages. Requires Spark's Kafka connector package."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

KAFKA_SCHEME = "kafka://"


def build_source_options(uri: str) -> dict[str, str]:
    """Build options for reading ``kafka://host:port,.../topic,...`` from the earliest offsets."""
    servers, _, topics = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and topics):
        raise ValueError(f"{uri!r} is not of the form {KAFKA_SCHEME}SERVERS/TOPICS")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": "earliest",
    }


def read_kafka(spark: SparkSession, uri: str, streaming: bool = False) -> DataFrame:
    """Read the topics at a ``kafka://`` URI using the ``topic_messages`` schema."""
    reader = spark.readStream if streaming else spark.read
    return from_kafka_records(
        reader.format("kafka").options(**build_source_options(uri)).load()
    )


def write_kafka(messages_df: DataFrame, bootstrap_servers: str) -> None:
    """Write a batch of messages to their topics. The Kafka sink provides at-least-once delivery."""
    records_df = to_kafka_records(messages_df)
    records_df.write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the ``topic_messages`` schema."""
    return records_df.select(
        "topic",
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("event_time"),
        col("key").cast("string").alias("record_key"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Select the columns the Kafka sink writes; Kafka assigns partitions and offsets."""
    return messages_df.select(
        "topic", col("record_key").alias("key"), col("payload").alias("value")
    )
