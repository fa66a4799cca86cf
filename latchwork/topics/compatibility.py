"""Schema compatibility analysis for messages that are already stored."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, concat, lit, when

from latchwork.functions.avro import parse_schema_id
from latchwork.sources.registry import SUBJECT_SUFFIX, SchemaRegistry
from latchwork.topics.decoding import registered_schema_id
from latchwork.topics.messages import COORDINATES


def compute_upgrade_impact(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """For each reader schema, count the readable and unreadable messages in its subject.

    Only payload headers are parsed, and messages are reduced to one count per writer schema
    before the join.
    """
    writer_counts = (
        messages.select(
            *COORDINATES, parse_schema_id(col("payload")).alias("schema_id")
        )
        .filter(registered_schema_id(registry).isNotNull())
        .distinct()
        .groupBy(concat("topic", lit(SUBJECT_SUFFIX)).alias("subject"), "schema_id")
        .count()
    )
    is_readable = array_contains("readable_ids", col("schema_id"))
    conditions = {
        "written": col("schema_id") == col("reader_id"),
        "readable": is_readable,
        "unreadable": ~is_readable,
    }
    aggregations = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    joined = _build_compatibility_table(messages.sparkSession, registry).join(
        writer_counts, "subject", "left"
    )
    return joined.groupBy("subject", "schema_version").agg(*aggregations)


def _build_compatibility_table(
    spark: SparkSession, registry: SchemaRegistry
) -> DataFrame:
    """Return each reader schema with the IDs of the compatible writer schemas in its subject."""
    rows = [
        {
            "subject": reader.subject,
            "schema_version": reader.version,
            "reader_id": reader.schema_id,
            "readable_ids": [
                writer.schema_id
                for writer in registry.versions
                if writer.subject == reader.subject
                and not reader.record.problem_reading(writer.record)
            ],
        }
        for reader in registry.versions
    ]
    column_types = {
        "subject": pa.string(),
        "schema_version": pa.int32(),
        "reader_id": pa.int64(),
        "readable_ids": pa.list_(pa.int64()),
    }
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(column_types)))
