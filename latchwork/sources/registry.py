"""Schema registry for topic messages."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latchwork.errors import SchemaError
from latchwork.functions.avro import RecordSchema
from latchwork.schemas import TABLE_SCHEMAS

# Schemas are built into the query plan, so a job loads only those for its own topics. More than
# this many would make the plan too large.
MAX_SCHEMAS = 10_000
SUBJECT_SUFFIX = "-value"


@dataclass(frozen=True)
class SchemaVersion:
    """A registered schema version. A topic's messages use the subject ``<topic>-value``."""

    schema_id: int
    subject: str
    version: int
    record: RecordSchema


@dataclass(frozen=True)
class SchemaRegistry:
    """An immutable set of registered schemas."""

    versions: tuple[SchemaVersion, ...]

    @classmethod
    def load(
        cls, versions_df: DataFrame, topics: Collection[str] | None = None
    ) -> SchemaRegistry:
        """Load schemas from the ``schema_versions`` table, optionally filtered to ``topics``."""
        if topics is not None:
            subjects = [topic + SUBJECT_SUFFIX for topic in topics]
            versions_df = versions_df.filter(col("subject").isin(subjects))
        rows = versions_df.select(TABLE_SCHEMAS["schema_versions"].names).take(
            MAX_SCHEMAS + 1
        )
        if len(rows) > MAX_SCHEMAS:
            raise SchemaError(f"more than {MAX_SCHEMAS} schemas are registered")
        return cls(
            tuple(
                SchemaVersion(
                    schema_id, subject, version, RecordSchema.from_json(schema_json)
                )
                for schema_id, subject, version, schema_json in sorted(rows)
            )
        )

    def for_topics(self, *topics: str) -> SchemaRegistry:
        """Return a registry with only the schemas registered for these topics."""
        subjects = {topic + SUBJECT_SUFFIX for topic in topics}
        return SchemaRegistry(
            tuple(entry for entry in self.versions if entry.subject in subjects)
        )

    def with_ids(self, schema_ids: Collection[int]) -> SchemaRegistry:
        """Return a registry with only the given schema IDs."""
        return SchemaRegistry(
            tuple(entry for entry in self.versions if entry.schema_id in schema_ids)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the schemas as a ``schema_versions`` DataFrame."""
        rows = [
            (v.schema_id, v.subject, v.version, v.record.to_json())
            for v in self.versions
        ]
        return spark.createDataFrame(rows, TABLE_SCHEMAS["schema_versions"]).coalesce(1)

    def newest(self, topic: str) -> SchemaVersion:
        """Return the latest schema version for the topic."""
        versions = self.for_topics(topic).versions
        if not versions:
            raise SchemaError(f"no schema is registered for topic {topic!r}")
        return max(versions, key=lambda entry: entry.version)

    def writers(self) -> dict[int, RecordSchema]:
        """Return the writer schemas keyed by schema ID."""
        return {entry.schema_id: entry.record for entry in self.versions}
