"""Batch and streaming reads of the input tables with explicit schemas."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from latchwork.schemas import LONG, TABLE_SCHEMAS, extended
from latchwork.session import default_settings
from latchwork.sources.files import HadoopPath
from latchwork.sources.kafka import KAFKA_SCHEME, read_kafka

# The partition column that holds the batch ID in job output.
BATCH_COLUMN = "batch"

# Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping by time.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def read_events(
    spark: SparkSession,
    path: str,
    schema: StructType,
    streaming: bool = False,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file or directory with ``schema``, which may be a subset of the stored columns."""
    if streaming and HadoopPath(spark, path).is_file():
        path = _to_single_file_glob(path)
    reader = spark.readStream if streaming else spark.read
    # A stream's schema is fixed at startup, when a batch log may not have any partitions yet.
    read_schema = extended(schema, **{BATCH_COLUMN: LONG}) if streaming else schema
    rows = (
        reader.format(file_format)
        .schema(read_schema)
        .options(**(options or {}))
        .load(path)
    )
    return select_schema_columns(rows, schema)


def select_schema_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, quoting names to allow special characters."""
    return rows.select([f"`{name.replace('`', '``')}`" for name in schema.names])


def write_parquet(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> None:
    """Write rows as Parquet to a new directory, partitioned by the ``split_by`` columns."""
    with default_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.partitionBy(*split_by).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [lit(None).cast(column.dataType).alias(column.name) for column in schema]
    return spark.range(0).select(columns).limit(0)


@dataclass(frozen=True)
class Tables:
    """The service's tables, each a file or directory at ``<folder>/<table>.<file_format>``.

    ``locations`` overrides the path of individual tables; the path for ``topic_messages`` may be
    ``kafka://SERVERS/TOPICS``. ``stream_options`` are passed to the streaming file source, for
    example ``maxFilesPerTrigger`` to limit the batch size.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    locations: Mapping[str, str] = field(default_factory=dict)
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the table's path."""
        return self.locations.get(name, f"{self.folder}/{name}.{self.file_format}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self._scan(name, schema, streaming=False, options={})

    def stream(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table as a stream, starting from the earliest record."""
        return self._scan(name, schema, streaming=True, options=self.stream_options)

    def _scan(
        self,
        name: str,
        schema: StructType | None,
        streaming: bool,
        options: Mapping[str, str],
    ) -> DataFrame:
        path = self.path(name)
        schema = schema or TABLE_SCHEMAS[name]
        if path.startswith(KAFKA_SCHEME):
            return read_kafka(self.spark, path, streaming).select(schema.names)
        return read_events(
            self.spark, path, schema, streaming, self.file_format, options
        )


def _to_single_file_glob(path: str) -> str:
    """Build a glob matching one file; the streaming source accepts only directories and globs."""
    parent, separator, filename = path.rpartition("/")
    escaped = re.sub(r"([\\{}\[\]*?,])", r"\\\1", filename)
    return f"{parent}{separator}{{{escaped}}}"
