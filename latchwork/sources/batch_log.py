"""An append-only Parquet log that stores a stream as numbered, atomically committed batches."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latchwork.schemas import LONG, extended, drop_fields
from latchwork.sources.files import HadoopPath
from latchwork.sources.tables import (
    BATCH_COLUMN,
    select_schema_columns,
    create_empty_df,
    read_events,
    write_parquet,
)


class BatchLog:
    """A log stored under ``path/batch=<n>``, with each batch written at most once.

    A batch is committed by a single rename, and writes are idempotent. This turns the
    at-least-once calls of ``foreachBatch`` into exactly-once output, and any Parquet reader
    can read the directory directly. ``split_by`` names the partition columns within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        split_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.schema = schema
        self.split_by = list(split_by)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self.folder.partition_values(BATCH_COLUMN)))

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def path_of(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.folder.path}/{BATCH_COLUMN}={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return HadoopPath(self.spark, self.path_of(batch_id)).exists()

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        metadata_files: Mapping[str, str] | None = None,
    ) -> None:
        """Write ``df`` as a batch, unless that batch is already committed.

        ``metadata_files`` are small files committed with it; their names start with an underscore.
        """
        target = HadoopPath(self.spark, self.path_of(batch_id))
        if target.exists():
            write_noop(df)
            return
        staging_dir = self.folder.staging()
        write_parquet(
            select_schema_columns(df, self.schema), staging_dir.path, self.split_by
        )
        for name, text in (metadata_files or {}).items():
            staging_dir.write_text(name, text)
        staging_dir.publish_as(target)

    def note(self, batch_id: int, name: str) -> str:
        """Read a metadata file that was committed with a batch."""
        return HadoopPath(self.spark, self.path_of(batch_id)).read_text(name)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]
        return self.read_numbered(batch_ids).drop(BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return read_events(self.spark, self.path_of(batch_id), self.schema)

    def read_numbered(
        self, batch_ids: Sequence[int], partitions: Collection | None = None
    ) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column.

        With ``partitions``, only those values of the first ``split_by`` column are listed and read.
        """
        schema = extended(self.schema, **{BATCH_COLUMN: LONG})
        paths = list(map(self.path_of, batch_ids))
        if partitions is not None:
            requested_dirs = {f"{self.split_by[0]}={value}" for value in partitions}
            existing_dirs = {
                path: requested_dirs.intersection(HadoopPath(self.spark, path).names())
                for path in paths
            }
            paths = [
                f"{path}/{name}"
                for path, names in existing_dirs.items()
                for name in names
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def stream(self) -> DataFrame:
        """Read the log as a streaming source, starting from its first batch."""
        self.folder.make()
        return read_events(self.spark, self.folder.path, self.schema, streaming=True)

    def stream_numbered(self) -> DataFrame:
        """Like ``stream``, with each row's batch ID in the ``batch`` column."""
        self.folder.make()
        schema = extended(self.schema, **{BATCH_COLUMN: LONG})
        return self.spark.readStream.schema(schema).parquet(self.folder.path)

    def stream_split(self) -> DataFrame:
        """Like ``stream``, for a log with ``split_by``; filters on those columns prune partitions."""
        self.folder.make()
        # Spark matches micro-batch columns by position and puts partition columns last, outermost first.
        partition_fields = {BATCH_COLUMN: LONG} | {
            name: self.schema[name].dataType for name in self.split_by
        }
        schema = extended(drop_fields(self.schema, *self.split_by), **partition_fields)
        df = self.spark.readStream.schema(schema).parquet(self.folder.path)
        return select_schema_columns(df, self.schema)


def write_noop(df: DataFrame) -> None:
    """Evaluate ``df`` without storing it. A stream only commits state when its batch is consumed."""
    df.write.format("noop").mode("append").save()
