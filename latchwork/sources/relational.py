"""A common interface for reading and overwriting tables stored in a database or a directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latchwork.errors import NotReadyError
from latchwork.plans.scratch import materialize
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.dated_table import write_manifest
from latchwork.sources.tables import BATCH_COLUMN


class TableTarget(Protocol):
    """A storage backend for a single table."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def load(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table with the given schema."""


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as versioned Parquet snapshots, where the latest is the current content.

    The table can be overwritten with data derived from itself, and a failed write leaves it intact.
    The last file in ``_manifests`` points external readers to the latest snapshot.
    """

    path: str

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new snapshot."""
        snapshots = BatchLog(df.sparkSession, self.path, df.schema)
        snapshot_id = snapshots.next_batch()
        snapshots.append(df, snapshot_id)
        write_manifest(snapshots.folder, snapshot_id, [f"{BATCH_COLUMN}={snapshot_id}"])

    def load(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the latest snapshot."""
        snapshots = BatchLog(spark, self.path, schema)
        snapshot_ids = snapshots.batches()
        if not snapshot_ids:
            raise NotReadyError(f"no table has been stored in {self.path} yet")
        return snapshots.read_batch(snapshot_ids[-1])


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table accessed through at most ``connections`` concurrent connections.

    Reads are range-partitioned on the integer column ``split_by``. ``options`` holds additional
    JDBC options, such as credentials.
    """

    url: str
    table: str
    split_by: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, df: DataFrame) -> None:
        """Truncate and reload the table, preserving its keys, indexes and grants.

        ``df`` is staged in shared storage first, so it may be derived from the table itself, and a
        failure while computing it leaves the table untouched. The reload is not atomic.
        """
        options = self._options(truncate="true", batchsize="10000")
        staged_df = materialize(df, "table-rows")
        staged_df.write.format("jdbc").options(**options).mode("overwrite").save()

    def load(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table in parallel, range-partitioned on ``split_by``."""
        table_df = (
            spark.read.format("jdbc").options(**self._options(fetchsize="10000")).load()
        )
        lower_bound, upper_bound = table_df.agg(
            F.min(self.split_by), F.max(self.split_by)
        ).first()
        if lower_bound is None:
            return table_df.to(schema)
        options = self._options(
            fetchsize="10000",
            partitionColumn=self.split_by,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
        )
        return spark.read.format("jdbc").options(**options).load().to(schema)

    def _options(self, **extra: str) -> dict[str, str]:
        base_options = {
            "url": self.url,
            "dbtable": self.table,
            "numPartitions": str(self.connections),
        }
        return {**base_options, **extra, **self.options}
