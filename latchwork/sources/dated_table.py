"""Date-partitioned tables with versioned partitions."""

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latchwork.sources.files import HadoopPath
from latchwork.sources.tables import create_empty_df, write_parquet

DATE_COLUMN = "event_date"
VERSION_COLUMN = "version"


def write_manifest(
    table_dir: HadoopPath, version: int, partition_paths: Sequence[str]
) -> None:
    """List a table's current partitions for external readers; the last manifest by name is authoritative."""
    (table_dir / "_manifests").write_text(
        f"{version:012d}.json", json.dumps(sorted(partition_paths))
    )


class VersionedPartitions:
    """Partitions under ``path/event_date=<day>/version=<n>``, each committed by a single rename.

    ``split_by`` names additional partition columns within a version.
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

    def days(self) -> list[str]:
        """Return the ISO dates that have at least one version."""
        return self.folder.partition_values(DATE_COLUMN)

    def versions_of(self, day: str) -> list[int]:
        """Return the versions of a date partition in ascending order."""
        return sorted(
            map(
                int,
                (self.folder / f"{DATE_COLUMN}={day}").partition_values(VERSION_COLUMN),
            )
        )

    def read(self, versions_by_day: Mapping[str, Sequence[int]]) -> DataFrame:
        """Read the given versions of each date partition."""
        root = self.folder.path
        paths = [
            f"{root}/{_name(day, v)}"
            for day, versions in versions_by_day.items()
            for v in versions
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*paths).select(self.schema.names)

    def write(self, df: DataFrame, version: int) -> list[str]:
        """Write ``df`` as ``version`` of each date that lacks it, and return all dates in ``df``."""
        staging_dir = self.folder.staging()
        partition_cols = [DATE_COLUMN, *self.split_by]
        rebalanced_df = df.select(self.schema.names).hint("rebalance", *partition_cols)
        write_parquet(rebalanced_df, staging_dir.path, partition_cols)
        days = staging_dir.partition_values(DATE_COLUMN)
        for day in days:
            target = self.folder / _name(day, version)
            if not target.exists():
                (staging_dir / f"{DATE_COLUMN}={day}").publish_as(target)
        return days


class DatePartitionedTable:
    """A date-partitioned table that exposes the latest version of each partition.

    Overwriting a partition adds a version, so readers never see a missing or partially written
    partition, and a failed run loses no data. Older versions are left to the storage retention
    policy. External readers get the current partitions from the last file in ``_manifests``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        split_by: Sequence[str] = (),
    ):
        self._folders = VersionedPartitions(spark, path, schema, split_by)

    def versions(self, days: Collection[str] | None = None) -> dict[str, int]:
        """Return the latest version of each stored date, optionally limited to ``days``."""
        requested_days = self._folders.days() if days is None else days
        return {
            day: versions[-1]
            for day in requested_days
            if (versions := self._folders.versions_of(day))
        }

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given ISO dates."""
        return self._folders.read(
            {day: [version] for day, version in self.versions(days).items()}
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving all others unchanged."""
        latest_versions = self.versions()
        version = max(latest_versions.values(), default=-1) + 1
        if days := self._folders.write(df, version):
            latest_versions |= dict.fromkeys(days, version)
            write_manifest(
                self._folders.folder,
                version,
                [_name(*item) for item in latest_versions.items()],
            )


def _name(day: str, version: int) -> str:
    return f"{DATE_COLUMN}={day}/{VERSION_COLUMN}={version}"
