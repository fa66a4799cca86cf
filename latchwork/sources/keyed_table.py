"""A primary-keyed table that is maintained by micro-batch upserts."""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from latchwork.functions.time import earliest
from latchwork.operators.changelog import latest_by_key
from latchwork.plans.broadcast import estimate_size_bytes
from latchwork.plans.scratch import materialize
from latchwork.schemas import BOOLEAN, INT, extended
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.tables import BATCH_COLUMN, create_empty_df

BUCKET_BYTES_SETTING = "spark.latchwork.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 * 1024 * 1024

# Past this limit, buckets grow in size instead. It bounds the bucket IDs that a lookup collects.
MAX_BUCKETS = 16_384

BUCKET_COLUMN = "bucket"
_BUCKET_HASH_SEED = -1
_BUCKET_COUNT = "_buckets"

# Compact once the changelog reaches this fraction of the last snapshot's size, which bounds write
# amplification to a constant factor. Too many small batches also trigger a compaction.
_COMPACTION_RATIO = 0.25
_MAX_PENDING_BATCHES = 256


class _TableState(NamedTuple):
    """The snapshot ID (if any), the IDs of later changelog batches, and their bucket count."""

    snapshot: int | None
    changed: list[int]
    buckets: int

    def __bool__(self) -> bool:
        return self.snapshot is not None or bool(self.changed)


class KeyedTable:
    """A merge-on-read table: a snapshot plus a changelog, stored as Parquet partitioned by bucket.

    Each batch writes only the keys it changed. At most one batch in ``snapshot_every`` also
    compacts the table into a new snapshot, with a bucket count based on the table's size. Reads
    never see a partial batch. Jobs compute batch ``n`` from ``read(before=n)``, so retrying a
    failed batch is idempotent.

    Rows are bucketed by a hash of ``bucket_by`` (all keys by default), and lookups read only the
    buckets they need. Files are sorted by ``time``, a column that must be non-decreasing per key,
    so that lookups can also skip older rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time: str | None = None,
        bucket_by: Sequence[str] | None = None,
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.time = time
        self.bucket_by = list(bucket_by or ([time] if time in keys else keys))
        self.snapshot_every = snapshot_every
        storage_schema = extended(schema, tombstone=BOOLEAN, **{BUCKET_COLUMN: INT})
        self.changes = BatchLog(
            spark, f"{path}/changes", storage_schema, split_by=[BUCKET_COLUMN]
        )
        self.snapshots = BatchLog(
            spark, f"{path}/snapshots", storage_schema, split_by=[BUCKET_COLUMN]
        )
        self._written: tuple[int, _TableState] | None = None

    def is_ready(self) -> bool:
        """Return whether any snapshot or batch has been written, even an empty one."""
        return bool(self._layers(None))

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot. Does nothing if the table is already initialized."""
        if self.is_ready():
            return
        # Spark reports a huge size estimate for sources without statistics, such as databases.
        if estimate_size_bytes(df) > MAX_BUCKETS * self._bucket_bytes():
            df = materialize(df, "seed")
        self._write_snapshot(df, _BUCKET_HASH_SEED, estimate_size_bytes(df))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        base_df, changes_df = self._base_and_changes(self._layers(before))
        if changes_df is None:
            return self._live(base_df)
        latest_df = self._live(latest_by_key(changes_df, self.keys, [BATCH_COLUMN]))
        return latest_df.unionByName(
            self._live(base_df).join(changes_df, self.keys, "left_anti")
        )

    def rows_for(
        self, keys: DataFrame, before: int | None = None, since: Column | None = None
    ) -> DataFrame:
        """Look up the stored rows that match ``keys`` on the key columns it contains.

        Those columns must include ``bucket_by``. Rows whose ``time`` is earlier than the constant
        ``since`` are excluded. Filters are applied before deduplicating to the latest version.
        """
        state = self._layers(before)
        if not state:
            return create_empty_df(self.spark, self.schema)
        join_keys = [name for name in self.keys if name in keys.columns]
        df, changes_df = self._base_and_changes(
            state, self._buckets_of(keys, state.buckets)
        )
        if changes_df is not None:
            df = df.unionByName(changes_df)
        if since is None and self.time in join_keys:
            since = earliest(keys, self.time)
        if since is not None:
            df = df.filter(col(self.time) >= since)
        df = df.join(keys.select(join_keys).distinct(), join_keys, "left_semi")
        return self._live(
            df if changes_df is None else latest_by_key(df, self.keys, [BATCH_COLUMN])
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one row per changed key. A row with ``tombstone`` set to true deletes its key."""
        snapshot_id, change_ids, num_buckets = self._layers(batch_id)
        self.changes.append(self._laid_out(df, num_buckets), batch_id)
        self._written = batch_id, _TableState(
            snapshot_id, [*change_ids, batch_id], num_buckets
        )
        if (snapshot_id is None and change_ids) or (
            len(change_ids) + 1
        ) % self.snapshot_every == 0:
            self._snapshot_if_due(batch_id)

    def merge(self, df: DataFrame, batch_id: int, agg_exprs: Sequence[Column]) -> None:
        """Aggregate ``df`` with the matching stored rows using ``agg_exprs`` and upsert the result."""
        stored_df = self.rows_for(df, before=batch_id)
        merged_df = (
            df.select(self.schema.names)
            .unionByName(stored_df)
            .groupBy(self.keys)
            .agg(*agg_exprs)
        )
        self.upsert(merged_df, batch_id)

    def keep_latest(
        self, df: DataFrame, batch_id: int, order_by: Sequence[str]
    ) -> None:
        """For each key in ``df``, upsert the latest of its stored and new rows by ``order_by``."""
        combined_df = df.select(self.schema.names).unionByName(
            self.rows_for(df, before=batch_id)
        )
        self.upsert(latest_by_key(combined_df, self.keys, order_by), batch_id)

    def _snapshot_if_due(self, batch_id: int) -> None:
        snapshot_id, change_ids, _ = self._layers(batch_id + 1)
        change_bytes = estimate_size_bytes(self.changes.read_numbered(change_ids))
        if snapshot_id is None:
            base_bytes = 0
            is_due = (
                len(change_ids) >= self.snapshot_every
                or change_bytes > self._bucket_bytes()
            )
        else:
            base_bytes = estimate_size_bytes(self.snapshots.read_batch(snapshot_id))
            is_due = (
                len(change_ids) >= _MAX_PENDING_BATCHES
                or change_bytes >= _COMPACTION_RATIO * base_bytes
            )
        if is_due:
            self._write_snapshot(
                self.read(before=batch_id + 1), batch_id, base_bytes + change_bytes
            )

    def _write_snapshot(self, df: DataFrame, batch_id: int, size_bytes: int) -> None:
        num_buckets = min(
            max(math.ceil(size_bytes / self._bucket_bytes()), 1), MAX_BUCKETS
        )
        metadata = {_BUCKET_COUNT: str(num_buckets)}
        self.snapshots.append(self._laid_out(df, num_buckets), batch_id, metadata)
        self._written = batch_id, _TableState(
            batch_id, [], self._bucket_count(batch_id)
        )

    def _laid_out(self, df: DataFrame, num_buckets: int) -> DataFrame:
        if "tombstone" not in df.columns:
            df = df.withColumn("tombstone", lit(False))
        df = df.select(*self.schema.names, "tombstone", self._bucket(num_buckets))
        if num_buckets > 1:
            df = df.hint("rebalance", BUCKET_COLUMN)
        return df.sortWithinPartitions(BUCKET_COLUMN, self.time) if self.time else df

    def _bucket(self, num_buckets: int) -> Column:
        columns = [
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return (
            pmod(xxhash64(*columns), lit(num_buckets)).cast("int").alias(BUCKET_COLUMN)
        )

    def _buckets_of(self, keys: DataFrame, num_buckets: int) -> list[int] | None:
        if num_buckets == 1:
            return None
        return [
            bucket
            for (bucket,) in keys.select(self._bucket(num_buckets)).distinct().collect()
        ]

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))

    def _bucket_count(self, snapshot_id: int | None) -> int:
        return (
            1
            if snapshot_id is None
            else int(self.snapshots.note(snapshot_id, _BUCKET_COUNT))
        )

    def _base_and_changes(
        self, state: _TableState, bucket_ids: Collection[int] | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Read the snapshot (or the first batch if there is none) and any later changes."""
        if state.snapshot is None:
            base_df = self.changes.read_numbered(state.changed[:1])
            later_ids = state.changed[1:]
        else:
            base_df = self.snapshots.read_numbered([state.snapshot], bucket_ids)
            later_ids = state.changed
        return base_df, (
            self.changes.read_numbered(later_ids, bucket_ids) if later_ids else None
        )

    def _layers(self, before: int | None) -> _TableState:
        """Return the state prior to batch ``before``. The writer caches it to avoid listing files."""
        if self._written:
            last_id, state = self._written
            if before == last_id + 1 or (
                before is None and not self.changes.has(last_id + 1)
            ):
                return state

        def list_visible_ids(log: BatchLog) -> list[int]:
            return [
                batch_id
                for batch_id in log.batches()
                if before is None or batch_id < before
            ]

        # List changes first, so that none can be newer than a concurrent snapshot this listing misses.
        change_ids = list_visible_ids(self.changes)
        snapshot_id = max(list_visible_ids(self.snapshots), default=None)
        later_ids = [
            batch_id
            for batch_id in change_ids
            if snapshot_id is None or batch_id > snapshot_id
        ]
        return _TableState(snapshot_id, later_ids, self._bucket_count(snapshot_id))

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~col("tombstone")).select(self.schema.names)
