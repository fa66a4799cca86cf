"""Randomly shuffle a corpus and split it into shards balanced by row count.

This is a two-pass external shuffle. A seeded hash partitions the rows into buckets that fit in
memory, and each bucket is then permuted with Fisher-Yates. The concatenated buckets form a uniform
permutation of the corpus, and each shard is a contiguous range of that permutation.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from latchwork.llm.corpus import measure_corpus, text_or_empty
from latchwork.llm.ordering import compute_partition_offsets
from latchwork.llm.workers import Batches, map_batches
from latchwork.sources.tables import read_events, write_parquet

# One offset per bucket is broadcast, so this caps the broadcast at 32 MiB.
MAX_BUCKETS = 1 << 22
_ROW_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings: the shard count, the shuffle seed and the columns that identify a row."""

    shards: int
    seed: int = 0
    keys: Sequence[str] = ("doc_id",)
    bucket_bytes: int = 48 * 1024 * 1024

    def shuffle(self, docs: DataFrame) -> DataFrame:
        """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

        Shard sizes differ by at most one row, so small inputs can leave some shards empty. The
        result depends only on the rows and these settings, not on the partitioning or the cluster.
        Nulls, long texts and duplicate rows get no special handling; if the keys are heavily
        skewed, add more columns to ``keys``. Existing ``shard`` and ``slot`` columns are replaced.
        """
        if self.shards < 1:
            raise ValueError("there must be at least one shard")
        num_buckets = self._bucket_count(docs)
        key_hash = xxhash64(lit(self.seed), *self.keys)
        bucketed = docs.drop("shard", "slot").select(
            struct("*").alias("row"),
            pmod(key_hash, lit(num_buckets)).cast("int").alias("bucket"),
            xxhash64(key_hash, text_or_empty()).alias("rank"),
        )
        offsets = compute_partition_offsets(bucketed, "bucket", lit(1))
        sharded = map_batches(
            bucketed.repartitionById(num_buckets, "bucket").sortWithinPartitions(
                "rank"
            ),
            self._shuffle_bucket,
            bucketed.select("row").schema.add("shard", "integer").add("slot", "long"),
            offsets=docs.sparkSession.sparkContext.broadcast(offsets),
        )
        return sharded.select("row.*", "shard", "slot")

    def write(self, docs: DataFrame, path: str) -> DataFrame:
        """Write the shards as ``shard=<n>`` partitions under a new ``path`` and read them back.

        Reading a shard's Parquet files in filename order yields its rows in ``slot`` order.
        """
        sharded = self.shuffle(docs)
        write_parquet(
            sharded.sortWithinPartitions("shard", "slot"), path, split_by=["shard"]
        )
        return read_events(docs.sparkSession, path, sharded.schema)

    def _bucket_count(self, docs: DataFrame) -> int:
        size = measure_corpus(docs)
        num_buckets = math.ceil(
            (size.text_bytes + size.rows * _ROW_OVERHEAD_BYTES) / self.bucket_bytes
        )
        if num_buckets > MAX_BUCKETS:
            raise ValueError(f"{num_buckets} buckets are too many; raise bucket_bytes")
        return max(num_buckets, self.shards)

    def _shuffle_bucket(
        self, batches: Batches, offsets: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        total_rows = int(offsets.value[-1])
        processed_rows = 0
        shard_starts = np.array(
            [total_rows * shard // self.shards for shard in range(self.shards)]
        )
        for table in _iter_bounded_tables(batches, 2 * self.bucket_bytes):
            start = int(offsets.value[table["bucket"][0].as_py()]) + processed_rows
            permutation = fisher_yates(
                table.num_rows, np.random.default_rng([self.seed % 2**64, start])
            )
            positions = start + np.arange(table.num_rows)
            shard_ids = np.searchsorted(shard_starts, positions, side="right") - 1
            columns = {
                "row": table["row"].take(permutation),
                "shard": shard_ids.astype(np.int32),
                "slot": positions - shard_starts[shard_ids],
            }
            yield from pa.table(columns).to_batches()
            processed_rows += table.num_rows


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    swap_indices = rng.integers(np.arange(count), count).tolist()
    for i, j in enumerate(swap_indices):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _iter_bounded_tables(batches: Batches, max_bytes: int) -> Iterator[pa.Table]:
    """Yield a bucket as one table, or several if key skew or wide rows exceed ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
