"""Compute a global ordering and global offsets without an unpartitioned window."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, lit, pmod, when, xxhash64

from latchwork.functions.values import array_literal
from latchwork.llm.corpus import measure_corpus

RANGE_BYTES = 32 * 1024 * 1024

# At this limit ranges grow in size instead, and Spark's sort spills what does not fit in memory.
MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 32
_SAMPLE_HASH_SPACE = 1 << 48


class IdRangePartitioner:
    """Partition ``doc_id`` into consecutive ranges that each hold about ``range_bytes`` of text.

    Spark's range partitioning resamples its boundaries on every execution. These boundaries are
    fixed, so a retried task gets the same rows. ``starts`` holds the lower bound of every range
    except the first; each bound is an existing document id.
    """

    def __init__(self, docs: DataFrame, range_bytes: int = RANGE_BYTES):
        corpus_size = measure_corpus(docs)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        target_ranges = min(
            max(math.ceil(corpus_size.text_bytes / range_bytes), parallelism),
            MAX_RANGES,
        )
        fraction = min(
            target_ranges * _SAMPLES_PER_RANGE / max(corpus_size.rows, 1), 1.0
        )
        is_sampled = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_SPACE)) < int(
            fraction * _SAMPLE_HASH_SPACE
        )
        sample = docs.select("doc_id").dropna().filter(is_sampled).distinct().collect()
        sampled_ids = sorted(doc_id for (doc_id,) in sample)
        step = max(math.ceil(len(sampled_ids) / target_ranges), 1)
        self.starts: list[int] = sampled_ids[step::step]

    def __len__(self) -> int:
        return len(self.starts) + 1

    def number(self, doc_id: Column) -> Column:
        """Return the range index of an id using binary search. Null ids map to the first range."""
        starts = array_literal(self.starts, "array<bigint>")
        strides = [1 << bit for bit in reversed(range(len(self.starts).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(starts, index + stride - 1) <= doc_id
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(array_literal(strides, "array<int>"), lit(0), advance)


def compute_partition_offsets(
    df: DataFrame, partition_col: str, size: Column
) -> np.ndarray:
    """Return the exclusive prefix sum of ``size`` by partition id, followed by the grand total.

    One value per partition is collected to the driver, so each should hold about one task's rows.
    """
    totals = df.groupBy(partition_col).agg(F.sum(size).alias("total")).toArrow()
    partition_ids = totals[partition_col].to_numpy()
    sums = np.zeros(partition_ids.max(initial=-1) + 2, np.int64)
    sums[partition_ids + 1] = totals["total"].to_numpy()
    return sums.cumsum()
