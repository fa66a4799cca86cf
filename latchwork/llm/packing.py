"""Pack tokenized documents into fixed-length training sequences (concatenate and chunk).

The first pass tokenizes each partition and materializes runs of token ids with their
partition-local offsets. Prefix sums over the partition totals convert those to global offsets, and
the second pass splits at every multiple of the sequence length. Only the windows that cross a run
boundary, about 1%, are shuffled for reassembly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
)

from latchwork.llm.corpus import select_id_and_text
from latchwork.llm.ordering import compute_partition_offsets
from latchwork.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, pack_token_ids
from latchwork.llm.workers import Batches, map_batches, split_batches
from latchwork.plans.scratch import materialize

_RUN_TEXT_BYTES = 1024 * 1024

_RUN_SCHEMA = "part int, offset long, size long, doc_ids array<long>, counts array<long>, ids binary"
_WINDOW_SCHEMA = """sequence_id long, ids binary, boundaries array<
    struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


@dataclass(frozen=True)
class SequencePacker:
    """Tokenizes documents with ``vocabulary`` and packs them into ``length``-token sequences."""

    vocabulary: Vocabulary
    length: int = 2_048
    pad_id: int = 0

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per sequence: a zero-based ``sequence_id``, ``ids`` and ``boundaries``.

        ``ids`` holds little-endian uint32 token ids. Only the last sequence can be short; it is
        padded unless its length is a power of two. Each boundary maps the ``length`` tokens at
        ``offset`` in the sequence to position ``start`` in document ``doc_id``, which has
        ``doc_tokens`` tokens in total.

        Documents are packed in input partition order. Every row is packed, including duplicates
        and rows with a null id. Null and empty texts produce only the EOS token, and long texts
        span as many sequences as needed. Other columns are ignored.
        """
        runs = materialize(
            map_batches(select_id_and_text(docs), self._tokenize, _RUN_SCHEMA),
            "token-runs",
        )
        offsets = docs.sparkSession.sparkContext.broadcast(
            compute_partition_offsets(runs, "part", col("size"))
        )
        full_windows = map_batches(
            runs, self._cut, _WINDOW_SCHEMA, offsets=offsets, whole=True
        )
        fragments = map_batches(
            runs, self._cut, _WINDOW_SCHEMA, offsets=offsets, whole=False
        )
        return full_windows.unionByName(self._stitch(fragments))

    def _tokenize(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in split_batches(batches, _RUN_TEXT_BYTES):
            ids, counts = self.vocabulary.encode(batch["text"])
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "offset": [offset],
                    "size": [len(ids)],
                    "doc_ids": pa.array(
                        [batch["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "counts": [counts],
                    "ids": [ids.tobytes()],
                }
            )
            offset += len(ids)

    def _cut(
        self, batches: Batches, offsets: Broadcast, whole: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield each run's full windows if ``whole`` is set, else the partial ones at its edges."""
        for batch in batches:
            for run in batch.to_struct_array():
                run_start = offsets.value[run["part"].as_py()] + run["offset"].as_py()
                run_end = run_start + run["size"].as_py()
                aligned_start = min(run_start + -run_start % self.length, run_end)
                aligned_end = max(run_end - run_end % self.length, aligned_start)
                aligned = [(aligned_start, aligned_end)]
                edges = [(run_start, aligned_start), (aligned_end, run_end)]
                for start, end in aligned if whole else edges:
                    if start < end:
                        yield self._windows(run, run_start, start, end)

    def _windows(
        self, run: pa.StructScalar, run_start: int, start: int, end: int
    ) -> pa.RecordBatch:
        """Build the windows of ``run`` that cover ``[start, end)``. All offsets are global."""
        counts = run["counts"].values.to_numpy()
        doc_starts = run_start + counts.cumsum() - counts
        sequence_ids = np.arange(start // self.length, (end - 1) // self.length + 1)
        window_bounds = np.append(np.maximum(sequence_ids * self.length, start), end)
        split_points = np.union1d(
            window_bounds, doc_starts[(start < doc_starts) & (doc_starts < end)]
        )
        doc_indices = np.searchsorted(doc_starts, split_points[:-1], side="right") - 1
        segments = pa.record_batch(
            {
                "doc_id": run["doc_ids"].values.take(doc_indices),
                "start": split_points[:-1] - doc_starts[doc_indices],
                "length": np.diff(split_points),
                "doc_tokens": counts[doc_indices],
                "offset": split_points[:-1] % self.length,
            }
        )
        segment_offsets = np.searchsorted(split_points, window_bounds).astype(np.int32)
        ids = np.frombuffer(run["ids"].as_buffer(), self.vocabulary.dtype)
        return pa.record_batch(
            {
                "sequence_id": sequence_ids,
                "ids": pack_token_ids(
                    ids[start - run_start : end - run_start], window_bounds - start
                ),
                "boundaries": pa.ListArray.from_arrays(
                    segment_offsets, segments.to_struct_array()
                ),
            }
        )

    def _stitch(self, fragments: DataFrame) -> DataFrame:
        """Concatenate each window's fragments. A window has at most ``length`` fragments."""
        fragment = struct(
            col("boundaries")[0]["offset"].alias("offset"), "ids", "boundaries"
        )
        sorted_fragments = sort_array(collect_list(fragment))
        ids = aggregate(
            sorted_fragments["ids"], lit(b""), lambda acc, x: concat(acc, x)
        )
        merged = fragments.groupBy("sequence_id").agg(
            ids.alias("ids"),
            flatten(sorted_fragments["boundaries"]).alias("boundaries"),
        )
        padding = lit(np.array(self.pad_id, TOKEN_ID_DTYPE).tobytes())
        padded = rpad("ids", self.length * TOKEN_ID_DTYPE.itemsize, padding)
        is_power_of_two = bit_count(octet_length("ids")) == 1
        return merged.withColumn(
            "ids", when(is_power_of_two, col("ids")).otherwise(padded)
        )
