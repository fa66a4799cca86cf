"""Tests that shards contain each row exactly once, in a uniformly random, reproducible order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from latchwork.llm.queries import NUM_SHARDS, shuffled_shards
from latchwork.llm.sharding import ShardingConfig, fisher_yates
from tests.llm.corpora import documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, collect_rows, table_rows

NUMBERED_DOCS = [(number, f"text {number}") for number in range(1_000)]


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def collect_ordered_doc_ids(df) -> list[int]:
    return [row.doc_id for row in df.orderBy("shard", "slot").collect()]


def test_all_permutations_are_equally_likely():
    rng = np.random.default_rng(1)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(counts) == 24
    assert 850 < min(counts.values()) <= max(counts.values()) < 1_150


def test_order_depends_on_seed_but_not_partitioning(spark):
    baseline = collect_ordered_doc_ids(
        ShardingConfig(7, seed=1).shuffle(documents(spark, NUMBERED_DOCS, partitions=2))
    )
    assert baseline == collect_ordered_doc_ids(
        ShardingConfig(7, seed=1).shuffle(documents(spark, NUMBERED_DOCS[::-1], 5))
    )
    assert baseline != collect_ordered_doc_ids(
        ShardingConfig(7, seed=-2).shuffle(documents(spark, NUMBERED_DOCS))
    )
    assert abs(np.corrcoef(baseline, range(len(baseline)))[0, 1]) < 0.1


@pytest.mark.parametrize(
    "rows",
    [[], NUMBERED_DOCS[:2], make_edge_case_documents()],
    ids=["none", "few", "odd"],
)
def test_write_preserves_all_rows_and_columns(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    sharded_df = ShardingConfig(4).write(docs_df, str(tmp_path / "shards"))
    assert_balanced_and_contiguous(collect_rows(sharded_df), 4)
    assert_same_rows(
        sharded_df.drop("shard", "slot"), collect_rows(docs_df.drop("shard", "slot"))
    )


def test_files_are_in_slot_order_with_small_and_skewed_buckets(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    docs_df = documents(spark, [*NUMBERED_DOCS, *[(None, "copy")] * 500])
    sharded_df = ShardingConfig(3, bucket_bytes=16_000).write(
        docs_df, str(tmp_path / "shards")
    )
    assert_balanced_and_contiguous(collect_rows(sharded_df), 3)
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1
    assert slots == list(range(500))


def test_sample_corpus_shards_are_balanced_and_complete(spark, sample):
    actual = collect_rows(shuffled_shards(spark, sample))
    assert_balanced_and_contiguous(actual, NUM_SHARDS)
    texts = {
        row["doc_id"]: row["text"].encode() for row in table_rows(sample, "documents")
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual} == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
