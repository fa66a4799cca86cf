"""Tests that chunk-based deduplication matches full-text comparison, even if digests collide."""

import hashlib
import re

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from latchwork.catalog import get_sql_definition
from latchwork.llm.chunking import ContentDefinedChunker
from latchwork.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from latchwork.llm.queries import exact_duplicate_groups
from tests.llm.corpora import (
    longest_text_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_rows


def reference_duplicate_groups(texts: dict[int, str]) -> list[dict]:
    groups: dict[str, list[int]] = {}
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups.setdefault(re.sub(r"[ \t-\r]", "", texts[doc_id]), []).append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": members[0],
            "group_size": len(members),
            "kept": doc_id == members[0],
            "text_sha256": hashlib.sha256(content.encode()).hexdigest(),
        }
        for content, members in groups.items()
        for doc_id in members
    ]


def corpus() -> list:
    long_text = generate_text(1, 5_000)
    variants = [
        long_text,
        long_text.replace(" ", "\n\n"),
        f"{long_text}.",
        long_text.upper(),
        "a b",
        "a\u00a0b",
        "ab",
    ]
    return [
        *make_edge_case_documents(),
        *enumerate([*variants, *map(str, range(400)), *[generate_text(2)] * 200], 100),
    ]


@given(st.binary(max_size=600))
def test_chunks_reassemble_content_and_respect_size_limits(content):
    chunks = list(
        ContentDefinedChunker(spacing=16, shortest=10, longest=40).split(content)
    )
    assert b"".join(chunks) == content
    assert all(10 <= len(chunk) <= 40 for chunk in chunks[:-1])
    assert all(0 < len(chunk) <= 40 for chunk in chunks[-1:])


def test_insertion_changes_only_adjacent_chunks():
    content = generate_text(1, 20_000).encode()
    before, after = (
        set(ContentDefinedChunker().split(text))
        for text in (content, b"inserted" + content)
    )
    assert len(before) > 50
    assert len(before - after) <= 2


@pytest.mark.parametrize(
    "chunker",
    [ContentDefinedChunker(), ContentDefinedChunker(digest_bytes=1)],
    ids=["strong", "weak"],
)
@pytest.mark.usefixtures("as_if_large")
def test_duplicate_groups_match_full_text_comparison(spark, chunker):
    actual = find_exact_duplicates(documents(spark, corpus()), chunker)
    assert_same_rows(actual, reference_duplicate_groups(longest_text_by_id(corpus())))


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    df = documents(spark, corpus())
    texts = longest_text_by_id(corpus())
    keep_ids = {row["keep_id"] for row in reference_duplicate_groups(texts)}
    expected = [
        row
        for row in collect_rows(df.distinct())
        if row["doc_id"] is None
        or (row["doc_id"] in keep_ids and (row["text"] or "") == texts[row["doc_id"]])
    ]
    assert_same_rows(drop_exact_duplicates(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_sql_definition(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = (
            conn.sql(get_sql_definition(exact_duplicate_groups))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(exact_duplicate_groups(spark, sample), expected)
