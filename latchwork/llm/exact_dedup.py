"""Whitespace-insensitive exact deduplication using content-defined chunk signatures.

A text's signature (the ``recipe`` column) is the ordered list of its chunk identifiers. A digest
is used as an identifier only after all chunks with that digest are compared byte for byte, so
equal signatures guarantee equal texts. That check shuffles the small, evenly sized chunks once,
after map-side deduplication. Whole documents are never shuffled, regardless of their length or
number of duplicates.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    row_number,
    sort_array,
    struct,
)

from latchwork.llm.chunking import ContentDefinedChunker
from latchwork.llm.corpus import (
    WHITE_SPACE,
    select_id_and_text,
    deduplicate_by_id,
    with_canonical_id,
    exclude_ids,
)
from latchwork.llm.workers import Batches, map_batches, split_batches
from latchwork.plans.hot_keys import skew_join
from latchwork.plans.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame, chunker: ContentDefinedChunker = ContentDefinedChunker()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared and hashed with ASCII whitespace removed. Each duplicate group keeps the
    document with the most code points, breaking ties by the smallest ID. Null, empty and blank
    texts form one group, and long texts are compared in full. Rows that share an ID are reduced to
    the one with the longest text. Rows with a null ID are omitted, since they cannot be
    referenced. Other columns are ignored.
    """
    return _group_duplicates(deduplicate_by_id(select_id_and_text(docs)), chunker)


def drop_exact_duplicates(
    docs: DataFrame, chunker: ContentDefinedChunker = ContentDefinedChunker()
) -> DataFrame:
    """Return the rows ``find_exact_duplicates`` keeps and those with a null ID, with all columns."""
    unique_docs = deduplicate_by_id(docs)
    return exclude_ids(
        unique_docs,
        _group_duplicates(select_id_and_text(unique_docs), chunker).filter(
            ~col("kept")
        ),
    )


def _group_duplicates(texts: DataFrame, chunker: ContentDefinedChunker) -> DataFrame:
    signatures = materialize(
        _build_verified_signatures(texts.dropna(), chunker), "recipes"
    )
    longest_first = struct(-col("n_chars"), "doc_id")
    return with_canonical_id(signatures, "recipe", longest_first).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _build_verified_signatures(
    texts: DataFrame, chunker: ContentDefinedChunker
) -> DataFrame:
    """Build each text's signature from its chunk digests, plus a variant number per hash collision."""
    signatures = map_batches(
        texts.withColumn("n_chars", length("text")),
        _compute_chunk_digests,
        "doc_id long, n_chars int, text_sha256 string, recipe binary",
        chunker=chunker,
    )
    schema = "doc_id long, place long, digest binary, chunk binary"
    chunks = map_batches(texts, _explode_chunks, schema, chunker=chunker)
    digest_counts = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    colliding_digests = materialize(
        digest_counts.filter(col("count") > 1).select("digest"), "collisions"
    )
    if colliding_digests.isEmpty():
        return signatures
    colliding_chunks = skew_join(
        chunks, colliding_digests, ["digest"], "left_semi", spread_by="doc_id"
    )
    variants = _resolve_digest_collisions(
        materialize(colliding_chunks, "colliding-chunks")
    )
    return signatures.join(variants, "doc_id", "left").withColumn(
        "recipe", struct("recipe", "variants")
    )


def _resolve_digest_collisions(colliding_chunks: DataFrame) -> DataFrame:
    """Number the distinct chunks of each digest, and list each document's variants by position."""
    variant = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    chunk_variants = (
        colliding_chunks.select("digest", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    chunk_variants = materialize(chunk_variants, "variants")
    resolved = skew_join(
        colliding_chunks,
        chunk_variants,
        ["digest", "chunk"],
        "inner",
        spread_by="doc_id",
    )
    sorted_variants = sort_array(collect_list(struct("place", "variant")))
    return resolved.groupBy("doc_id").agg(sorted_variants.alias("variants"))


def _normalized(batch: pa.RecordBatch) -> list[bytes]:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return [text.translate(None, WHITE_SPACE) for text in texts]


def _compute_chunk_digests(
    batches: Batches, chunker: ContentDefinedChunker
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = _normalized(batch)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": batch["n_chars"],
                "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                "recipe": [
                    b"".join(map(chunker.digest, chunker.split(text))) for text in texts
                ],
            }
        )


def _explode_chunks(
    batches: Batches, chunker: ContentDefinedChunker
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = [
            {
                "doc_id": doc_id,
                "place": position,
                "digest": chunker.digest(chunk),
                "chunk": chunk,
            }
            for doc_id, text in zip(batch["doc_id"].to_pylist(), _normalized(batch))
            for position, chunk in enumerate(chunker.split(text))
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
