"""Schema conventions and shared helpers for document tables.

A document is a row with an integer ``doc_id`` and a string ``text``. Null text is treated as an
empty string. Other columns may have any name; operators either pass them through or ignore them.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from latchwork.plans.broadcast import broadcast_if_small
from latchwork.plans.hot_keys import skew_join
from latchwork.plans.scratch import materialize
from latchwork.sources.tables import select_schema_columns

WHITE_SPACE = b" \t\n\x0b\x0c\r"


class CorpusSize(NamedTuple):
    """The row count of a corpus and its total text size in bytes."""

    rows: int
    text_bytes: int


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory, without enforcing a schema."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def files_version(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's files; no data column is read."""
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = table.select(xxhash64(*metadata_columns).alias("file")).distinct()
    return str(file_hashes.agg(bit_xor("file")).first()[0] or 0)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def measure_corpus(docs: DataFrame) -> CorpusSize:
    """Count rows and text bytes. File sizes are a poor estimate for highly compressible text."""
    num_rows, text_bytes = docs.agg(
        count("*"), F.sum(octet_length(text_or_empty()))
    ).first()
    return CorpusSize(num_rows, text_bytes or 0)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text per ``doc_id``, breaking ties by the greatest text.

    Rows with a null ID are all kept. Only rows with duplicate IDs are aggregated, so a table with
    unique IDs costs one scan of that column.
    """
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = id_counts.filter(col("count") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "repeated-ids"))
    longest_row = max_by(struct("*"), struct(length(text_or_empty()), text_or_empty()))
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row.alias("row"))
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    return select_schema_columns(
        unique_docs.unionByName(deduplicated.select("row.*")), docs.schema
    )


def with_canonical_id(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Add ``keep_id``, the ``doc_id`` with the lowest ``order_by`` among rows with the same ``key``.

    Also adds ``group_size``. ``df`` is read more than once, so it should be materialized.
    Groups are partially aggregated before the shuffle and never collected, whatever their size.
    """
    canonical_id = min_by("doc_id", order_by).alias("keep_id")
    groups = df.groupBy(key).agg(canonical_id, count("*").alias("group_size"))
    duplicate_groups = materialize(groups.filter(col("group_size") > 1), "groups")
    return skew_join(
        df, duplicate_groups, [key], "left", spread_by="doc_id"
    ).withColumns(
        {
            "keep_id": coalesce("keep_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded``, broadcasting small ID lists to avoid a shuffle."""
    excluded_ids = broadcast_if_small(
        materialize(excluded.select("doc_id"), "dropped-ids")
    )
    return select_schema_columns(
        docs.join(excluded_ids, "doc_id", "left_anti"), docs.schema
    )
