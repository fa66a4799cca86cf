"""Store a tokenized corpus as binary files that a trainer can read without Spark.

Each task writes the files for one range of document ids directly to shared storage, in the
``plane_file`` format. Every task attempt uses unique file names, and a file is committed only once
it is listed in the ``manifest`` Parquet table. Readers therefore never see output from failed or
duplicate attempts.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from latchwork.functions.values import array_literal
from latchwork.llm.corpus import select_id_and_text
from latchwork.llm.ordering import (
    RANGE_BYTES,
    IdRangePartitioner,
    compute_partition_offsets,
)
from latchwork.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from latchwork.llm.tokens import Vocabulary, pack_token_ids
from latchwork.llm.workers import Batches, map_batches, split_batches
from latchwork.plans.scratch import materialize
from latchwork.sources.files import HadoopPath

_MANIFEST_SCHEMA = """file string, part long, start long, n_tokens long, n_documents long,
    first_doc_id long, last_doc_id long"""
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenFileConfig:
    """Token id layout, and the size thresholds for range partitions and file rollover."""

    plane_bits: int = 8
    chunk_ids: int = 1 << 16
    file_ids: int = 1 << 27
    range_bytes: int = RANGE_BYTES


class TokenStore:
    """A directory of token files at ``path``, which executors must be able to access via ``pyarrow.fs``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopPath(spark, path)

    def write(
        self,
        docs_df: DataFrame,
        vocabulary: Vocabulary,
        settings: TokenFileConfig = TokenFileConfig(),
    ) -> None:
        """Tokenize and write all rows in ascending ``doc_id`` order. Fail if a manifest already exists.

        Null and empty texts produce only the end-of-document token, and long texts span multiple
        chunks. Null ids sort first, and rows with duplicate ids are ordered by text.
        Other columns are ignored. Empty input produces an empty manifest.
        """
        manifest_path = self._folder / "manifest"
        if manifest_path.exists():
            raise FileExistsError(manifest_path.path)
        self._folder.make()
        texts_df = select_id_and_text(docs_df)
        partitioner = IdRangePartitioner(texts_df, settings.range_bytes)
        sorted_df = (
            texts_df.withColumn("part", partitioner.number(col("doc_id")))
            .repartitionById(len(partitioner), "part")
            .sortWithinPartitions("doc_id", "text")
        )
        write_kwargs = {
            "folder": self._folder.uri,
            "vocabulary": vocabulary,
            "settings": settings,
        }
        files_df = materialize(
            map_batches(sorted_df, _write_partition, _MANIFEST_SCHEMA, **write_kwargs),
            "token-files",
        )
        offsets = array_literal(
            compute_partition_offsets(files_df, "part", col("n_tokens")).tolist(),
            "array<bigint>",
        )
        global_start = offsets[col("part").cast("int")] + col("start")
        files_df.withColumn("start", global_start).write.parquet(manifest_path.path)

    def manifest(self) -> DataFrame:
        """Return one row per ``file``, with its document id range and ``start`` token offset."""
        return self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (self._folder / "manifest").path
        )

    def read(self) -> DataFrame:
        """Return one row per document with its ``doc_id``, ``start`` token offset and token ``ids``.

        The ids are packed as little-endian uint32 values and include the end-of-document token.
        """
        manifest_df = self.manifest()
        num_partitions = (manifest_df.agg(F.max("part")).first()[0] or 0) + 1
        partitioned_df = manifest_df.repartitionById(
            num_partitions, col("part").cast("int")
        )
        schema = "doc_id long, start long, ids binary"
        return map_batches(partitioned_df, _read_files, schema, folder=self._folder.uri)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Only the S3 scheme needs translating."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition(
    batches: Batches, folder: str, vocabulary: Vocabulary, settings: TokenFileConfig
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    layout = PlaneLayout(
        vocabulary.dtype.itemsize, settings.plane_bits, settings.chunk_ids
    )
    batch_iter = split_batches(batches)
    token_offset = 0
    for first_batch in batch_iter:
        partition_id = first_batch["part"][0].as_py()
        file_name = f"{partition_id:05d}-{token_offset:012d}-{uuid.uuid4().hex}.ids"
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], batch_iter):
                token_ids, token_counts = vocabulary.encode(batch["text"])
                writer.append(
                    batch["doc_id"].to_pylist(), token_counts.tolist(), token_ids
                )
                if writer.size >= settings.file_ids:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "part": [partition_id],
                "start": [token_offset],
                "n_tokens": [writer.size],
                "n_documents": [len(writer.doc_ids)],
                "first_doc_id": pa.array(writer.doc_ids[:1], pa.int64()),
                "last_doc_id": pa.array(writer.doc_ids[-1:], pa.int64()),
            }
        )
        token_offset += writer.size


def _read_files(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as stream:
            reader = PlaneReader(stream)
            _, batch_starts = np.unique(
                reader.limits[:-1] // _IDS_PER_BATCH, return_index=True
            )
            for start, end in zip(
                batch_starts, [*batch_starts[1:], len(reader.doc_ids)]
            ):
                offsets = reader.limits[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "ids": pack_token_ids(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
