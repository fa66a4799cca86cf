"""Tests that token IDs round-trip losslessly through storage and that corruption is detected."""

import io
import itertools
import zlib

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from latchwork.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from latchwork.llm.queries import stored_token_ids
from latchwork.llm.token_store import TokenFileConfig, TokenStore
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support.compare import table_rows

LAYOUTS = st.builds(
    PlaneLayout, st.sampled_from([2, 4]), st.sampled_from([1, 8]), st.integers(1, 20)
)


def serialize_texts(tokenized_docs: list[list[int]], layout: PlaneLayout) -> bytes:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for doc_id, ids in enumerate(tokenized_docs):
        writer.append([doc_id], [len(ids)], np.array(ids, layout.dtype))
    writer.finish()
    return stream.getvalue()


@given(LAYOUTS, st.data())
@settings(deadline=None)
def test_each_document_can_be_read_independently(layout, data):
    tokenized_docs = data.draw(
        st.lists(st.lists(st.integers(0, 256**layout.id_bytes - 1)), max_size=5)
    )
    reader = PlaneReader(io.BytesIO(serialize_texts(tokenized_docs, layout)))
    assert reader.layout == layout
    assert [
        reader.read(*span).tolist() for span in itertools.pairwise(reader.limits)
    ] == tokenized_docs


def test_planes_compress_better_than_interleaved_ids():
    ids = np.minimum(np.random.default_rng(1).zipf(1.1, 200_000), 49_000).astype("<u4")
    assert len(serialize_texts([ids], PlaneLayout())) < 0.9 * len(
        zstandard.compress(ids.tobytes())
    )


def test_truncated_or_corrupted_file_raises():
    serialized = serialize_texts([list(range(1_000))], PlaneLayout())
    for truncated_size in (0, 20, len(serialized) - 1):
        with pytest.raises(ValueError, match="not a complete file"):
            PlaneReader(io.BytesIO(serialized[:truncated_size]))
    # Deliberately flip one bit to simulate corruption.
    corrupted = serialized[:100] + bytes([serialized[100] ^ 1]) + serialized[101:]
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(corrupted)).read(0, 1_000)


@pytest.mark.parametrize(
    "layout",
    [
        TokenFileConfig(),
        TokenFileConfig(plane_bits=1, chunk_ids=999, file_ids=500, range_bytes=30_000),
    ],
    ids=["default", "many-files"],
)
def test_stores_all_rows_in_doc_id_order(
    spark, tmp_path, vocabulary, ids_of, configure, layout
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rows = [
        *make_edge_case_documents(),
        *((n**7, generate_text(n, n)) for n in range(10, 200)),
    ]
    store = TokenStore(spark, str(tmp_path / "token ids"))
    store.write(documents(spark, rows), vocabulary, layout)
    (tmp_path / "token ids" / "00000-from-a-lost-task.ids").write_bytes(b"unfinished")

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    encoded = [np.array(ids_of(text), "<u4") for _, text in rows]
    start_offsets = itertools.accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, ids.tobytes())
        for row, start, ids in zip(rows, start_offsets, encoded)
    ]
    assert store.read().orderBy("start").collect() == expected
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), vocabulary)


def test_empty_input_writes_empty_store(spark, tmp_path, vocabulary):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), vocabulary)
    assert store.manifest().count() == store.read().count() == 0


def test_sample_corpus_offsets_and_checksums_match_reference(spark, sample, ids_of):
    start, expected = 0, []
    for row in sorted(table_rows(sample, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_ids(spark, sample).collect()) == expected
