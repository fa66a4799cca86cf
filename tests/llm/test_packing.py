"""Tests that packed sequences have no gaps and their boundaries recover every document."""

import zlib

import numpy as np
import pytest

from latchwork.llm.packing import SequencePacker
from latchwork.llm.queries import packed_pieces
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support.compare import collect_rows, table_rows


def unpack(sequences: list[dict]) -> list[tuple]:
    """Reconstruct the documents from packed sequences, asserting that there are no gaps."""
    docs = []
    for i, sequence in enumerate(sorted(sequences, key=lambda row: row["sequence_id"])):
        assert sequence["sequence_id"] == i
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        offset = 0
        for segment in sequence["boundaries"]:
            if segment["start"] == 0:
                docs.append((segment["doc_id"], segment["doc_tokens"], []))
            doc_id, doc_tokens, token_ids = docs[-1]
            assert (segment["doc_id"], segment["doc_tokens"]) == (doc_id, doc_tokens)
            assert (segment["start"], segment["offset"]) == (len(token_ids), offset)
            token_ids += ids[offset : offset + segment["length"]]
            offset += segment["length"]
        assert offset == len(ids) or i == len(sequences) - 1
    return docs


@pytest.mark.parametrize("length", [7, 2_048, 500_000])
def test_packing_round_trips_every_document(
    spark, vocabulary, ids_of, configure, length
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rows = [
        *make_edge_case_documents(),
        *((100 + n, generate_text(n, n)) for n in range(60)),
    ]
    sequences = collect_rows(
        SequencePacker(vocabulary, length).pack(documents(spark, rows, partitions=5))
    )
    expected = [(doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows]
    assert sorted(unpack(sequences), key=repr) == sorted(expected, key=repr)
    assert len(sequences) == -(-sum(count for _, count, _ in expected) // length)


@pytest.mark.parametrize(
    ("count", "wanted"),
    [(0, []), (3, [[1, 1, 1, 9, 9, 9]]), (4, [[1] * 4]), (6, [[1] * 6])],
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, vocabulary, count, wanted
):
    packed = SequencePacker(vocabulary, length=6, pad_id=9).pack(
        documents(spark, [(1, None)] * count)
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in packed.collect()
    ] == wanted


def test_sample_corpus_segments_are_contiguous_and_cover_all_tokens(
    spark, sample, ids_of
):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"]) for row in table_rows(sample, "documents")
    }
    segments = collect_rows(packed_pieces(spark, sample))
    global_offset = 0
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        token_ids = tokens_by_doc[segment["doc_id"]]
        segment_tokens = np.array(
            token_ids[segment["start"] :][: segment["length"]], "<u4"
        )
        assert (segment["sequence_id"], segment["offset"]) == divmod(
            global_offset, 2_048
        )
        assert (segment["start"], segment["doc_tokens"]) == (
            doc_offsets[segment["doc_id"]],
            len(token_ids),
        )
        assert segment["ids_crc32"] == zlib.crc32(segment_tokens)
        global_offset += segment["length"]
        doc_offsets[segment["doc_id"]] += segment["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
