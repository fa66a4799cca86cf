"""Tests that streaming Viterbi emits the optimal path early and the codec matches SentencePiece."""

import itertools
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from latchwork.llm import queries
from latchwork.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
)
from latchwork.llm.tokens import resolve_vocabulary_path
from latchwork.llm.viterbi import StreamingViterbi, unigram_transition
from tests.llm.corpora import documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, collect_rows, table_rows
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def model() -> str:
    return resolve_vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def codec(model) -> SentencePieceCodec:
    return SentencePieceCodec(Path(model).read_bytes())


def enumerate_segmentations(text: str, pieces: dict) -> list[list[str]]:
    prefixes = [
        text[:size]
        for size in range(1, len(text) + 1)
        if size == 1 or text[:size] in pieces
    ]
    segmentations = [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :], pieces)
    ]
    return segmentations or [[]]


@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.text("abc", max_size=10),
)
@settings(deadline=None, max_examples=300)
def test_unigram_path_is_highest_scoring_segmentation(scores, text):
    transition = unigram_transition(scores)
    viterbi_path = list(StreamingViterbi(scores, transition).segment(text))
    path_scores = {
        tuple(path): sum(transition("", piece) for piece in path)
        for path in enumerate_segmentations(text, scores)
    }
    assert path_scores[tuple(viterbi_path)] == max(path_scores.values())


def test_emits_pieces_incrementally_from_unbounded_stream():
    scores = {"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2, "ca": -9, "cab": -9}
    read_counter = itertools.count()
    stream = (character for character, _ in zip(itertools.cycle("abc"), read_counter))
    pieces = StreamingViterbi(scores, unigram_transition(scores)).segment(stream)
    assert list(itertools.islice(pieces, 200)) == ["ab", "c"] * 100
    assert next(read_counter) <= 300 + 2 * len("cab")


@given(st.text("theringas \n=-é") | st.text())
@settings(deadline=None, max_examples=500)
def test_codec_matches_sentencepiece_on_arbitrary_text(codec, library, text):
    (ids,) = codec.encode([text])
    assert ids.tolist() == library.encode(text)
    assert codec.decode(ids) == library.decode(ids.tolist())


@pytest.mark.parametrize("run", [" ", "=", "a", "ab", "\n"])
def test_codec_matches_sentencepiece_on_repeated_characters(codec, library, run):
    texts = [f"x{run * size}y" for size in range(70)]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)


def test_edge_case_rows_round_trip(spark, model, library):
    rows = make_edge_case_documents()
    encoded_df = encode_documents(documents(spark, rows), model)
    assert_same_rows(
        encoded_df,
        [
            {"doc_id": doc_id, "ids": library.encode(text or ""), "round_trip": True}
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        decode_documents(encoded_df, model),
        [{"doc_id": doc_id, "text": text or ""} for doc_id, text in rows],
    )


def test_decode_handles_null_control_and_invalid_ids(spark, model, codec):
    word_ids = codec.encode(["the"])[0].tolist()
    id_lists = [None, [], [1, *word_ids, 2], [None], [10**6], [200]]
    ids_df = make_df(spark, "doc_id long, ids array<int>", list(enumerate(id_lists)))
    decoded_df = decode_documents(ids_df, model)
    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "the",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]
    assert codec.decode(np.array([], np.int32)) == ""


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).count()
        == 0
    )


def test_sample_corpus_ids_match_sentencepiece(spark, sample, library):
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in table_rows(sample, "documents")
    }
    actual = collect_rows(queries.sentence_piece_ids(spark, sample))
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(row["round_trip"] and row["n_ids"] == len(row["ids"]) for row in actual)
