"""Tests that per-word encoding produces the same token IDs as encoding the full text."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latchwork.llm.tokens import Vocabulary, resolve_vocabulary_path
from latchwork.llm.word_cache import WordCache

TEXTS = st.text("aAéßΣ's \t\n\x1c\x85\xa0\u0301.,$1") | st.text(
    st.characters(max_codepoint=255)
)


@given(st.lists(TEXTS | st.text(), min_size=1, max_size=4))
@example(["<|ENDOFTEXT|> Word.", "A<|endoftext|>b, It'S$$$ É."])
@settings(deadline=None, max_examples=1_000)
def test_encode_matches_reference_tokenizer_on_arbitrary_text(
    vocabulary, ids_of, texts
):
    ids, counts = vocabulary.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])] == [
        *map(ids_of, texts)
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "two  words\n and more"
    ids, _ = Vocabulary(spark, path, end_id=70_000).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 70_000]


WORDS = st.lists(st.sampled_from([b"\0", b"a", b"\xff" * 11]), max_size=14).map(
    b"".join
)


@given(st.lists(st.lists(WORDS).map(b" ".join)))
def test_cache_handles_hash_collisions_and_long_words(texts):
    def encode_word(word: bytes) -> list[int]:
        return [*word.replace(b"\xff" * 11, b"\x01"), len(word)]

    cache = WordCache(encode_word, b" ", np.dtype("<u2"), slot_bits=3)
    expected = [
        [token_id for word in text.split() for token_id in encode_word(word)]
        for text in texts
    ]
    for _ in range(2):
        ids, counts = cache.encode(texts)
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_cached_word_is_not_reencoded():
    cache_misses = []
    cache = WordCache(
        lambda word: cache_misses.append(word) or [1],
        b" ",
        np.dtype("<u4"),
        slot_bits=16,
    )
    for text in (b"a b a", b"b c"):
        cache.encode([text])
    assert sorted(cache_misses) == [b"a", b"b", b"c"]
