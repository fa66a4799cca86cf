"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from latchwork.llm.corpus import WHITE_SPACE
from latchwork.llm.word_cache import WordCache

# Operators output token ids as binary values of this dtype, readable with ``numpy.frombuffer``.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Most words consist of Latin-1 letters, optionally followed by punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_FIRST_PUNCTUATION_PATTERN = re.compile(f"[{_PUNCTUATION}](?<=[a-z].)".encode())

# Detects whether a tokenizer is sensitive to case, whitespace or the character after a letter.
_PROBE_TEXT = " ".join(
    [
        "It's  the\tNew York of 19 20 ,\n\n. ( e \u0301)\x0b\x0c\r",
        _LETTERS,
        f"a{_PUNCTUATION}",
    ]
    + [f"Été{mark}" for mark in _PUNCTUATION]
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def get_min_id_dtype(max_id: int) -> np.dtype:
    """Return the smallest supported dtype (uint16 or uint32) that holds ids up to ``max_id``."""
    return np.dtype("<u2") if max_id < 1 << 16 else TOKEN_ID_DTYPE


class Vocabulary:
    """A tokenizer definition and its end-of-document token id, usable on executors.

    The file is read on the driver and broadcast; its size is independent of the data.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = get_min_id_dtype(max_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, with ``end_id`` appended to each text."""
        encoder = _load_encoder(self._definition.value, self.dtype)
        ids, counts = encoder.encode(texts.cast(pa.large_binary()).to_pylist())
        return np.insert(ids, counts.cumsum(), self._end_id), counts + 1


class _Encoder:
    """A tokenizer with a word cache, enabled only if checks show it leaves the token ids unchanged."""

    def __init__(self, definition: str, dtype: np.dtype):
        self._dtype = dtype
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._tokenize_marks = lru_cache(maxsize=1_024)(self._tokenize)
        self._cache = WordCache(self._tokenize_word, WHITE_SPACE, dtype)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = [token.encode().lower() for token in added_tokens]
        probe = _PROBE_TEXT.encode()
        probe_matches = self._encode_by_word([probe])[0].tolist() == self._tokenize(
            probe
        )
        self._by_word = probe_matches and all(map(_is_word_cache_safe, added_tokens))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            return self._encode_by_word(texts)
        encoded = list(map(self._tokenize, texts))
        counts = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), self._dtype), counts

    def _encode_by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self._cache.encode(list(map(self._simplified, texts)))

    def _simplified(self, text: bytes) -> bytes:
        """Lowercase the text and split off punctuation to reduce the number of distinct words.

        Special tokens require an exact match, so a text that may contain one is returned unchanged.
        """
        lowercased = text.lower()
        if any(token in lowercased for token in self._special):
            return text
        return _FIRST_PUNCTUATION_PATTERN.sub(rb" \g<0>", lowercased)

    def _tokenize_word(self, word: bytes) -> list[int]:
        """Tokenize a word. Preprocessing is slower than the model, so plain words use a lookup table."""
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not plain_match:
            return self._tokenize(word)
        letters, punctuation = plain_match.groups()
        ids = [
            token.id
            for token in self._model.tokenize(letters.translate(self._spelling))
        ]
        return ids + self._tokenize_marks(punctuation.encode()) if punctuation else ids

    def _tokenize(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer is not None else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(text)
            if pre_tokenizer is not None
            else [(text, None)]
        )
        return "".join(part for part, _ in parts)


def _is_word_cache_safe(token: str) -> bool:
    """Return whether a special token reaches the tokenizer intact during word-by-word encoding."""
    return token.split() == [token] and bool(token.strip(_LETTERS + _PUNCTUATION))


@lru_cache(maxsize=1)
def _load_encoder(definition: str, dtype: np.dtype) -> _Encoder:
    """Return this Python worker's encoder, cached across tasks.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition, dtype)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``ids`` into an Arrow binary array with one value per pair of consecutive ``offsets``."""
    byte_offsets = (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
