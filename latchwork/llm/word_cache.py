"""Cache token ids per word, since most words occur many times in a corpus."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

# A slot holds a word's bytes and token ids, each with a trailing length. Oversized entries are not cached.
_KEY_BYTES = 24
_ID_SLOTS = 12

_LOOKUP_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_KEY_PREFIX_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, dtype=np.uint8)
_ID_PREFIX_MASKS = np.tri(_ID_SLOTS, _ID_SLOTS, -1, dtype=bool)


class WordCache:
    """A fixed-size, direct-mapped cache from words to token ids, with vectorized lookups.

    Texts are split on any byte in ``separators``. Keys are compared in full, so hash collisions
    never affect the result. On a miss, the word is passed to ``encode_word`` and evicts the entry
    in its slot, which lets the cache adapt to vocabulary drift.
    """

    def __init__(
        self,
        encode_word: Callable[[bytes], Sequence[int]],
        separators: bytes,
        dtype: np.dtype,
        slot_bits: int = 21,
    ):
        self._encode_word = encode_word
        self._separator = separators[:1]
        self._separator_flags = bytes(value in separators for value in range(256))
        self._dtype = dtype
        self._shift = np.uint64(64 - slot_bits)
        self._slot = np.dtype(
            [("key", np.uint64, _KEY_BYTES // 8), ("ids", dtype, _ID_SLOTS)]
        )
        self._table = np.zeros(1 << slot_bits, self._slot)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        buffer = self._separator.join([b"", *texts, self._separator * _KEY_BYTES])
        is_separator = np.frombuffer(buffer.translate(self._separator_flags), bool)
        spans = (np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1).reshape(
            -1, 2
        )
        batches = np.split(
            spans, range(_LOOKUP_BATCH_SIZE, len(spans), _LOOKUP_BATCH_SIZE)
        )
        ids, counts = map(
            np.concatenate, zip(*(self._look_up(buffer, batch) for batch in batches))
        )
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return ids, np.diff(
            np.append(0, counts.cumsum())[np.searchsorted(spans[:, 0], text_offsets)]
        )

    def _look_up(
        self, buffer: bytes, spans: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts for the given (start, end) word spans."""
        lengths = np.minimum(spans[:, 1] - spans[:, 0], _KEY_BYTES)
        keys = _keys(buffer, spans[:, 0], lengths)
        hashes = (
            (keys[:, 2] * _HASH_MULTIPLIER ^ keys[:, 1]) * _HASH_MULTIPLIER ^ keys[:, 0]
        ) * _HASH_MULTIPLIER
        slot_indices = (
            (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER >> self._shift
        ).astype(np.intp)
        slots = self._table.take(slot_indices)
        key_diffs = slots["key"] ^ keys
        is_miss = (key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2]) != 0
        counts = np.where(is_miss, 0, slots["ids"][:, -1]).astype(np.int64)
        cached_ids = slots["ids"][_ID_PREFIX_MASKS.take(counts, axis=0)]

        new_ids, counts[is_miss] = self._encode_words(buffer, spans[is_miss])
        self._remember(
            slot_indices[is_miss],
            keys[is_miss],
            lengths[is_miss],
            new_ids,
            counts[is_miss],
        )
        is_new_id = np.repeat(is_miss, counts)
        ids = np.empty(len(is_new_id), self._dtype)
        ids[is_new_id], ids[~is_new_id] = new_ids, cached_ids
        return ids, counts

    def _encode_words(
        self, buffer: bytes, spans: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        words = [buffer[start:end] for start, end in zip(*spans.T.tolist())]
        ids_by_word = {word: self._encode_word(word) for word in set(words)}
        encoded = list(map(ids_by_word.get, words))
        return np.fromiter(chain.from_iterable(encoded), self._dtype), list(
            map(len, encoded)
        )

    def _remember(
        self,
        slot_indices: np.ndarray,
        keys: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        is_cacheable = (lengths < _KEY_BYTES) & (counts < _ID_SLOTS)
        slots = np.zeros(np.count_nonzero(is_cacheable), self._slot)
        slots["key"] = keys[is_cacheable]
        slots["ids"][_ID_PREFIX_MASKS[counts[is_cacheable]]] = ids[
            np.repeat(is_cacheable, counts)
        ]
        slots["ids"][:, -1] = counts[is_cacheable]
        self._table.put(slot_indices[is_cacheable], slots)


def _keys(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one uint64 key row per word from its zero-padded bytes and a trailing length byte."""
    windows = np.ndarray(
        len(buffer) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", buffer, strides=(1,)
    )
    keys = windows[starts].view(np.uint8).reshape(
        -1, _KEY_BYTES
    ) * _KEY_PREFIX_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)
