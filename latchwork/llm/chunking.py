"""Content-defined chunking of byte strings."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

_HASH_WINDOW_BYTES = 8
_SCAN_BYTES = 1 << 20

# Fibonacci hashing constant (64-bit golden ratio): the product's high bits depend on the whole window.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ContentDefinedChunker:
    """Splits content where the hash of an eight-byte sliding window falls below a threshold.

    Candidate boundaries occur every ``spacing`` bytes on average, and identical passages produce
    identical chunks regardless of their offset. Chunk sizes range from ``shortest`` to ``longest``
    bytes, except that the final chunk may be shorter.
    """

    spacing: int = 1_024
    shortest: int = 256
    longest: int = 8_192
    digest_bytes: int = 16

    def split(self, content: bytes) -> Iterator[bytes]:
        """Yield the chunks in order. Empty content yields no chunks."""
        start = 0
        for end in (*self._natural_ends(content), len(content)):
            while end - start > self.longest:
                yield content[start : start + self.longest]
                start += self.longest
            if end - start >= self.shortest or start < end == len(content):
                yield content[start:end]
                start = end

    def digest(self, chunk: bytes) -> bytes:
        """Return a fast non-cryptographic hash. Equal digests do not guarantee equal chunks."""
        return xxhash.xxh3_128_digest(chunk)[: self.digest_bytes]

    def _natural_ends(self, content: bytes) -> Iterator[int]:
        if len(content) <= max(self.shortest, _HASH_WINDOW_BYTES):
            return
        windows = np.ndarray(
            len(content) - _HASH_WINDOW_BYTES + 1, "<u8", content, strides=(1,)
        )
        threshold = np.uint64((2**64 - 1) // self.spacing)
        for offset in range(0, len(windows), _SCAN_BYTES):
            hashes = windows[offset : offset + _SCAN_BYTES] * _HASH_MULTIPLIER
            yield from (
                np.flatnonzero(hashes <= threshold) + offset + _HASH_WINDOW_BYTES
            ).tolist()
