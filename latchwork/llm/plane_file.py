"""A binary file format that stores token ids as compressed bit or byte planes.

The high bits of token ids are far more regular than the low bits, but a compressor can exploit
that only if they are stored separately. Ids are therefore split into fixed-size chunks, each chunk
is transposed into planes, and each plane is written as one checksummed Zstandard frame. The file
layout is::

    MAGIC | the frames, chunk by chunk, lowest plane first | index | index size (8 bytes) | MAGIC

The index is a single-row Arrow stream. It stores the layout, the offset of every frame, and the id
and length of every document, so any range of ids can be read without scanning the whole file.
"""

import struct
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"

_TRAILER = struct.Struct(f"<Q{len(MAGIC)}s")
_INT64_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout: bytes per id, bits per id in each plane (1 or 8) and ids per chunk."""

    id_bytes: int = 4
    plane_bits: int = 8
    chunk_ids: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
            or self.chunk_ids < 1
        ):
            raise ValueError(f"unsupported {self}")

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def planes(self) -> int:
        """The number of planes per chunk."""
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose ``ids`` into a byte array with one row per plane."""
        planes = ids.view(np.uint8).reshape(-1, self.id_bytes).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes. This is the inverse of ``to_planes``."""
        if self.plane_bits == 1:
            bits = np.unpackbits(np.stack(planes), axis=1, count=count)
            planes = list(np.packbits(bits, axis=0, bitorder="little"))
        return np.stack(planes, axis=1).view(self.dtype).ravel()


class PlaneWriter:
    """Writes documents to an empty ``stream``, buffering less than one chunk of ids."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout, level: int = 3):
        self.doc_ids: list[int | None] = []
        self.size = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._counts: list[int] = []
        self._pending = np.empty(0, layout.dtype)
        self._frame_offsets = [stream.write(MAGIC)]

    def append(
        self, doc_ids: Iterable[int | None], counts: Iterable[int], ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``ids`` in a dtype that fits the layout's."""
        self.doc_ids.extend(doc_ids)
        self._counts.extend(counts)
        self.size += len(ids)
        pending = np.concatenate(
            [self._pending, ids], dtype=self._layout.dtype, casting="safe"
        )
        flush_size = len(pending) - len(pending) % self._layout.chunk_ids
        self._write_chunks(pending[:flush_size])
        self._pending = pending[flush_size:]

    def finish(self) -> None:
        """Flush the last chunk and write the index."""
        self._write_chunks(self._pending)
        index = pa.table(
            {
                "layout": [asdict(self._layout)],
                "frame_offsets": pa.array([self._frame_offsets], _INT64_LIST_TYPE),
                "doc_ids": pa.array([self.doc_ids], _INT64_LIST_TYPE),
                "counts": pa.array([self._counts], _INT64_LIST_TYPE),
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, index.schema, options=options) as writer:
            writer.write_table(index)
        self._stream.write(_TRAILER.pack(self._stream.write(sink.getvalue()), MAGIC))

    def _write_chunks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self._layout.chunk_ids):
            for plane in self._layout.to_planes(
                ids[start : start + self._layout.chunk_ids]
            ):
                bytes_written = self._stream.write(self._compressor.compress(plane))
                self._frame_offsets.append(self._frame_offsets[-1] + bytes_written)


class PlaneReader:
    """Random-access reader. Document ``n`` spans positions ``limits[n]`` to ``limits[n + 1]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_start = stream.seek(0, 2) - _TRAILER.size
        trailer = self._bytes(max(trailer_start, 0), _TRAILER.size)
        if trailer_start < len(MAGIC) or not trailer.endswith(MAGIC):
            raise ValueError("not a complete file of token ids")
        index_size, _ = _TRAILER.unpack(trailer)
        index = pa.ipc.open_stream(
            self._bytes(trailer_start - index_size, index_size)
        ).read_all()
        self.layout = PlaneLayout(**index["layout"][0].as_py())
        self.doc_ids: pa.Array = index["doc_ids"][0].values
        self.limits = np.append(0, index["counts"][0].values.to_numpy().cumsum())
        self._frame_offsets = index["frame_offsets"][0].as_py()
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, reading only the chunks that hold them."""
        if not 0 <= start <= end <= self.limits[-1]:
            raise IndexError(f"ids {start} to {end} of {self.limits[-1]}")
        chunk_size = self.layout.chunk_ids
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, -(-end // chunk_size))
        ]
        ids = np.concatenate([np.empty(0, self.layout.dtype), *chunks])
        return ids[start % chunk_size :][: end - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        layout = self.layout
        offsets = self._frame_offsets[
            chunk_index * layout.planes : (chunk_index + 1) * layout.planes + 1
        ]
        compressed = self._bytes(offsets[0], offsets[-1] - offsets[0])
        frames = np.split(
            np.frombuffer(compressed, np.uint8), np.subtract(offsets[1:-1], offsets[0])
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        count = min(layout.chunk_ids, self.limits[-1] - chunk_index * layout.chunk_ids)
        return layout.from_planes(planes, count)

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
