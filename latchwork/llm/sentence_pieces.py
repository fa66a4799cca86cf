"""Encode documents with a SentencePiece model and decode token ids back into text.

The ``sentencepiece`` library supplies the vocabulary and normalization. Texts are segmented by the
streaming search in ``viterbi``, which produces the same ids as the library.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from latchwork.llm.corpus import select_id_and_text
from latchwork.llm.tokens import get_min_id_dtype
from latchwork.llm.viterbi import StreamingViterbi, merge_transition, unigram_transition
from latchwork.llm.word_cache import WordCache
from latchwork.llm.workers import Batches, map_batches, split_batches

# SentencePiece's whitespace symbol and its surface form for the unknown piece.
SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "

_SPLIT_MARKER = b"\xff"  # Never occurs in valid UTF-8.


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and whether they ``round_trip`` to the text for each input row.

    Null and empty texts have no ids, and long texts are never truncated. Null and duplicate
    document ids are passed through, and other columns are ignored. The round trip fails only where
    the model itself is lossy, such as for a literal whitespace symbol (U+2581).
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    schema = "doc_id long, ids array<int>, round_trip boolean"
    return map_batches(select_id_and_text(docs), _encode_batches, schema, model=model)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array is treated as empty. Control ids produce no text, null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)
    rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(rows, _decode_batches, "doc_id long, text string", model=model)


class SentencePieceCodec:
    """Encoder and decoder for a unigram or BPE SentencePiece model without user-defined symbols."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._unknown_id = processor.unk_id()
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._byte_ids: dict[int, int] = {}
        self._piece_ids: dict[str, list[int]] = {}
        self._surfaces = np.full(processor.vocab_size(), b"", dtype=object)
        self._surfaces[self._unknown_id] = _UNKNOWN_TEXT.encode()
        scores = {}
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                byte_value = int(piece.strip("<>"), 16)
                self._byte_ids[byte_value] = token_id
                self._surfaces[token_id] = bytes([byte_value])
            elif not (processor.is_control(token_id) or processor.is_unknown(token_id)):
                scores[piece] = processor.get_score(token_id)
                self._piece_ids[piece] = [token_id]
                self._surfaces[token_id] = piece.replace(SPACE_MARK, " ").encode()
        transition = unigram_transition if _is_unigram(processor) else merge_transition
        self._search = StreamingViterbi(scores, transition(scores))
        self._is_seam = _build_split_table(scores)
        self._cache = WordCache(
            self._encode_word,
            _SPLIT_MARKER,
            get_min_id_dtype(processor.vocab_size() - 1),
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text into an array of token ids."""
        normalized = (self._model.normalize(text).encode() for text in texts)
        ids, counts = self._cache.encode(list(map(self._cut_into_words, normalized)))
        return np.split(ids.astype(np.int32), counts.cumsum()[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids into text."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        text = b"".join(self._surfaces[ids].tolist()).decode(errors="replace")
        first_id = next(
            (token_id for token_id in ids if self._surfaces[token_id]), None
        )
        starts_with_mark = text.startswith(" ") and first_id != self._unknown_id
        if (
            self._adds_space
            and starts_with_mark
            and first_id != self._byte_ids.get(ord(" "))
        ):
            return text[1:]
        return text

    def _cut_into_words(self, text: bytes) -> bytes:
        """Insert a split marker at each position that no piece can span.

        All Viterbi paths converge at these positions, so words can be encoded independently.
        """
        data = np.frombuffer(text, np.uint8)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return np.insert(
            data, np.flatnonzero(self._is_seam.take(pairs)) + 1, _SPLIT_MARKER[0]
        ).tobytes()

    def _encode_word(self, word: bytes) -> list[int]:
        piece_ids = self._piece_ids
        pieces = self._search.segment(word.decode())
        return [
            token_id
            for piece in pieces
            for token_id in piece_ids.get(piece) or self._fall_back(piece)
        ]

    def _fall_back(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character with byte fallback, or else the unknown piece."""
        if not self._byte_ids:
            return [self._unknown_id]
        return [self._byte_ids[byte_value] for byte_value in character.encode()]


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split.

    A pair is safe if its second byte starts a character and no piece contains the pair.
    """
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support; the library does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


_load_codec = lru_cache(maxsize=1)(SentencePieceCodec)


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def _encode_batches(batches: Batches, model: Broadcast) -> Iterator[pa.RecordBatch]:
    codec = _load_codec(model.value)
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        encoded = codec.encode(texts)
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets, np.concatenate(encoded)),
                "round_trip": [
                    codec.decode(ids) == text for ids, text in zip(encoded, texts)
                ],
            }
        )


def _decode_batches(batches: Batches, model: Broadcast) -> Iterator[pa.RecordBatch]:
    codec = _load_codec(model.value)
    for batch in split_batches(batches):
        id_lists = batch["ids"].fill_null([])
        texts = [codec.decode(ids.values.fill_null(-1).to_numpy()) for ids in id_lists]
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})
