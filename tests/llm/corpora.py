"""Builders for small test corpora, and pure Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Callable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tests.support.tables import make_df

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """row count score spans cleaned fingerprint words hash weight total document recipe
    digest keep_id kept component bucket rank shard slot part start ids host wrapper label
    a.b""".split()
)

_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it é ß".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate deterministic synthetic text in which short words recur frequently."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def make_edge_case_documents() -> list[Document]:
    """Build documents that cover edge cases.

    These include nulls, blanks, ties, duplicate rows and ids, extreme ids, unusual characters
    and long texts.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "two Words"),
        (
            6,
            "ÉCOLE İ\u00a0e\u0301 \U0001f600\x00 \ufeff\u2028x\x1cy <|endoftext|> it's  19\n\n20",
        ),
        (7, generate_text(7)),
        (7, generate_text(7)),
        (8, generate_text(7)),
        (9, "short"),
        (9, generate_text(9)),
        (None, generate_text(10)),
        (None, None),
        (-(2**63), generate_text(11, 60_000)),
        (2**63 - 1, "ab" * 20_000),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame that includes every conflicting column, null in some rows."""
    extra_columns = {
        name: when(col("doc_id") % 2 == 0, name) for name in CONFLICTING_COLUMN_NAMES
    }
    df = make_df(spark, "doc_id long, text string", rows)
    return df.repartition(partitions).withColumns(extra_columns)


def longest_text_by_id(rows: Sequence[Document]) -> dict[int, str]:
    """Return the longest text for each non-null id, treating null text as empty."""
    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    return dict(sorted(rows_with_id, key=lambda row: (len(row[1]), row[1])))


def reference_simhash(
    text: str, shingle_size: int, weight_fn: Callable[[bytes], int]
) -> int:
    """Compute the unsigned 64-bit SimHash of a text, one bit at a time."""
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^ \t-\r]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = [
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    ]
    weighted_hashes = [
        (xxhash.xxh64_intdigest(shingle, seed=42), weight_fn(shingle))
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(
            weight if digest >> bit & 1 else -weight
            for digest, weight in weighted_hashes
        )
        > 0
    )


def to_signed_int64(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed Spark long."""
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    """Return the Hamming distance between two signed fingerprints."""
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints() -> list[int]:
    """Generate sparse clusters, one dense cluster that shares most bits, and a long chain."""
    rng = random.Random(5)

    def flip_bits(value: int, positions: Sequence[int], max_flips: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(positions, rng.randint(0, max_flips))
        )

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    values = [flip_bits(center, range(64), 4) for center in centers for _ in range(8)]
    values += [
        flip_bits(centers[2], [*range(6), *range(58, 64)], 5) for _ in range(120)
    ]
    for step in range(20):
        values.append(values[-1] ^ (7 << 3 * step))
    return sorted({to_signed_int64(value) for value in values})
