"""Compute SimHash fingerprints (Charikar, 2002) of word shingles using only Spark built-ins."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    concat_ws,
    expr,
    greatest,
    inline_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    translate,
    when,
    xxhash64,
)

BITS = 64

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def simhash(
    df: DataFrame,
    key_cols: Sequence[str],
    shingle_size: int,
    weight_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return ``key_cols`` and a 64-bit ``fingerprint`` (a long) for each non-null ``text``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_size``
    words forms a single shingle. Each shingle occurrence adds its integer weight at the bit
    positions set in its XXH64 hash and subtracts it at the others. Bits with a positive sum are
    set, so a text without words has fingerprint 0. Sums are partially aggregated before the shuffle.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words_df = df.select(
        *key_cols, regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    )
    offset_cols = [str(offset) for offset in range(shingle_size)]
    num_shingles = greatest(size("words") - shingle_size + 1, lit(1))
    shifted_words = [
        F.slice("words", int(offset) + 1, num_shingles).alias(offset)
        for offset in offset_cols
    ]
    shingle = concat_ws(" ", *offset_cols)
    hashes_df = words_df.select(
        *key_cols, inline_outer(arrays_zip(*shifted_words))
    ).select(
        *key_cols,
        xxhash64(shingle).alias("hash"),
        when(col(offset_cols[0]).isNotNull(), weight_fn(shingle))
        .otherwise(0)
        .alias("weight"),
    )
    bit_sums = [
        expr(f"sum(weight * (hash >> {bit} & 1)) AS bit{bit}") for bit in range(BITS)
    ]
    bit_sums_df = hashes_df.groupBy(*key_cols).agg(
        F.sum("weight").alias("total"), *bit_sums
    )
    majority_bits_sql = ", ".join(
        f"if(bit{bit} > total - bit{bit}, 1L << {bit}, 0L)" for bit in range(BITS)
    )
    fingerprint = aggregate(
        expr(f"array({majority_bits_sql})"),
        lit(0).cast("long"),
        lambda acc, bit: acc.bitwiseOR(bit),
    )
    return bit_sums_df.select(*key_cols, fingerprint.alias("fingerprint"))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))
