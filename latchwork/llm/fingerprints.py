"""Weighted SimHash fingerprints and Hamming distance search using permuted tables.

The tables follow Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling"
(2007). This module uses only Spark's built-in functions.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    cos,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
)

from latchwork.llm.corpus import text_or_empty
from latchwork.llm.hamming import (
    MAX_BUCKET_SIZE,
    Probe,
    find_matches_within_radius,
    hamming_distance,
    split_evenly,
)
from latchwork.llm.simhash import BITS, simhash
from latchwork.plans.scratch import materialize

# A term's weight is its byte length, capped so that one very long word cannot dominate a fingerprint.
MAX_TERM_WEIGHT = 64


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_words: int = 5
) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` for each distinct value of ``keys``, including null.

    Terms are word shingles, weighted by term frequency and length. Length is a proxy for rarity
    that, unlike corpus frequency, gives a text the same fingerprint in any corpus. Null and blank
    texts have fingerprint 0, and long texts are not truncated. Rows with equal keys are aggregated
    into one fingerprint, so duplicating a row has no effect. Other columns are ignored.
    """
    texts = docs.select(struct(*keys).alias("document"), text_or_empty().alias("text"))
    fingerprints = simhash(texts, ["document"], shingle_words, _term_weight)
    return fingerprints.select("document.*", "fingerprint")


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' weighted term vectors from their fingerprints.

    Returns 1 for equal fingerprints and 0 when no more bits match than expected by chance.
    """
    return greatest(
        F.round(cos(hamming_distance(left, right) * (math.pi / BITS)), 12), lit(0.0)
    )


def neighbours(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """List the neighbours within ``radius`` bits of each distinct ``fingerprint`` that has any.

    ``neighbours`` is a sorted array whose length is bounded by the size of the Hamming ball.
    Duplicates are not expanded: join on ``fingerprint`` to get the documents. Nulls are ignored.
    Raising ``key_blocks`` gives more tables with longer keys; the defaults give 20 tables with
    keys of about 32 bits.
    """
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct(), "fingerprints"
    )
    build_tables = partial(block_tables, radius=radius, key_blocks=key_blocks)
    grouped = find_matches_within_radius(
        distinct_fingerprints, radius, build_tables, bucket_limit
    ).groupBy("fingerprint")
    distinct_matches = array_distinct(flatten(collect_list("matches")))
    return grouped.agg(sort_array(distinct_matches).alias("neighbours"))


def block_tables(positions: Sequence[int], radius: int, key_blocks: int) -> list[Probe]:
    """Build one permuted table for each choice of ``key_blocks`` blocks as the key prefix.

    The bits are split into ``radius + key_blocks`` blocks, so values within the radius share a
    prefix in at least one table. Only prefix equality matters, so a bit mask replaces the actual
    permutation. Oversized buckets are subdivided with single-block keys to minimize row fan-out.
    """
    num_prefix_blocks = key_blocks if len(positions) == BITS else 1
    blocks = split_evenly(positions, radius + num_prefix_blocks)
    return [
        Probe(list(chain(*prefix)))
        for prefix in combinations(blocks, num_prefix_blocks)
    ]


def _term_weight(term: Column) -> Column:
    return least(octet_length(term), lit(MAX_TERM_WEIGHT))
