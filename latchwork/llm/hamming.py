"""Exact Hamming-radius search using hash tables keyed on subsets of the fingerprint bits.

Fingerprints within the radius share a bucket in at least one table. A cluster of near-duplicates
can make a bucket oversized, but its members are also within the radius on the unkeyed bits.
Oversized buckets are therefore re-indexed on those bits until they are small enough to compare.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    collect_set,
    element_at,
    explode,
    lit,
    size,
)

from latchwork.functions.values import array_literal
from latchwork.llm.simhash import BITS
from latchwork.operators.union import union_all
from latchwork.plans.hot_keys import HotKeys, skew_join
from latchwork.plans.scratch import materialize

MAX_BUCKET_SIZE = 1_024

_BUCKET_COLUMNS = ["mask", "key"]


class Probe(NamedTuple):
    """A lookup in the table keyed on bit positions ``keyed``, with the ``flipped`` bits inverted."""

    keyed: Sequence[int]
    flipped: Sequence[int] = ()


# Maps bit positions to probes such that any pair within the radius is found by at least one probe.
ProbePlan = Callable[[Sequence[int]], Sequence[Probe]]


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def split_evenly(positions: Sequence[int], num_parts: int) -> list[Sequence[int]]:
    """Split bit positions into consecutive blocks whose sizes differ by at most one."""
    bounds = [len(positions) * i // num_parts for i in range(num_parts + 1)]
    return [positions[start:end] for start, end in zip(bounds, bounds[1:])]


def find_matches_within_radius(
    fingerprints: DataFrame,
    radius: int,
    plan: ProbePlan,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each ``fingerprint`` with ``matches``, other fingerprints within ``radius`` bits.

    ``fingerprints`` must be a materialized table of distinct values. Every matching pair appears at
    least once, and in both directions if the plan flips no bits. A fingerprint may have several rows.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"the radius must be from 0 to {BITS // 4 - 1} bits")
    fingerprint = col("fingerprint")
    zero = lit(0).cast("long")
    own_key = fingerprint.bitwiseAND(col("mask"))
    can_split = BITS - bit_count("mask") > max(radius, bucket_limit.bit_length() - 1)
    probes = {0: plan(range(BITS))}
    entries = fingerprints.select(fingerprint, zero.alias("mask"), zero.alias("key"))
    # Matching is symmetric, so it is enough to probe from the higher key to the lower one.
    entries = _extend_keys(entries, probes).filter(col("key") <= own_key)
    has_flips, candidates = False, []
    while True:
        has_flips |= any(
            probe.flipped for mask_probes in probes.values() for probe in mask_probes
        )
        sizes = entries.filter(col("key") == own_key).groupBy(_BUCKET_COLUMNS).count()
        oversized = sizes.filter((col("count") > bucket_limit) & can_split).select(
            _BUCKET_COLUMNS
        )
        oversized = materialize(oversized, "crowded-buckets")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            candidates.append(_join_bucket_members(entries, has_flips))
            break
        within_limit = skew_join(
            entries, oversized, _BUCKET_COLUMNS, "left_anti", spread_by="fingerprint"
        )
        candidates.append(
            _join_bucket_members(within_limit, has_flips, beside_crowds=True)
        )
        entries = skew_join(
            entries, oversized, _BUCKET_COLUMNS, "left_semi", spread_by="fingerprint"
        )
        probes = {
            mask: plan([bit for bit in range(BITS) if not mask >> bit & 1])
            for mask in masks
        }
        entries = _extend_keys(
            materialize(entries.distinct(), "crowded-entries"), probes
        )
    # Avoid ``between``: it duplicates ``other``, which a new session can confuse with ``fingerprint``.
    distances = list(range(1, radius + 1))
    matches = F.filter(
        "members", lambda other: hamming_distance(fingerprint, other).isin(distances)
    )
    return (
        union_all(candidates)
        .select(fingerprint, matches.alias("matches"))
        .filter(size("matches") > 0)
    )


def _extend_keys(
    entries: DataFrame, probes: Mapping[int, Sequence[Probe]]
) -> DataFrame:
    """Explode each entry into one row per probe planned for its mask, extending its mask and key."""
    bitmasks = [
        [list(map(_to_signed_bitmask, probe)) for probe in mask_probes]
        for mask_probes in probes.values()
    ]
    mask_index = array_position(
        array_literal(list(probes), "array<bigint>"), col("mask")
    ).cast("int")
    entry_probes = element_at(
        array_literal(bitmasks, "array<array<array<bigint>>>"), mask_index
    )
    keyed = col("step")[0]
    flipped = col("step")[1]
    new_key_bits = col("fingerprint").bitwiseXOR(flipped).bitwiseAND(keyed)
    return entries.withColumn("step", explode(entry_probes)).select(
        "fingerprint",
        col("mask").bitwiseOR(keyed).alias("mask"),
        col("key").bitwiseOR(new_key_bits).alias("key"),
    )


def _join_bucket_members(
    entries: DataFrame, has_flips: bool, beside_crowds: bool = False
) -> DataFrame:
    """Pair each entry's ``fingerprint`` with the ``members`` of the bucket it probes.

    Joins are forced to sort-merge. Spark estimates both sides from the size of the fingerprint file,
    ignoring the exploded rows, and would otherwise collect them on the driver for a broadcast.
    """
    member_entries = entries.filter(
        col("key") == col("fingerprint").bitwiseAND(col("mask"))
    )
    buckets = member_entries.groupBy(_BUCKET_COLUMNS).agg(
        collect_set("fingerprint").alias("members")
    )
    if not has_flips:
        candidates = buckets.filter(size("members") > 1).withColumn(
            "fingerprint", explode("members")
        )
    elif beside_crowds:
        # All members of an oversized bucket probe the same few adjacent buckets, skewing the join.
        hot_keys = HotKeys(entries, _BUCKET_COLUMNS)
        candidates = hot_keys.join(
            entries, buckets.hint("merge"), "inner", spread_by="fingerprint"
        )
    else:
        candidates = entries.join(buckets.hint("merge"), _BUCKET_COLUMNS)
    return candidates.select("fingerprint", "members")


def _to_signed_bitmask(positions: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in positions)
