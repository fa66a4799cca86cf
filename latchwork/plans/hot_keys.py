"""Skew handling: detect keys that are too large for one task and split them.

A small random sample determines only *how* the work is partitioned. Results never depend
on it, and keys that are not detected as hot are processed normally, without splitting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_arrays,
    pmod,
    rand,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from latchwork.functions.values import array_literal
from latchwork.plans.broadcast import is_broadcastable

SLICE_ROWS_SETTING = "spark.latchwork.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

# The sample is capped at MAX_SLICES * SAMPLES_PER_SLICE positions, regardless of input size.
# Past that cap, slices grow: each holds about 1 / MAX_SLICES of all rows.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 8

# Each of these tasks applies the cap locally, so the final task reads a bounded number of rows.
_SAMPLING_TASKS = 16


class HotKeys:
    """The hot keys of ``df``, each with the range boundaries that split it into even slices.

    ``order_by`` names non-null integer columns that sort the rows of a key. It can be omitted
    when the keys are only salted for a join. An instance is falsy if there are no hot keys.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ):
        self.keys = list(keys)
        self._key = xxhash64(*keys) if keys else lit(0).cast("long")
        self._position = array(
            self._key, *(col(name).cast("long") for name in order_by)
        )
        self._fences = self._sample_fences(df)

    def __bool__(self) -> bool:
        return bool(self._fences)

    def is_hot(self) -> Column:
        """Return a predicate that matches the rows of hot keys."""
        return self._key.isin(list(self._fences))

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice ID column that is 0 for non-hot keys and non-decreasing within a hot key.

        The ID is the number of boundaries at or before the row. It is computed by binary search
        with one projection per level, which, unlike a higher-order function, supports codegen.
        """
        boundaries = sorted(
            bound for key_bounds in self._fences.values() for bound in key_bounds
        )
        node_index = col(name)
        position = when(self.is_hot(), self._position)
        df = df.withColumns({"_position": position, name: lit(0)})
        for bit in reversed(range(len(boundaries).bit_length())):
            pivots = array_literal(
                boundaries[(1 << bit) - 1 :: 2 << bit], "array<array<bigint>>"
            )
            branch = when(col("_position") >= get(pivots, node_index), 1).otherwise(0)
            df = df.withColumn(name, 2 * node_index + branch)
        return df.drop("_position")

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Join ``df`` to a ``lookup_df`` with few rows per key, salting only the hot keys.

        ``spread_by`` is the column of ``df`` to derive the salt from, and should vary within a key.
        ``how`` must not keep unmatched lookup rows, since those of hot keys are replicated.
        """
        if not self:
            return df.join(lookup_df, self.keys, how)
        salt_counts = map_from_arrays(
            array_literal(list(self._fences), "array<bigint>"),
            array_literal(
                [len(bounds) + 1 for bounds in self._fences.values()], "array<bigint>"
            ),
        )
        num_salts = when(self.is_hot(), salt_counts[self._key]).otherwise(1)
        salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def _sample_fences(self, df: DataFrame) -> dict[int, list[list[int]]]:
        sample_df = (
            _sample_rows(df)
            .select(self._position.alias("position"), rand(seed=1 << 32).alias("draw"))
            .repartition(_SAMPLING_TASKS, "draw")
            .orderBy("draw")
            .limit(MAX_SLICES * SAMPLES_PER_SLICE)
        )
        hot_keys = (
            sample_df.groupBy(col("position")[0].alias("key"))
            .agg(sort_array(collect_list("position")).alias("positions"))
            .filter(size("positions") > SAMPLES_PER_SLICE)
            .collect()
        )
        hot_keys.sort(key=lambda row: -len(row.positions))
        return {
            row.key: row.positions[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
            for row in hot_keys
        }


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    A small lookup table is broadcast; otherwise the join is salted as in ``HotKeys.join``.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return HotKeys(df, keys).join(df, lookup_df, how, spread_by)


def estimate_hot_key_shares(df: DataFrame, key: str, min_share: float) -> dict:
    """Estimate the row share of each non-null ``key`` that exceeds both one slice and ``min_share``.

    The result has at most ``1 / min_share`` entries.
    """
    counts_df = _sample_rows(df).filter(col(key).isNotNull()).groupBy(key).count()
    shares_df = counts_df.withColumn(
        "share", col("count") / counts_df.select(F.sum("count")).scalar()
    )
    is_hot = (col("count") > SAMPLES_PER_SLICE) & (col("share") > min_share)
    return dict(shares_df.filter(is_hot).select(key, "share").collect())


def _sample_rows(df: DataFrame) -> DataFrame:
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    return df.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=1)
