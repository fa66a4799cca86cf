"""Bounded-memory sketches for approximate distinct counts and quantiles."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, percentile_approx, when, xxhash64

# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def build_hll_sketch(col_name: str, precision: int = 12) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values, with ``2 ** precision`` registers.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), precision
    )


def approx_quantiles(col_name: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aliased estimate per quantile. All share one sketch and are actual column values."""
    estimates = percentile_approx(col_name, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[i].alias(label) for i, label in enumerate(quantiles)]
