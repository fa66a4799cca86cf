"""Size-based broadcast hints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_BYTES_SETTING = "spark.latchwork.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is derived from input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return estimate_size_bytes(df) <= int(threshold)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table; leave a large one to a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df
