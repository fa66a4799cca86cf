"""Operators for deduplicating a changelog by key and materializing it as a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by``.

    Uses an aggregate rather than a ranking window, so each task shuffles only one row per key
    and a hot key does not skew a single partition.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, ordered by ``order_by``."""
    value_columns = [name for name in df.columns if name not in keys]
    earliest = min_by(struct(*value_columns), struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(earliest).select(*keys, "_first.*").select(df.columns)


def materialize_changelog(changelog: DataFrame, key: str) -> DataFrame:
    """Return the current snapshot: each key's latest row by ``seq``, unless it is a tombstone."""
    latest = latest_by_key(changelog.filter(col(key).isNotNull()), [key], ["seq"])
    return latest.filter(~col("tombstone")).drop("seq", "event_time", "tombstone")
