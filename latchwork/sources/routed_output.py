"""Write accepted and quarantined rows to separate partitions in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from latchwork.sources.tables import read_events, write_parquet

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def route(is_rejected: Column) -> Column:
    """Build the ``route`` partition column, which marks each row as accepted or quarantined."""
    return when(is_rejected, QUARANTINE).otherwise(ACCEPTED).alias("route")


def write_with_quarantine(
    df: DataFrame,
    is_rejected: Column,
    path: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write rows to ``route=accepted`` or ``route=quarantine`` under the new directory ``path``.

    The input is computed once and both partitions are committed together. Returns the accepted
    and quarantined rows, read back from storage. ``partition_by`` adds further partition columns,
    and ``order_by`` sorts the rows within each file.
    """
    routed_df = df.select("*", route(is_rejected))
    partition_cols = ["route", *partition_by]
    write_parquet(
        routed_df.sortWithinPartitions(*partition_cols, *order_by), path, partition_cols
    )
    stored_df = read_events(df.sparkSession, path, routed_df.schema)
    return (
        stored_df.filter(col("route") == ACCEPTED).select(df.columns),
        stored_df.filter(col("route") == QUARANTINE).select(df.columns),
    )
