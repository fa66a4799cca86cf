"""Streaming deduplication that keeps the first row for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    format_string,
    min_by,
    raise_error,
    struct,
    when,
)

from latchwork.errors import OUT_OF_ORDER_MESSAGE


def deduplicate_stream(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Emit each key's lowest-``seq`` row once. The result must be written in update mode.

    ``dropDuplicates`` keeps whichever duplicate a batch happens to read first. This uses an
    aggregation instead, so duplicates are combined before the shuffle and the lowest ``seq`` is
    always kept. Update mode emits every key in a batch; a key is new if all of its rows have the
    same batch timestamp. State is never evicted, and a batch fails if it contains a lower ``seq``
    than the one already emitted for that key.
    """
    first_rows_df = (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            min_by(struct(*df.columns), "seq").alias("_first"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
            (min_by("_batch_time", "seq") > F.min("_batch_time")).alias(
                "_is_overtaken"
            ),
        )
    )
    order_error = raise_error(format_string(OUT_OF_ORDER_MESSAGE, "_first.seq"))
    should_emit = when(col("_is_overtaken"), order_error).otherwise(col("_is_new"))
    return first_rows_df.filter(should_emit).select("_first.*")
