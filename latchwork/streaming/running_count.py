"""Assign per-key row numbers across the micro-batches of a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    raise_error,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from latchwork.errors import OUT_OF_ORDER_MESSAGE
from latchwork.operators.timeline import Timeline, running_sum
from latchwork.schemas import LONG, extended
from latchwork.sources.keyed_table import KeyedTable


class RunningCount:
    """A persisted count per key, used to continue row numbering from one batch to the next.

    Unlike per-key stateful functions, this does not send all rows of a key to a single task, so
    it scales to heavily skewed keys. ``time`` has the same meaning as in ``KeyedTable``.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: StructType, time: str | None = None
    ):
        self._keys = keys.names
        state_schema = extended(keys, total=LONG, earlier=LONG, last_seq=LONG)
        self._counts = KeyedTable(spark, path, state_schema, self._keys, time)

    def number(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the counts and add a 1-based row ``number`` per key, ordered by ``seq``.

        A retried batch gets the same numbers. A batch with an out-of-order ``seq`` for any key
        fails before anything is written.
        """
        self._count(batch_df, batch_id)
        prior_counts_df = self._counts.changes.read_batch(batch_id).filter(
            col("earlier") > 0
        )
        offsets_df = prior_counts_df.select(
            *self._keys, col("earlier").alias("number")
        ).withColumns({"_arrived": lit(0), "seq": lit(0)})
        incoming_df = batch_df.withColumns({"_arrived": lit(1), "number": lit(1)})
        numbered_df = Timeline(incoming_df, self._keys, ["_arrived", "seq"]).scan(
            incoming_df.unionByName(offsets_df, allowMissingColumns=True),
            number=running_sum(col("number")),
        )
        return numbered_df.filter(col("_arrived") == 1).select(
            *batch_df.columns, "number"
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert each key's new total along with its previous total, to avoid a second lookup."""
        stored_df = self._counts.rows_for(batch_df, before=batch_id)
        combined_df = batch_df.select(*self._keys, "seq").unionByName(
            stored_df, allowMissingColumns=True
        )
        prior_total = zeroifnull(F.max("total"))
        order_error = raise_error(format_string(OUT_OF_ORDER_MESSAGE, F.min("seq")))
        last_seq = when(F.min("seq") <= F.max("last_seq"), order_error).otherwise(
            F.max("seq")
        )
        counts_df = combined_df.groupBy(self._keys).agg(
            (prior_total + count("seq")).alias("total"),
            prior_total.alias("earlier"),
            last_seq.alias("last_seq"),
        )
        self._counts.upsert(counts_df, batch_id)
