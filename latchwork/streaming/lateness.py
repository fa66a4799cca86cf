"""Late data handling that records every dropped row.

Spark's watermark evicts state, but discards late rows and reports only how many groups had any.
An upstream stage therefore applies the same rule first and stores the late rows. Spark's watermark
then advances on admitted rows only, never passes that stage's watermark, and drops nothing further.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from latchwork.functions.time import format_duration, shift_timestamp
from latchwork.schemas import TIMESTAMP, extended
from latchwork.sources.batch_log import BatchLog
from latchwork.streaming.high_water import HighWaterMark
from latchwork.streaming.job import StreamJob


def get_late_rows_log(job: StreamJob, name: str, schema: StructType) -> BatchLog:
    """Return the log of rows dropped from stream ``name``, each with the ``watermark`` it missed."""
    return job.log(f"late/{name}", extended(schema, watermark=TIMESTAMP))


def drop_late_rows(
    job: StreamJob,
    name: str,
    df: DataFrame,
    allowed_lateness: timedelta | None,
    deadline: Column | None = None,
) -> DataFrame:
    """Remove late rows from the stream ``df`` and add a watermark so that state can be evicted.

    A row is late if an earlier batch contained an event at least ``allowed_lateness`` past the
    row's ``deadline``, which is the end of its window or, by default, its ``event_time``. If
    ``allowed_lateness`` is ``None``, no row is late and state is kept indefinitely. The limit can
    be changed on restart, but not added or removed.
    """
    is_limited = allowed_lateness is not None
    if job.decide_once(f"{name}_is_limited", lambda: is_limited) != is_limited:
        raise ValueError("a job cannot switch between limited and unlimited lateness")
    if allowed_lateness is None:
        return df
    admitted_log = job.log(f"admitted/{name}", df.schema)
    late_log = get_late_rows_log(job, name, df.schema)
    high_water_mark = HighWaterMark(job, f"{name}_clock")
    deadline_col = col("event_time") if deadline is None else deadline

    def split_late_rows(batch_df: DataFrame, batch_id: int) -> None:
        max_micros = high_water_mark.before(batch_id)
        high_water_mark.advance(
            batch_id, batch_df.select(F.max(unix_micros("event_time"))).first()[0]
        )
        watermark = shift_timestamp(
            timestamp_micros(lit(max_micros).cast("long")), -allowed_lateness
        )
        is_late = coalesce(deadline_col <= watermark, lit(False))
        late_log.append(
            batch_df.filter(is_late).withColumn("watermark", watermark), batch_id
        )
        admitted_log.append(batch_df.filter(~is_late), batch_id)

    job.each_batch(f"admit_{name}", df, split_late_rows)
    job.after_earlier_stages()
    return admitted_log.stream().withWatermark(
        "event_time", format_duration(allowed_lateness)
    )
