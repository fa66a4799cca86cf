"""Schemaless burst detector that searches raw login payloads for the failure code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from latchwork.fraud.bursts import build_alerts
from latchwork.functions.time import window_end
from latchwork.operators.timeline import Timeline, running_max
from latchwork.operators.windows import tumbling_count
from latchwork.plans.scratch import cached
from latchwork.rules import DEFAULT_BURST_RULE, FAILED, BurstRule
from latchwork.schemas import LONG, STRING, TIMESTAMP, extended, layout
from latchwork.sources.keyed_table import KeyedTable
from latchwork.streaming.job import StreamJob
from latchwork.topics.formats import ALERT_TOPIC, LOGIN_TOPIC
from latchwork.topics.messages import COORDINATES, in_topics, payload_contains
from latchwork.topics.offsets import ConsumedOffsets

_KEY_COLUMNS = ["record_key", "window_start"]
_COUNT_SCHEMA = layout(
    record_key=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP, failed_count=LONG
)
_ALERT_SCHEMA = extended(_COUNT_SCHEMA, alert=STRING)


class RawDetector:
    """Counts failures per message key and window, with no grace period.

    A partition's stream time is the maximum event time of its failures so far, and a failure whose
    window has ended by then is dropped as late. Spark's watermark cannot express this, since it is
    global across partitions and advances only between batches. Tracking stream time per row makes
    the result independent of batch boundaries.

    All state is stored under ``output``. ``counts`` and ``alerts`` can be read at any time,
    including from another application.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: BurstRule = DEFAULT_BURST_RULE
    ):
        self.rule = rule
        self.counts = KeyedTable(
            spark, f"{output}/counts", _COUNT_SCHEMA, _KEY_COLUMNS, time="window_start"
        )
        self.alerts = KeyedTable(spark, f"{output}/alerts", _ALERT_SCHEMA, _KEY_COLUMNS)
        self._offsets = ConsumedOffsets(spark, output)

    def start(self, job: StreamJob, messages: DataFrame) -> None:
        """Start consuming a stream of topic messages. Each partition must arrive in offset order."""
        failures = (
            in_topics(messages, LOGIN_TOPIC)
            .filter(col("record_key").isNotNull() & payload_contains(FAILED))
            .select(*COORDINATES, "event_time", "record_key")
        )
        job.each_batch("detector", failures, self._take_in)

    def alert_messages(self) -> DataFrame:
        """Return a stream of all alerts as messages with a text key and value, ready to publish."""
        return self.alerts.changes.stream().select(
            lit(ALERT_TOPIC).alias("topic"),
            "record_key",
            col("alert").cast("binary").alias("payload"),
        )

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._offsets.unseen(batch, batch_id)) as new_failures:
            self._count(self._on_time(new_failures), batch_id)
            updated_counts = self.counts.changes.read_batch(batch_id)
            self.alerts.upsert(build_alerts(updated_counts, self.rule), batch_id)
            self._offsets.advance(new_failures, batch_id)

    def _on_time(self, failures: DataFrame) -> DataFrame:
        """Drop failures that arrive once their partition's stream time has reached their window end."""
        with_stream_time = Timeline(
            failures, ["topic_partition"], ["topic_offset"]
        ).scan(failures, clock=running_max(greatest("event_time", "stream_time")))
        return with_stream_time.filter(
            col("clock") < window_end("event_time", self.rule.window)
        )

    def _count(self, failures: DataFrame, batch_id: int) -> None:
        batch_counts = tumbling_count(
            failures, "record_key", self.rule.window, "failed_count"
        )
        merge_aggs = [
            F.max("window_end").alias("window_end"),
            F.sum("failed_count").alias("failed_count"),
        ]
        self.counts.merge(batch_counts, batch_id, merge_aggs)


def start_raw_detector(
    job: StreamJob, messages: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> RawDetector:
    """Start a detector that stores its counts and alerts in the job's output directory."""
    detector = RawDetector(job.spark, job.output, rule)
    detector.start(job, messages)
    return detector
