"""High-risk enrichment that reads Avro input topics and writes an Avro output topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from latchwork.enrichment import activity
from latchwork.functions.avro import RecordSchema, decode_record, parse_schema_id
from latchwork.functions.values import is_above
from latchwork.operators.joins import lookup
from latchwork.plans.scratch import materialize
from latchwork.rules import JOIN_WINDOW, SALARY_LIMIT
from latchwork.schemas import (
    BINARY,
    BOOLEAN,
    INT,
    LONG,
    RISK_FIELDS,
    STRING,
    TIMESTAMP,
    layout,
)
from latchwork.session import default_settings
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.streaming.lanes import plan_salting
from latchwork.streaming.lateness import drop_late_rows
from latchwork.topics.formats import LOGIN_TOPIC, RISK_TOPIC, USER_TOPIC, TopicFormat
from latchwork.topics.messages import COORDINATES, in_topics
from latchwork.topics.publishing import to_messages
from latchwork.topics.reader import TopicReader

INPUT_TOPIC_NAMES = (LOGIN_TOPIC, USER_TOPIC, RISK_TOPIC)
OUTPUT_TOPIC = "filtered-user-activity"
OUTPUT_SCHEMA_ID = 1_000

# Output record schema. Also the reader schema for the input topics, which each populate some fields.
ACTIVITY_RECORD_SCHEMA = RecordSchema.of(activity.ACTIVITY_FIELDS, optional=True)

_OFFSET_FIELDS = {"topic_partition": INT, "topic_offset": LONG}
_CANDIDATE_SCHEMA = layout(
    topic=STRING, **_OFFSET_FIELDS, event_time=TIMESTAMP, **activity.ACTIVITY_FIELDS
)
_RISK_SCHEMA = layout(**RISK_FIELDS, **_OFFSET_FIELDS, is_deleted=BOOLEAN)

# Each output row includes the partition and offset of its two source messages.
_LINEAGE_FIELDS = {
    "login_partition": INT,
    "login_offset": LONG,
    "user_partition": INT,
    "user_offset": LONG,
}
_OUTPUT_SCHEMA = layout(
    **_LINEAGE_FIELDS,
    topic=STRING,
    event_time=TIMESTAMP,
    record_key=STRING,
    payload=BINARY,
)

# One concurrent writer per topic lets each task skip the sort before a partitioned write.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(INPUT_TOPIC_NAMES))
}


class RawEnrichment:
    """Two-stage pipeline: decode and filter each message once, then join the remaining candidates.

    The high-risk predicates are applied to each side as early as possible, which keeps most of the
    traffic out of the join state. ``topic`` is the output, and ``quarantine`` holds malformed
    input messages with their rejection reasons.
    """

    def __init__(
        self,
        job: StreamJob,
        tables: Tables,
        salary_limit: float = SALARY_LIMIT,
        output_schema_id: int = OUTPUT_SCHEMA_ID,
    ):
        self._job = job
        self._salary_limit = salary_limit
        self._format = TopicFormat(
            OUTPUT_TOPIC, "country", output_schema_id, ACTIVITY_RECORD_SCHEMA
        )
        self._reader = TopicReader(
            job, tables, INPUT_TOPIC_NAMES, ACTIVITY_RECORD_SCHEMA, INPUT_TOPIC_NAMES
        )
        self._candidates = _get_candidate_log(job)
        self._risk = job.table("risk", _RISK_SCHEMA, ["country"])
        self.quarantine = self._reader.quarantine
        self.topic = job.log(OUTPUT_TOPIC, _OUTPUT_SCHEMA)

    def start(
        self, lateness: timedelta | None = None, shared_accounts: Sequence[str] = ()
    ) -> None:
        """Start consuming the topics. The backlog is decoded first to detect hot user keys."""
        self._reader.start(self._sort_out)
        self._job.await_first_batches()
        positions = in_topics(
            self._reader.offsets.positions.read(), LOGIN_TOPIC, USER_TOPIC
        )
        (max_stream_time,) = positions.select(F.max(unix_micros("stream_time"))).first()
        history_df = self._candidates.read()
        salt_schedule = plan_salting(
            self._job,
            "user_id",
            JOIN_WINDOW,
            history_df,
            [history_df],
            shared_accounts,
            max_stream_time,
        )
        candidates = self._candidates.stream_split()
        on_time_df = drop_late_rows(self._job, "candidates", candidates, lateness)
        joined_df = activity.join_logins_to_users(
            _select_join_side(
                on_time_df, LOGIN_TOPIC, "login", "login_id", "login_status", "device"
            ),
            _select_join_side(on_time_df, USER_TOPIC, "user", "country", "salary"),
            lanes=salt_schedule,
        )
        self._job.each_batch("pairing", joined_df, self._publish)

    def read(self) -> DataFrame:
        """Read and decode the output topic as a downstream consumer would."""
        payload = col("payload")
        writer_schemas = {self._format.schema_id: ACTIVITY_RECORD_SCHEMA}
        record = decode_record(
            payload, parse_schema_id(payload), writer_schemas, ACTIVITY_RECORD_SCHEMA
        )
        decoded_df = self.topic.read().withColumn("record", record)
        return decoded_df.select(*_LINEAGE_FIELDS, "event_time", "record.*")

    def _sort_out(self, valid_df: DataFrame, batch_id: int) -> None:
        """Upsert risk changes, and append potentially high-risk logins and users as candidates."""
        records = valid_df.select(
            *COORDINATES, "event_time", "record_key", "tombstone", "record.*"
        )
        risk_changes = in_topics(records, RISK_TOPIC).withColumns(
            {"country": col("record_key"), "is_deleted": col("tombstone")}
        )
        keyed_changes = risk_changes.filter(col("country").isNotNull())
        self._risk.keep_latest(
            keyed_changes, batch_id, ["topic_offset", "topic_partition"]
        )
        topic = col("topic")
        is_candidate = when(topic == LOGIN_TOPIC, activity.is_suspect_login()).when(
            topic == USER_TOPIC, is_above("salary", self._salary_limit)
        )
        with default_settings(records.sparkSession, _CONCURRENT_WRITERS_CONF):
            self._candidates.append(records.filter(is_candidate), batch_id)

    def _publish(self, joined_df: DataFrame, batch_id: int) -> None:
        risk_df = self._risk.read().filter(~col("is_deleted")).select(*RISK_FIELDS)
        # The stream-stream join commits its state as its output is consumed. Materialize it so
        # that an empty risk table cannot short-circuit the read.
        joined_df = materialize(joined_df, "pairs")
        high_risk_df = lookup(joined_df, risk_df, ["country"]).filter(
            activity.is_high_risk(self._salary_limit)
        )
        self.topic.append(to_messages(high_risk_df, self._format), batch_id)


def start_raw_enrichment(
    job: StreamJob,
    tables: Tables,
    lateness: timedelta | None = None,
    salary_limit: float = SALARY_LIMIT,
    shared_accounts: Sequence[str] = (),
) -> RawEnrichment:
    """Start enriching the catalog's messages, which may arrive out of order or with new schemas."""
    enrichment = RawEnrichment(job, tables, salary_limit)
    enrichment.start(lateness, shared_accounts)
    return enrichment


def _get_candidate_log(job: StreamJob) -> BatchLog:
    """Return the join's input log, partitioned by topic so that each side reads only its own rows.

    An existing unpartitioned log stays unpartitioned, because Spark cannot read a mixed layout.
    """
    unpartitioned_log = job.log("candidates", _CANDIDATE_SCHEMA)
    partition_by = job.decide_once(
        "candidate_folders", lambda: [] if unpartitioned_log.batches() else ["topic"]
    )
    return job.log("candidates", _CANDIDATE_SCHEMA, partition_by)


def _select_join_side(
    records: DataFrame, topic: str, prefix: str, *columns: str
) -> DataFrame:
    return in_topics(records, topic).select(
        col("topic_partition").alias(f"{prefix}_partition"),
        col("topic_offset").alias(f"{prefix}_offset"),
        "event_time",
        "user_id",
        *columns,
    )
