"""Maintain the user table and its change events.

Both are derived from a single pass over the commands, which avoids the inconsistencies of
dual writes to a database and a topic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from latchwork.errors import OUT_OF_ORDER_MESSAGE, OrderError
from latchwork.operators.validation import split_incomplete
from latchwork.plans.scratch import cached
from latchwork.schemas import (
    BINARY,
    LOG_POSITION_FIELDS,
    STRING,
    USER_ACCOUNTS_SCHEMA,
    USER_COMMANDS_SCHEMA,
    extended,
    layout,
)
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.keyed_table import KeyedTable
from latchwork.streaming.high_water import HighWaterMark
from latchwork.streaming.job import StreamJob
from latchwork.topics.formats import USER_FORMAT, USER_TOPIC
from latchwork.topics.publishing import to_messages
from latchwork.users.commands import (
    CHANGE_EVENT_SCHEMA,
    OK,
    apply_commands,
    change_events,
    compute_net_changes,
    with_create_defaults,
)

REJECTED_SCHEMA = extended(USER_COMMANDS_SCHEMA, outcome=STRING)
UNPUBLISHED_SCHEMA = extended(CHANGE_EVENT_SCHEMA, missing_fields=STRING)
MESSAGE_SCHEMA = layout(
    **LOG_POSITION_FIELDS, topic=STRING, record_key=STRING, payload=BINARY
)


class UserStore:
    """Storage for the user service, rooted at ``path``.

    ``table`` holds the users, ``events`` one record per accepted command, and ``rejected`` the
    rejected commands. ``topic`` holds the events as Avro messages, and ``unpublished`` the events
    that cannot be encoded because a required field is null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, f"{path}/users", USER_ACCOUNTS_SCHEMA, ["user_id"]
        )
        self.events = BatchLog(spark, f"{path}/change_events", CHANGE_EVENT_SCHEMA)
        self.rejected = BatchLog(spark, f"{path}/rejected", REJECTED_SCHEMA)
        self.topic = BatchLog(spark, f"{path}/{USER_TOPIC}", MESSAGE_SCHEMA)
        self.unpublished = BatchLog(spark, f"{path}/unpublished", UNPUBLISHED_SCHEMA)

    def apply(self, commands: DataFrame, batch_id: int, publish: bool = False) -> None:
        """Apply one batch of commands. The table upsert runs last and commits the batch."""
        accounts = self.table.rows_for(with_create_defaults(commands), before=batch_id)
        with cached(apply_commands(accounts, commands)) as results:
            self.events.append(change_events(results), batch_id)
            rejected = results.filter(col("outcome") != OK)
            self.rejected.append(
                rejected.withColumn("user_id", col("sent_user_id")), batch_id
            )
        events = self.events.read_batch(batch_id)
        if publish:
            complete, incomplete = split_incomplete(events, USER_FORMAT.record.required)
            self.topic.append(to_messages(complete, USER_FORMAT), batch_id)
            self.unpublished.append(incomplete, batch_id)
        self.table.upsert(compute_net_changes(events), batch_id)

    def require_order(self, commands: DataFrame, batch_id: int, min_seq: int) -> None:
        """Raise ``OrderError`` if a command's ``seq`` is not above its user's last one."""
        events, rejected = (
            log.read(before=batch_id) for log in (self.events, self.rejected)
        )
        processed = events.select("user_id", "seq").unionByName(
            rejected.select("user_id", "seq")
        )
        by_user = processed.filter(col("seq") >= min_seq).groupBy("user_id")
        joined = commands.join(
            by_user.agg(F.max("seq").alias("handled_seq")), "user_id"
        )
        if late_command := joined.filter(col("seq") <= col("handled_seq")).first():
            raise OrderError(OUT_OF_ORDER_MESSAGE % late_command.seq)


def start_user_table(
    job: StreamJob, accounts: DataFrame, commands: DataFrame, publish: bool = False
) -> UserStore:
    """Update the user table from a stream of commands that arrive in ``seq`` order.

    ``accounts`` is the initial snapshot, and is read only when the job first starts. The job fails
    rather than apply a user's commands out of order.
    """
    store = UserStore(job.spark, job.output)
    store.table.seed(accounts)
    high_water_mark = HighWaterMark(job, "applied_seq")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        min_seq, max_seq = batch.select(F.min("seq"), F.max("seq")).first()
        previous_max_seq = high_water_mark.before(batch_id)
        # Skip the per-user order check when the whole batch is above the high-water mark.
        if None not in (min_seq, previous_max_seq) and min_seq <= previous_max_seq:
            store.require_order(batch, batch_id, min_seq)
        high_water_mark.advance(batch_id, max_seq)
        store.apply(batch, batch_id, publish)

    job.each_batch("commands", commands, process_batch)
    return store


def publish_changes(accounts: DataFrame, commands: DataFrame, path: str) -> UserStore:
    """Apply a command log and publish its change events.

    Commands committed by an earlier run into ``path`` are skipped, so the same or an extended log
    can be replayed without publishing duplicates. A new command that precedes a committed command
    for the same user raises ``OrderError``.
    """
    store = UserStore(commands.sparkSession, path)
    store.table.seed(accounts)
    batch_id = store.table.changes.next_batch()
    for log in (store.events, store.rejected):
        commands = commands.join(log.read(before=batch_id), "seq", "left_anti")
    if batch_id and (min_seq := commands.select(F.min("seq")).first()[0]) is not None:
        store.require_order(commands, batch_id, min_seq)
    store.apply(commands, batch_id, publish=True)
    return store
