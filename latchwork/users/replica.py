"""Replicate the user table from the user event log, and export snapshots of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from latchwork.schemas import LOG_POSITION_FIELDS, USER_FIELDS, layout
from latchwork.sources.keyed_table import KeyedTable
from latchwork.sources.relational import JdbcTable, SnapshotTable, TableTarget
from latchwork.streaming.job import StreamJob
from latchwork.users.records import is_deleted

# Columns that are named differently in the service's database.
SERVICE_COLUMN_NAMES = {
    "user_id": "userId",
    "department_id": "departmentId",
    "created_timestamp": "createdTimestamp",
}
SERVICE_TABLE_SCHEMA = layout(
    **{
        SERVICE_COLUMN_NAMES.get(name, name): dtype
        for name, dtype in USER_FIELDS.items()
    }
)

_REPLICA_SCHEMA = layout(**USER_FIELDS, **LOG_POSITION_FIELDS)


class UserReplica:
    """A user table maintained by upserting user records, which may arrive out of order.

    Users are soft-deleted so that an older, late-arriving record cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, f"{path}/replica", _REPLICA_SCHEMA, ["user_id"])

    def seed(self, accounts: DataFrame) -> None:
        """Initialize from ``accounts``. These rows have no event time, so any record replaces them."""
        null_positions = {
            name: lit(None).cast(dtype) for name, dtype in LOG_POSITION_FIELDS.items()
        }
        self._table.seed(accounts.withColumns(null_positions))

    def merge(self, records: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, keeping the latest of the stored and incoming records per user."""
        self._table.keep_latest(records, batch_id, ["event_time", "seq"])

    def read(self) -> DataFrame:
        """Return non-deleted users; ``last_seq`` is the source record's ``seq``, or null if seeded."""
        users = self._table.read().filter(col("seq").isNull() | ~is_deleted())
        return users.select(*USER_FIELDS, col("seq").alias("last_seq"))


def start_replica(
    job: StreamJob, accounts: DataFrame, user_events: DataFrame
) -> UserReplica:
    """Seed a replica from ``accounts`` and keep it up to date from the user event stream."""
    replica = UserReplica(job.spark, job.output)
    replica.seed(accounts)
    records = user_events.filter(col("user_id").isNotNull()).select(
        _REPLICA_SCHEMA.names
    )
    job.each_batch("replica", records, replica.merge)
    return replica


def resolve_user_table(location: str) -> TableTarget:
    """Return the database's ``users`` table for a JDBC URL, or a snapshot table for a path."""
    if location.startswith("jdbc:"):
        return JdbcTable(
            location, "users", split_by=SERVICE_COLUMN_NAMES["created_timestamp"]
        )
    return SnapshotTable(location)


def store_users(accounts: DataFrame, target: TableTarget) -> None:
    """Overwrite a database table or directory with ``accounts``, using the service's column names."""
    target.replace(
        accounts.select(*USER_FIELDS).withColumnsRenamed(SERVICE_COLUMN_NAMES)
    )


def load_users(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Load the user table written by ``store_users``."""
    return target.load(spark, SERVICE_TABLE_SCHEMA)
