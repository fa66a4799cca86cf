"""Batch commands over stored data. The CLI displays or saves any DataFrame a command returns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from latchwork.adhoc import select as adhoc
from latchwork.catalog import get_all_queries
from latchwork.enrichment.activity import build_high_risk_activity
from latchwork.enrichment.queries import ACTIVITY_INPUTS
from latchwork.fraud import bursts, live
from latchwork.learning.fraud_model import train_and_score
from latchwork.logins.archive import LoginArchive
from latchwork.logins.estimates import ActiveUserSketches
from latchwork.logins.json_lines import write_export
from latchwork.operators.validation import validate_and_write
from latchwork.rules import BurstRule
from latchwork.schemas import USER_ACCOUNTS_SCHEMA
from latchwork.sources.registry import SchemaRegistry
from latchwork.sources.tables import Tables, read_events
from latchwork.synthetic import population
from latchwork.synthetic.workload import write_workload
from latchwork.topics import formats, publishing
from latchwork.topics.backlog import compute_hourly_backlog
from latchwork.users import bulk, replica, service


def query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a built-in query over a directory of Parquet tables."""
    return get_all_queries()[name](spark, folder)


def select(tables: Tables, statement: str) -> DataFrame:
    """Run a SELECT over the streams and tables."""
    return adhoc.select(tables, statement)


def high_risk(tables: Tables, salary_limit: float) -> DataFrame:
    """Find high-risk activity in historical data."""
    return build_high_risk_activity(*map(tables.read, ACTIVITY_INPUTS), salary_limit)


def alerts(tables: Tables, window: timedelta, threshold: int) -> DataFrame:
    """Detect bursts of failed logins in historical data."""
    return bursts.alerts(tables.read("login_events"), BurstRule(window, threshold))


def failure_totals(spark: SparkSession, counts: str, user_ids: list[str]) -> DataFrame:
    """Look up users' failed login totals in the output of a 'stream-counts' job."""
    users = spark.createDataFrame(
        [(user_id,) for user_id in user_ids], "user_id string"
    )
    return live.failure_totals(live.get_count_table(spark, counts), users)


def open_windows(spark: SparkSession, progress: str) -> DataFrame:
    """Read the counts that a 'stream-counts' job still holds."""
    return live.open_windows(spark, progress)


def active_users(tables: Tables, output: str) -> DataFrame:
    """Add logins to the stored daily sketches and report active users."""
    sketches = ActiveUserSketches(tables.spark, output)
    sketches.add(tables.read("login_events"))
    return sketches.report()


def archive(tables: Tables, output: str) -> None:
    """Archive logins, overwriting the days present in the input."""
    LoginArchive(tables.spark, output).load(tables.read("login_events"))


def export_logins(tables: Tables, output: str) -> None:
    """Export logins as JSON lines."""
    write_export(tables.read("login_events"), output)


def validate_users(tables: Tables, output: str) -> None:
    """Validate user records and write complete and incomplete records separately."""
    validate_and_write(tables.read("user_events"), USER_ACCOUNTS_SCHEMA.names, output)


def bulk_change(tables: Tables, op: str, output: str) -> None:
    """Apply all commands of one operation type to the user table."""
    apply_operation = {
        "insert": bulk.insert,
        "patch": bulk.patch,
        "delete": bulk.delete,
    }[op]
    apply_operation(tables.read("user_accounts"), tables.read("user_commands")).store(
        output
    )


def store_users(tables: Tables, target: str) -> None:
    """Overwrite the user table in a database or directory."""
    replica.store_users(
        tables.read("user_accounts"), replica.resolve_user_table(target)
    )


def publish_changes(tables: Tables, output: str) -> None:
    """Apply new commands and publish their change events."""
    service.publish_changes(
        tables.read("user_accounts"), tables.read("user_commands"), output
    )


def publish_topic(tables: Tables, log: str, partitions: int, output: str) -> None:
    """Write logins, user records or a changelog as Avro messages to the topic's directory."""
    topic_format = formats.TABLE_FORMATS[log]
    publishing.publish(
        tables.read(log), topic_format, f"{output}/{topic_format.topic}", partitions
    )


def backlog(tables: Tables) -> DataFrame:
    """Report the hourly message backlog for each partition."""
    return compute_hourly_backlog(tables.read("topic_deliveries"))


def migrate_topic(tables: Tables, topic: str, output: str) -> None:
    """Migrate a topic to its latest registered schema."""
    registry = SchemaRegistry.load(tables.read("schema_versions"), [topic])
    latest_schema = registry.newest(topic)
    messages = tables.read("topic_messages")
    publishing.migrate(
        messages, registry, topic, latest_schema.schema_id, latest_schema.record, output
    )


def dump_topics(tables: Tables, output: str) -> None:
    """Dump the encoded topics as JSON lines."""
    registry = SchemaRegistry.load(tables.read("schema_versions"))
    publishing.dump_json(tables.read("topic_messages"), registry, output)


def train_model(tables: Tables, output: str) -> None:
    """Train the fraud model and save it with its scores and evaluation metrics."""
    train_and_score(tables.read("login_events"), tables.read("login_reviews"), output)


def make_users(spark: SparkSession, count: int, seed: int, output: str) -> None:
    """Write a table of synthetic users."""
    population.make_users(spark, count, seed).write.parquet(output)


def make_logins(spark: SparkSession, users: str, seed: int, output: str) -> None:
    """Write a table of synthetic logins for the given users."""
    population.make_logins(
        read_events(spark, users, USER_ACCOUNTS_SCHEMA), seed
    ).write.parquet(output)


def make_workload(spark: SparkSession, count: int, seed: int, output: str) -> None:
    """Write synthetic tables for load testing enrichment and fraud detection."""
    write_workload(spark, output, count, seed)


COMMANDS = (
    query,
    select,
    high_risk,
    alerts,
    failure_totals,
    open_windows,
    active_users,
    archive,
    export_logins,
    validate_users,
    bulk_change,
    store_users,
    publish_changes,
    publish_topic,
    backlog,
    migrate_topic,
    dump_topics,
    train_model,
    make_users,
    make_logins,
    make_workload,
)
