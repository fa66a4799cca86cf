"""Entry points that run the user table jobs against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from latchwork.operators.validation import validate_and_write
from latchwork.plans.scratch import scratch_folder
from latchwork.schemas import USER_FIELDS
from latchwork.sources.relational import SnapshotTable
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.users import bulk, commands, feeds, records, replica, service


def command_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each command's outcome: ``ok`` or the reason it was rejected."""
    applied = commands.apply_commands(*_load_accounts_and_commands(spark, sf_dir))
    return applied.select("seq", "op", col("sent_user_id").alias("user_id"), "outcome")


def count_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users before and after applying the command log."""
    return commands.compute_user_counts(*_load_accounts_and_commands(spark, sf_dir))


def insert_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all CREATE commands in bulk and return the persisted table."""
    result = bulk.insert(*_load_accounts_and_commands(spark, sf_dir))
    return result.store(scratch_folder(spark, "insert"))


def patch_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all UPDATE commands in bulk and return the persisted table."""
    result = bulk.patch(*_load_accounts_and_commands(spark, sf_dir))
    return result.store(scratch_folder(spark, "patch"))


def delete_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all DELETE commands in bulk and return the persisted table."""
    result = bulk.delete(*_load_accounts_and_commands(spark, sf_dir))
    return result.store(scratch_folder(spark, "delete"))


def lookup_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the result of each logged user lookup request."""
    tables = Tables(spark, sf_dir)
    requests = tables.read("user_lookups").filter(col("endpoint") == "user")
    return bulk.fetch_users(
        tables.read("user_accounts"),
        requests.select("request_id", "user_id").distinct(),
    )


def user_change_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the command log, then publish and return a change event per accepted command."""
    path = scratch_folder(spark, "changes")
    return service.publish_changes(
        *_load_accounts_and_commands(spark, sf_dir), path
    ).events.read()


def maintain_user_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the command stream and return the persisted user table."""
    tables = Tables(spark, sf_dir)
    with StreamJob.in_scratch(spark, "user-table") as job:
        store = service.start_user_table(
            job, tables.read("user_accounts"), tables.stream("user_commands")
        )
    return store.table.read()


def user_lifecycle_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the command stream and return the change events enriched with department data."""
    with StreamJob.in_scratch(spark, "lifecycle") as job:
        _, enriched = feeds.start_lifecycle(job, Tables(spark, sf_dir))
    return enriched.read()


def merge_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the persisted union of the user event log and the republished accounts table."""
    with StreamJob.in_scratch(spark, "merged-users") as job:
        merged = feeds.start_merged_users(job, Tables(spark, sf_dir))
    return merged.read()


def merge_user_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the user event stream into the replica and return the persisted result."""
    tables = Tables(spark, sf_dir)
    with StreamJob.in_scratch(spark, "replica") as job:
        user_replica = replica.start_replica(
            job, tables.read("user_accounts"), tables.stream("user_events")
        )
    return user_replica.read()


def store_user_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the user table with the service's column names and read it back."""
    target = SnapshotTable(scratch_folder(spark, "users"))
    replica.store_users(Tables(spark, sf_dir).read("user_accounts"), target)
    return replica.load_users(spark, target)


def validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid and incomplete user records separately and return each validation result."""
    user_events = Tables(spark, sf_dir).read("user_events")
    valid, rejected = validate_and_write(
        user_events, USER_FIELDS, scratch_folder(spark, "validation")
    )
    return valid.unionByName(rejected, allowMissingColumns=True).select(
        "seq",
        "user_id",
        col("missing_fields").isNull().alias("is_valid"),
        coalesce("missing_fields", lit("")).alias("missing_fields"),
    )


def user_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's versions with their validity intervals (SCD Type 2)."""
    return records.version_history(Tables(spark, sf_dir).read("user_events"))


def reconcile_user_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the users that differ between the accounts table and the user event log."""
    tables = Tables(spark, sf_dir)
    return records.find_mismatches(
        tables.read("user_accounts"), tables.read("user_events")
    )


def department_payroll(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each department's current payroll with its budget."""
    tables = Tables(spark, sf_dir)
    return records.payroll(tables.read("user_events"), tables.read("department_events"))


def approx_salary_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate salary percentiles per country, for evaluating the high-risk salary threshold."""
    return records.estimate_salary_quantiles(Tables(spark, sf_dir).read("user_events"))


def _load_accounts_and_commands(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, input_dir)
    return tables.read("user_accounts"), tables.read("user_commands")
