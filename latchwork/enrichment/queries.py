"""Enrichment queries that run against a directory of tables.

Streaming queries process all input with unbounded lateness and return their persisted output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from latchwork.enrichment import activity, live, profiles, raw_topics
from latchwork.enrichment.derived_topics import start_derived_topics
from latchwork.enrichment.risk_as_of import start_risk_as_of
from latchwork.operators.union import union_all
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob

ACTIVITY_INPUTS = ("login_events", "user_events", "country_risk_events")


def user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the activity stream from the full history, without streaming join state."""
    return activity.build_user_activity(
        *map(Tables(spark, sf_dir).read, ACTIVITY_INPUTS)
    )


def filtered_user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failed logins from non-corporate devices by high-salary users in high-risk countries."""
    return activity.build_high_risk_activity(
        *map(Tables(spark, sf_dir).read, ACTIVITY_INPUTS)
    )


def filtered_activity_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return historical high-risk activity using point-in-time rather than current country risk."""
    return activity.build_high_risk_activity_as_of(
        *map(Tables(spark, sf_dir).read, ACTIVITY_INPUTS)
    )


def unmatched_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return logins that produce no activity and so bypass the high-risk rule, with the reason."""
    return activity.find_unmatched_logins(
        *map(Tables(spark, sf_dir).read, ACTIVITY_INPUTS)
    )


def interval_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join logins to user records within one hour, and add the time difference as ``gap_ms``."""
    tables = Tables(spark, sf_dir)
    common_columns = ["seq", "event_time", "user_id"]
    joined_df = activity.join_logins_to_users(
        tables.read("login_events").select(*common_columns, "login_id"),
        tables.read("user_events").select(
            *common_columns, col("status").alias("user_status")
        ),
    )
    gap_ms = (unix_millis("login_at") - unix_millis("user_at")).alias("gap_ms")
    return joined_df.select(
        "login_seq",
        "user_seq",
        "user_id",
        "login_id",
        "user_status",
        "event_time",
        gap_ms,
    )


def user_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join all historical user records to their current department."""
    tables = Tables(spark, sf_dir)
    users = tables.read("user_events").select(*live.USER_COLUMNS)
    return profiles.with_department(users, tables.read("department_events"))


def user_department_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join user records to their current department's name and budget."""
    tables = Tables(spark, sf_dir)
    users = tables.read("user_events")
    departments = tables.read("department_events")
    return profiles.with_department(users, departments, "inner").select(
        "seq", "name", "salary", "department_name", "department_budget"
    )


def user_country_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join user records to their country's current risk level."""
    tables = Tables(spark, sf_dir)
    enriched_df = profiles.with_risk(
        tables.read("user_events"), tables.read("country_risk_events")
    )
    return enriched_df.select("seq", "name", "country", "salary", "risk_level")


def lookup_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each user record to its department as of the record's event time."""
    tables = Tables(spark, sf_dir)
    users = tables.read("user_events").select(
        "seq", "event_time", "user_id", "department_id"
    )
    return profiles.with_department_as_of(users, tables.read("department_events"))


def classify_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each user record using the static list of high-risk countries."""
    users = Tables(spark, sf_dir).read("user_events")
    return profiles.with_listed_risk(users.select("seq", "user_id", "country"))


def user_department_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stream that joins user records to departments and return its output."""
    with StreamJob.in_scratch(spark, "departments") as job:
        department_log = live.start_departments(job, Tables(spark, sf_dir))
    return department_log.read()


def user_activity_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stream that joins logins to user records and country risk, and return its output."""
    with StreamJob.in_scratch(spark, "activity") as job:
        activity_log = live.start_activity(job, Tables(spark, sf_dir))
    return activity_log.read()


def stream_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all three enrichment streams and return the high-risk output."""
    with StreamJob.in_scratch(spark, "enrichment") as job:
        streams = live.start_enrichment(job, Tables(spark, sf_dir))
    return streams.high_risk.read()


def stream_lookup_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming as-of join of user records to country risk and return its output."""
    with StreamJob.in_scratch(spark, "risk-as-of") as job:
        risk_join = start_risk_as_of(job, Tables(spark, sf_dir), patience=None)
        risk_join.flush()
    return risk_join.rated.read()


def publish_derived_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the department and activity streams as Avro topics and return their messages."""
    with StreamJob.in_scratch(spark, "derived-topics") as job:
        topics = start_derived_topics(job, Tables(spark, sf_dir))
    messages = union_all(topic.read() for topic in topics)
    return messages.withColumn("payload_hex", F.hex("payload")).drop("payload")


def raw_topic_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the high-risk enrichment on the raw topics and return the decoded output topic."""
    with StreamJob.in_scratch(spark, "raw-enrichment") as job:
        enrichment = raw_topics.start_raw_enrichment(job, Tables(spark, sf_dir))
    return enrichment.read()
