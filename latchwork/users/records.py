"""Derive current user state and version history from the user event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from latchwork.functions.sketches import approx_quantiles
from latchwork.functions.values import is_above, concat_matching_names, nan_to_null
from latchwork.operators.changelog import materialize_changelog, latest_by_key
from latchwork.operators.timeline import (
    TimelineScan,
    Timeline,
    next_non_null,
    previous_non_null,
    running_sum,
)
from latchwork.rules import DELETED, SALARY_LIMIT
from latchwork.schemas import LOG_POSITION_FIELDS, USER_FIELDS

PROFILE_FIELDS = ("name", "email", "country", "department_id", "salary", "status")


def is_deleted() -> Column:
    """Return true for records that mark the user as deleted. The result is never null."""
    return col("status").eqNullSafe(DELETED)


def get_latest_records(user_events: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` from each user's latest record, ordered by ``event_time`` and then ``seq``."""
    records = user_events.filter(col("user_id").isNotNull())
    return latest_by_key(
        records.select(*LOG_POSITION_FIELDS, "user_id", *fields),
        ["user_id"],
        ["event_time", "seq"],
    )


def version_history(user_events: DataFrame) -> DataFrame:
    """Build SCD Type 2 user history, valid from ``valid_from`` to ``valid_to`` (exclusive).

    Timestamp ties are resolved by the highest ``seq``, and unchanged records are skipped. A delete
    closes the current version without opening a new one.
    """
    records = user_events.filter(col("user_id").isNotNull()).select(
        "user_id",
        "seq",
        unix_micros("event_time").alias("instant"),
        struct(*PROFILE_FIELDS).alias("profile"),
        (~is_deleted()).alias("is_live"),
    )
    return Timeline(records, ["user_id"], ["instant", "seq"]).chain(
        records, _build_version_history
    )


def _build_version_history(records: DataFrame, scan: TimelineScan) -> DataFrame:
    event_micros = col("instant")
    profile = col("profile")
    with_next_time = scan(records, following=next_non_null(event_micros))
    deduplicated = with_next_time.filter(~event_micros.eqNullSafe(col("following")))
    with_previous_profile = scan(deduplicated, before=previous_non_null(profile))
    changes = with_previous_profile.filter(~profile.eqNullSafe(col("before"))).drop(
        "before"
    )
    versions = scan(
        changes,
        version=running_sum(col("is_live").cast("int")),
        until=next_non_null(event_micros),
    )
    return versions.filter("is_live").select(
        "user_id",
        col("version").cast("int"),
        timestamp_micros(event_micros).alias("valid_from"),
        timestamp_micros("until").alias("valid_to"),
        "profile.*",
    )


def find_mismatches(accounts: DataFrame, user_events: DataFrame) -> DataFrame:
    """Reconcile the table with the event log and return mismatched users with their ``issue`` type."""
    compared_fields = [name for name in USER_FIELDS if name != "user_id"]
    stored = accounts.select("user_id", struct(*compared_fields).alias("stored"))
    latest_events = get_latest_records(user_events, *compared_fields)
    differing_fields = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("stored")[name]) for name in compared_fields}
    )
    in_table = col("stored").isNotNull()
    issue = (
        when(col("seq").isNull(), "missing_in_stream")
        .when(is_deleted(), when(in_table, "deleted_in_stream"))
        .when(~in_table, "missing_in_table")
        .when(differing_fields != "", "differs")
    )
    joined = stored.join(latest_events, "user_id", "full").withColumn("issue", issue)
    return joined.filter(col("issue").isNotNull()).select(
        "user_id",
        "issue",
        when(col("issue") == "differs", differing_fields).alias("differing_fields"),
    )


def payroll(user_events: DataFrame, department_events: DataFrame) -> DataFrame:
    """Compute headcount, payroll and budget share per department from each user's latest record."""
    totals = (
        get_latest_records(user_events, "department_id", "salary", "status")
        .filter(~is_deleted() & col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            count("*").alias("headcount"), F.sum(nan_to_null("salary")).alias("payroll")
        )
    )
    return (
        materialize_changelog(department_events, "department_id")
        .join(totals, "department_id", "full")
        .withColumns({name: zeroifnull(name) for name in ("headcount", "payroll")})
        .withColumn("budget_share", try_divide("payroll", "department_budget"))
    )


def estimate_salary_quantiles(
    user_events: DataFrame, salary_limit: float = SALARY_LIMIT
) -> DataFrame:
    """Estimate current salary percentiles per country and count the users above ``salary_limit``."""
    current_salaries = get_latest_records(
        user_events, "country", "salary", "status"
    ).filter(
        ~is_deleted() & col("country").isNotNull() & nan_to_null("salary").isNotNull()
    )
    return current_salaries.groupBy("country").agg(
        count("*").alias("users"),
        count_if(is_above("salary", salary_limit)).alias("above_limit"),
        *approx_quantiles("salary", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )
