"""User activity: an interval join of logins and user records on ``user_id``.

Users are treated as an event stream, not a table. A login matches every user record in the join
window, regardless of status, and has no match if the user has no record in that window.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from latchwork.enrichment.profiles import with_risk, with_risk_as_of
from latchwork.functions.logins import has_user_id, is_failure
from latchwork.functions.time import ONE_MICROSECOND, min_timestamp, shift_timestamp
from latchwork.functions.values import is_above
from latchwork.operators.joins import (
    SaltSchedule,
    ValidityInterval,
    count_active_events,
    interval_join,
)
from latchwork.rules import CORPORATE_DEVICE, HIGH_RISK, JOIN_WINDOW, SALARY_LIMIT
from latchwork.schemas import DOUBLE, LONG, STRING, TIMESTAMP, layout

ACTIVITY_FIELDS = {
    "user_id": STRING,
    "login_id": STRING,
    "login_status": STRING,
    "device": STRING,
    "country": STRING,
    "salary": DOUBLE,
    "risk_level": STRING,
}
ACTIVITY_SCHEMA = layout(
    login_seq=LONG, user_seq=LONG, event_time=TIMESTAMP, **ACTIVITY_FIELDS
)


def is_suspect_login() -> Column:
    """Login-side predicate of the high-risk rule: a failure on a non-null, non-corporate device."""
    return is_failure() & (col("device") != CORPORATE_DEVICE)


def is_high_risk(salary_limit: float = SALARY_LIMIT) -> Column:
    """Match suspect logins above ``salary_limit`` in high-risk countries. Null and NaN never match."""
    return (
        is_suspect_login() & is_above("salary", salary_limit) & _is_high_risk_country()
    )


def join_logins_to_users(
    logins: DataFrame,
    users: DataFrame,
    join_window: timedelta = JOIN_WINDOW,
    lanes: SaltSchedule | None = None,
) -> DataFrame:
    """Join logins to user records at most ``join_window`` apart, in batch or streaming mode.

    Each side's ``seq`` and ``event_time`` are renamed to ``login_seq``, ``login_at``, ``user_seq``
    and ``user_at``; the output ``event_time`` is the later of the two timestamps. Other column
    names must not collide.
    """
    joined_df = interval_join(
        logins.withColumnsRenamed({"seq": "login_seq", "event_time": "login_at"}),
        users.withColumnsRenamed({"seq": "user_seq", "event_time": "user_at"}),
        "user_id",
        "login_at",
        "user_at",
        join_window,
        lanes,
        spread_by="login_seq",
    )
    return joined_df.withColumn("event_time", greatest("login_at", "user_at"))


def select_login_columns(logins: DataFrame) -> DataFrame:
    """Select the login columns used in the activity join."""
    return logins.select(
        "seq", "event_time", "user_id", "login_id", "login_status", "device"
    )


def select_user_columns(users: DataFrame) -> DataFrame:
    """Select the user columns used in the activity join."""
    return users.select("seq", "event_time", "user_id", "country", "salary")


def build_user_activity(
    logins: DataFrame, users: DataFrame, risk_events: DataFrame
) -> DataFrame:
    """Join logins to user records and current country risk, dropping countries with no risk row."""
    joined_df = join_logins_to_users(
        select_login_columns(logins), with_risk(select_user_columns(users), risk_events)
    )
    return joined_df.select(ACTIVITY_SCHEMA.names)


def build_high_risk_activity(
    logins: DataFrame,
    users: DataFrame,
    risk_events: DataFrame,
    salary_limit: float = SALARY_LIMIT,
) -> DataFrame:
    """Filter activity by the high-risk rule. Spark pushes each predicate down below the joins."""
    return build_user_activity(logins, users, risk_events).filter(
        is_high_risk(salary_limit)
    )


def build_high_risk_activity_as_of(
    logins: DataFrame,
    users: DataFrame,
    risk_events: DataFrame,
    salary_limit: float = SALARY_LIMIT,
) -> DataFrame:
    """Return high-risk activity using country risk as of each joined row's event time."""
    joined_df = join_logins_to_users(
        select_login_columns(logins).filter(is_suspect_login()),
        select_user_columns(users).filter(is_above("salary", salary_limit)),
    )
    enriched_df = with_risk_as_of(joined_df, risk_events, row_id="login_seq")
    return enriched_df.filter(_is_high_risk_country()).select(ACTIVITY_SCHEMA.names)


def high_risk_logins(
    logins: DataFrame,
    users: DataFrame,
    risk_events: DataFrame,
    salary_limit: float = SALARY_LIMIT,
) -> DataFrame:
    """Return one row per login with high-risk activity, without computing the full interval join."""
    suspect_logins = logins.filter(is_suspect_login() & has_user_id()).select(
        "seq", "event_time", "user_id"
    )
    high_risk_users = with_risk(select_user_columns(users), risk_events).filter(
        is_above("salary", salary_limit) & _is_high_risk_country()
    )
    counts_df = count_active_events(
        suspect_logins,
        high_risk_users,
        ["user_id"],
        {"partners": _get_join_time_range()},
    )
    return counts_df.filter(col("partners") > 0).drop("partners")


def find_unmatched_logins(
    logins: DataFrame, users: DataFrame, risk_events: DataFrame
) -> DataFrame:
    """Return logins that produce no activity rows, with the first applicable ``reason``."""
    flagged_risk_events = risk_events.withColumn("is_rated", lit(True))
    intervals = {
        "records": ValidityInterval(min_timestamp()),
        "partners": _get_join_time_range(),
        "rated_partners": _get_join_time_range(only=col("is_rated")),
    }
    columns = ["seq", "login_id", "user_id", "event_time"]
    enriched_users = with_risk(select_user_columns(users), flagged_risk_events, "left")
    counts_df = count_active_events(
        logins.select(columns), enriched_users, ["user_id"], intervals
    )
    reason = (
        when(~has_user_id(), "no_user_id")
        .when(col("records") == 0, "unknown_user")
        .when(col("partners") == 0, "outside_hour")
        .otherwise("unknown_country")
    )
    return counts_df.filter(col("rated_partners") == 0).select(
        *columns, reason.alias("reason")
    )


def _is_high_risk_country() -> Column:
    return col("risk_level") == HIGH_RISK


def _get_join_time_range(only: Column | None = None) -> ValidityInterval:
    """Return the range of login event times that a user record can join to."""
    start = shift_timestamp("event_time", -JOIN_WINDOW)
    end = shift_timestamp("event_time", JOIN_WINDOW + ONE_MICROSECOND)
    return ValidityInterval(start if only is None else when(only, start), end)
