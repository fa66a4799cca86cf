"""Apply an ordered log of CREATE, UPDATE and DELETE commands without iterating over rows.

Whether a user exists before a command depends only on the last well-formed CREATE or DELETE before
it, even if that one was rejected: the user always exists after a CREATE and never after a DELETE.
One scan therefore determines every outcome, and a second forward-fills the accepted values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    unix_millis,
    when,
)

from latchwork.functions.values import is_above, deterministic_uuid
from latchwork.operators.changelog import latest_by_key
from latchwork.operators.timeline import (
    TimelineScan,
    Timeline,
    forward_fill,
    previous_non_null,
)
from latchwork.operators.validation import missing_fields
from latchwork.rules import DELETED
from latchwork.schemas import LOG_POSITION_FIELDS, STRING, USER_FIELDS, layout

CREATE = "CREATE"
UPDATE = "UPDATE"
DELETE = "DELETE"
OK = "ok"
INVALID = "invalid"
DUPLICATE = "duplicate"
NOT_FOUND = "not_found"

# The user ID and salary are optional: if omitted, the ID is generated and the salary defaults to 0.
REQUIRED_CREATE_FIELDS = ("name", "email", "country", "department_id", "status")

CHANGE_EVENT_SCHEMA = layout(**LOG_POSITION_FIELDS, op=STRING, **USER_FIELDS)

_IMMUTABLE_FIELDS = ("email", "country", "department_id", "status", "created_timestamp")


def is_op(op: str) -> Column:
    """Return true for commands with the given operation type."""
    return col("op") == op


def is_complete() -> Column:
    """Return true for commands that have all the fields required for a CREATE."""
    return missing_fields(REQUIRED_CREATE_FIELDS) == ""


def new_salary() -> Column:
    """Return the salary set by an UPDATE if it is positive, otherwise null (no change)."""
    return when(is_above("salary", 0), col("salary"))


def with_create_defaults(commands: DataFrame) -> DataFrame:
    """Fill in the service's defaults for CREATE commands, keeping the original ID in ``sent_user_id``.

    IDs and timestamps are derived from the command, so replaying a log produces the same users.
    """
    generated_id = when(is_op(CREATE), deterministic_uuid(col("seq").cast("string")))
    return commands.withColumns(
        {
            "sent_user_id": col("user_id"),
            "user_id": coalesce("user_id", generated_id),
            "salary": coalesce("salary", when(is_op(CREATE), 0.0)),
            "created_timestamp": unix_millis("event_time"),
        }
    )


def apply_commands(accounts: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply ``commands`` in ``seq`` order to ``accounts``.

    Returns each command with its ``outcome``. For accepted commands, the ``user`` struct holds the
    user's state after the command, or the state just before it for a DELETE.
    """
    requests = with_create_defaults(commands).withColumns(
        {"_phase": lit(1), "_creates": is_op(CREATE) & is_complete()}
    )
    existing = accounts.select(*USER_FIELDS).withColumns(
        {"seq": lit(0), "op": lit(CREATE), "_phase": lit(0), "_creates": lit(True)}
    )
    timeline = Timeline(requests, ["user_id"], ["_phase", "seq"])
    log = requests.unionByName(existing, allowMissingColumns=True)
    applied = timeline.chain(
        log, lambda df, scan: _with_user_state(_with_outcome(df, scan), scan)
    )
    return applied.filter(col("_phase") == 1).select(
        *commands.columns, "sent_user_id", "outcome", "user"
    )


def change_events(applied_commands: DataFrame) -> DataFrame:
    """Return a change event with the full user record for each accepted command.

    A DELETE produces a soft-delete record rather than a tombstone: it keeps the last values, with
    ``status`` set to deleted and ``created_timestamp`` set to the deletion time.
    """
    events = applied_commands.filter(col("outcome") == OK).select(
        *LOG_POSITION_FIELDS, "op", "user.*"
    )
    delete_overrides = {
        "status": lit(DELETED),
        "created_timestamp": unix_millis("event_time"),
    }
    return events.withColumns(
        {
            name: when(is_op(DELETE), value).otherwise(col(name))
            for name, value in delete_overrides.items()
        }
    )


def compute_net_changes(events: DataFrame) -> DataFrame:
    """Compact change events to the latest record per user, flagging deletes with ``tombstone``."""
    latest = latest_by_key(events, ["user_id"], ["seq"])
    return latest.select(*USER_FIELDS, is_op(DELETE).alias("tombstone"))


def compute_user_counts(accounts: DataFrame, commands: DataFrame) -> DataFrame:
    """Return a single row with the initial, created, deleted and final user counts."""
    accepted = (
        apply_commands(accounts, commands).filter(col("outcome") == OK).select("op")
    )
    combined = accepted.unionByName(
        accounts.select(lit(None).cast("string").alias("op"))
    )
    counts = combined.agg(
        count_if(col("op").isNull()).alias("users_before"),
        count_if(is_op(CREATE)).alias("created"),
        count_if(is_op(DELETE)).alias("deleted"),
    )
    final_count = col("users_before") + col("created") - col("deleted")
    return counts.withColumn("user_count", final_count)


def _with_outcome(log: DataFrame, scan: TimelineScan) -> DataFrame:
    exists_after = when(col("_creates"), True).when(is_op(DELETE), False)
    exists_before = coalesce("_exists", lit(False))
    outcome = (
        when(col("_creates"), when(exists_before, DUPLICATE).otherwise(OK))
        .when(
            is_op(UPDATE) | is_op(DELETE), when(exists_before, OK).otherwise(NOT_FOUND)
        )
        .otherwise(INVALID)
    )
    return scan(log, _exists=previous_non_null(exists_after)).withColumn(
        "outcome", outcome
    )


def _with_user_state(log: DataFrame, scan: TimelineScan) -> DataFrame:
    """Forward-fill user state, wrapping values in structs to distinguish null from unset."""
    is_created = is_op(CREATE) & (col("outcome") == OK)
    is_updated = is_op(UPDATE) & (col("outcome") == OK)
    sets_name = is_created | (is_updated & col("name").isNotNull())
    sets_salary = is_created | (is_updated & new_salary().isNotNull())
    filled = scan(
        log,
        _fixed=forward_fill(when(is_created, struct(*_IMMUTABLE_FIELDS))),
        _name=forward_fill(when(sets_name, struct("name"))),
        _salary=forward_fill(when(sets_salary, struct("salary"))),
    )
    source_columns = {
        "user_id": "user_id",
        "name": "_name.name",
        "salary": "_salary.salary",
    }
    fields = (
        col(source_columns.get(name, f"_fixed.{name}")).alias(name)
        for name in USER_FIELDS
    )
    return filled.withColumn("user", struct(*fields))
