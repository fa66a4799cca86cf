"""Bulk inserts, updates, deletes and lookups on the user table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when, zeroifnull

from latchwork.operators.changelog import earliest_by_key
from latchwork.operators.joins import lookup
from latchwork.schemas import USER_FIELDS
from latchwork.sources.relational import SnapshotTable
from latchwork.users.commands import (
    CREATE,
    DELETE,
    DUPLICATE,
    INVALID,
    NOT_FOUND,
    UPDATE,
    is_complete,
    is_op,
    new_salary,
    with_create_defaults,
)


class BulkResult(NamedTuple):
    """The table after a bulk operation, and the rejected commands with their ``outcome``."""

    table: DataFrame
    rejected: DataFrame

    def store(self, path: str) -> DataFrame:
        """Overwrite ``path/rejected`` and ``path/users``, then return the reloaded user table."""
        SnapshotTable(f"{path}/rejected").replace(self.rejected)
        users = SnapshotTable(f"{path}/users")
        users.replace(self.table)
        return users.load(self.table.sparkSession, self.table.schema)


def insert(accounts: DataFrame, commands: DataFrame) -> BulkResult:
    """Insert users from CREATE commands, keeping the first valid command for each new ID.

    ``create_seq`` is the ``seq`` of the command that created the user, or null for existing users.
    """
    creates = commands.filter(is_op(CREATE))
    valid_creates = with_create_defaults(creates.filter(is_complete()))
    candidates = valid_creates.select(*USER_FIELDS, col("seq").alias("create_seq"))
    deduplicated = earliest_by_key(candidates, ["user_id"], ["create_seq"])
    inserted = deduplicated.join(accounts, "user_id", "left_anti")
    rejected = creates.join(
        inserted.select(col("create_seq").alias("seq")), "seq", "left_anti"
    )
    return BulkResult(
        accounts.unionByName(inserted, allowMissingColumns=True),
        rejected.withColumn(
            "outcome", when(is_complete(), DUPLICATE).otherwise(INVALID)
        ),
    )


def patch(accounts: DataFrame, commands: DataFrame) -> BulkResult:
    """Apply UPDATE commands to names and salaries only; ``updates`` is the count per user."""
    updates = commands.filter(is_op(UPDATE))
    net_updates = updates.groupBy("user_id").agg(
        _last_non_null(col("name")).alias("_name"),
        _last_non_null(new_salary()).alias("_salary"),
        count("*").alias("_updates"),
    )
    patched = accounts.join(net_updates, "user_id", "left").withColumns(
        {
            "name": coalesce("_name", "name"),
            "salary": coalesce("_salary", "salary"),
            "updates": zeroifnull("_updates"),
        }
    )
    return BulkResult(
        patched.drop("_name", "_salary", "_updates"),
        _reject_unknown_users(accounts, updates),
    )


def delete(accounts: DataFrame, commands: DataFrame) -> BulkResult:
    """Remove the users targeted by DELETE commands."""
    deletes = commands.filter(is_op(DELETE))
    remaining = accounts.join(
        deletes.select("user_id").distinct(), "user_id", "left_anti"
    )
    return BulkResult(remaining, _reject_unknown_users(accounts, deletes))


def fetch_users(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join requests to accounts on ``user_id`` and add an ``is_found`` flag."""
    flagged_accounts = accounts.select(lit(True).alias("is_found"), *accounts.columns)
    joined = lookup(
        requests, flagged_accounts, ["user_id"], "left", spread_by="request_id"
    )
    return joined.fillna({"is_found": False})


def _last_non_null(value: Column) -> Column:
    return max_by(value, when(value.isNotNull(), col("seq")))


def _reject_unknown_users(accounts: DataFrame, commands: DataFrame) -> DataFrame:
    existing_ids = accounts.select("user_id")
    unmatched = lookup(
        commands, existing_ids, ["user_id"], "left_anti", spread_by="seq"
    )
    return unmatched.withColumn("outcome", lit(NOT_FOUND))
