"""Predicates for filtering login events."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from latchwork.rules import FAILED, SUCCESS


def is_failure() -> Column:
    """Return true only for the exact failure code; ``failed`` and ``MFA_FAILED`` do not match."""
    return col("login_status") == FAILED


def is_successful_login() -> Column:
    """Return true only for the exact success code."""
    return col("login_status") == SUCCESS


def has_user_id() -> Column:
    """Return true where ``user_id`` is not null."""
    return col("user_id").isNotNull()
