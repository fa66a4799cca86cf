"""One-off batch queries over a snapshot of the streams and tables."""

from pyspark.sql import DataFrame

from latchwork.adhoc.statements import DEFAULT_LIMIT, KEYED_TABLES, Statement
from latchwork.enrichment.activity import is_high_risk, build_user_activity
from latchwork.enrichment.live import USER_COLUMNS
from latchwork.enrichment.profiles import with_department
from latchwork.operators.changelog import materialize_changelog
from latchwork.plans.broadcast import broadcast_if_small
from latchwork.schemas import USER_STREAM
from latchwork.sources.tables import Tables


def select(tables: Tables, text: str, default_limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Run a read-only query over the five streams and two tables.

    ``default_limit`` applies unless the query has its own LIMIT clause.
    """
    statement = Statement(tables.spark, text)
    result = statement.over(
        {name: _read_snapshot(tables, name) for name in statement.names}
    )
    return result if statement.has_limit() else result.limit(default_limit)


def _read_snapshot(tables: Tables, name: str) -> DataFrame:
    """Read the current contents of a stream or table as a batch DataFrame."""
    if name in KEYED_TABLES:
        changelog, key = KEYED_TABLES[name]
        return broadcast_if_small(materialize_changelog(tables.read(changelog), key))
    if name == "login_stream":
        return tables.read("login_events")
    users = tables.read("user_events", USER_STREAM)
    if name == "user_stream":
        return users
    if name == "user_department_stream":
        return with_department(
            users.select(*USER_COLUMNS), tables.read("department_events")
        )
    activity = build_user_activity(
        tables.read("login_events"), users, tables.read("country_risk_events")
    )
    return (
        activity if name == "user_activity_stream" else activity.filter(is_high_risk())
    )
