"""Common analyst queries, written as SQL over a directory of tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchwork.adhoc.push import start_push_query
from latchwork.adhoc.select import select
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob

FAILURES_BY_COUNTRY_SQL = """
    SELECT country, risk_level, count(*) AS failed_count
    FROM user_activity_stream
    WHERE login_status = 'FAILED'
    GROUP BY country, risk_level
    ORDER BY failed_count DESC, country
"""

FIRST_BURSTS_SQL = """
    SELECT user_id, window.start AS window_start, count(*) AS failed_count
    FROM login_stream
    WHERE login_status = 'FAILED' AND user_id IS NOT NULL
    GROUP BY user_id, window(event_time, '10 minutes')
    HAVING count(*) > 5
    EMIT CHANGES LIMIT 10
"""

# The two-hour bucket in the join key reduces skew from hot accounts and avoids comparing rows that
# are far apart in time.
LOGINS_WITH_DEPARTMENT_SQL = """
    SELECT l.seq AS login_seq, u.seq AS user_seq,
        greatest(l.event_time, u.event_time) AS event_time,
        u.user_id, l.login_id, l.login_status,
        u.department_id, d.department_name, d.department_budget
    FROM login_stream l
    JOIN (SELECT *, explode(array(-3600, 3600)) AS reach FROM user_stream) u
        ON u.user_id = l.user_id
        AND floor((unix_seconds(u.event_time) + reach) / 7200)
            = floor(unix_seconds(l.event_time) / 7200)
        AND u.event_time BETWEEN l.event_time - INTERVAL 1 HOUR AND l.event_time + INTERVAL 1 HOUR
    LEFT JOIN department_table d ON d.department_id = u.department_id
    EMIT CHANGES LIMIT ALL
"""

# Cutoff that splits the history into two batches when replaying it through the query above.
SECOND_WAVE_START = datetime(2024, 3, 4, tzinfo=UTC)


def run_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five countries with the most failed login activity."""
    return select(Tables(spark, sf_dir), FAILURES_BY_COUNTRY_SQL)


def push_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a push query on the login stream and return the first ten bursts it emits."""
    with StreamJob.in_scratch(spark, "push") as job:
        changes = start_push_query(job, Tables(spark, sf_dir), FIRST_BURSTS_SQL)
    return changes.read()
