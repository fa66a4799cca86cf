"""Entry points for the login log jobs, each run against a directory of tables.

The streaming jobs process all input with no limit on lateness and return their persisted output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchwork.logins import estimates, feeds, json_lines, traffic
from latchwork.logins.archive import LoginArchive
from latchwork.logins.daily_totals import start_daily_totals
from latchwork.logins.sessions import start_sessions
from latchwork.operators import windows
from latchwork.operators.union import union_tagged
from latchwork.plans.scratch import scratch_folder
from latchwork.rules import DEFAULT_BURST_RULE
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob


def tumbling_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count login events per message key in ten-minute tumbling windows."""
    logins = Tables(spark, sf_dir).read("login_events")
    return windows.tumbling_count(
        logins, "record_key", DEFAULT_BURST_RULE.window, "record_count"
    )


def hopping_login_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failures and successes per user in 30-minute windows that start every five minutes."""
    return traffic.hopping_stats(Tables(spark, sf_dir).read("login_events"))


def archive_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the logins by date and return a summary of each partition."""
    archive = LoginArchive(spark, scratch_folder(spark, "archive"))
    archive.load(Tables(spark, sf_dir).read("login_events"))
    return archive.summary()


def export_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the logins as JSON Lines and read the export back."""
    path = f"{scratch_folder(spark, 'export')}/logins"
    json_lines.write_export(Tables(spark, sf_dir).read("login_events"), path)
    return json_lines.read_export(spark, path)


def parse_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse login records from the console dumps, keeping malformed lines as raw text."""
    return json_lines.parse_dump(Tables(spark, sf_dir).read("console_lines"))


def approx_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users from persisted daily sketches."""
    sketches = estimates.ActiveUserSketches(
        spark, scratch_folder(spark, "active-users")
    )
    sketches.add(Tables(spark, sf_dir).read("login_events"))
    return sketches.report()


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the users and IPs that account for at least 0.2% of all failed logins."""
    return estimates.find_heavy_hitters(Tables(spark, sf_dir).read("login_events"))


def approx_arrival_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily delay percentiles of login and user events, for tuning allowed lateness."""
    catalog = Tables(spark, sf_dir)
    return estimates.estimate_arrival_delays(
        login_events=catalog.read("login_events"),
        user_events=catalog.read("user_events"),
    )


def stream_hopping_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failures and successes per user in hopping windows over the login stream."""
    logins = Tables(spark, sf_dir).stream("login_events")
    with StreamJob.in_scratch(spark, "hopping-stats") as job:
        stats_table = traffic.start_hopping_stats(job, logins)
    return stats_table.read()


def stream_attack_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct users and IPs with failed logins per window over the login stream."""
    logins = Tables(spark, sf_dir).stream("login_events")
    with StreamJob.in_scratch(spark, "attack-breadth") as job:
        breadth_table = traffic.start_attack_breadth(job, logins)
    return breadth_table.read()


def stream_login_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the login stream and return every user's sessions, including open ones."""
    with StreamJob.in_scratch(spark, "sessions") as job:
        sessions_table = start_sessions(
            job, Tables(spark, sf_dir).stream("login_events")
        )
    return sessions_table.read()


def stream_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the login stream into totals per user and date."""
    with StreamJob.in_scratch(spark, "daily-totals") as job:
        totals_table = start_daily_totals(
            job, Tables(spark, sf_dir).stream("login_events")
        )
    return totals_table.read()


def stream_dedup_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the login stream to remove producer retries."""
    with StreamJob.in_scratch(spark, "unique-logins") as job:
        unique_feed = feeds.start_unique_feed(
            job, Tables(spark, sf_dir).stream("login_events")
        )
    return unique_feed.read()
