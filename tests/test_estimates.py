"""Check that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from pyspark.sql.functions import coalesce, col, lit, when

from latchwork.logins import estimates, queries
from latchwork.users.queries import approx_salary_quantiles
from tests.support import expected
from tests.support.compare import collect_rows, run_sql, table_rows
from tests.support.tables import at, make_df, login


def assert_is_quantile(
    estimate: float, values: list, quantile: float, error: float
) -> None:
    values = sorted(values)
    assert estimate in values
    assert bisect_left(values, estimate) / len(values) <= quantile + error
    assert bisect_right(values, estimate) / len(values) >= quantile - error


def test_active_users_within_error_bounds(spark, folder):
    users_by_date = defaultdict(set)
    for row in table_rows(folder, "login_events"):
        if row["login_status"] == "SUCCESS" and row["user_id"] is not None:
            users_by_date[row["event_time"].date()].add(row["user_id"])
    report = collect_rows(queries.approx_active_users(spark, folder))
    assert sorted(row["event_date"] for row in report) == sorted(users_by_date)
    for row in report:
        daily_sets = [
            users_by_date.get(row["event_date"] - timedelta(days=lag), set())
            for lag in range(7)
        ]
        for name, users in (
            ("daily_users", daily_sets[0]),
            ("weekly_users", set().union(*daily_sets)),
        ):
            assert abs(row[name] - len(users)) <= max(2, 0.05 * len(users))


def test_active_users_handles_late_and_duplicate_logins(spark, tmp_path):
    sketches = estimates.ActiveUserSketches(spark, str(tmp_path))
    for batch in ([("a", 1), ("b", 7), ("b", 8)], [("a", 1), ("", 1)]):
        rows = [login(user_id, at("12:00", day), "SUCCESS") for user_id, day in batch]
        sketches.add(make_df(spark, "login_events", rows))
    report = sorted(
        (day.day, daily, weekly) for day, daily, weekly in sketches.report().collect()
    )
    assert report == [(1, 2, 2), (7, 1, 3), (8, 1, 1)]


def test_arrival_delay_quantiles_within_error_bounds(spark, folder):
    delays = defaultdict(list)
    for source in ("login_events", "user_events"):
        for row in table_rows(folder, source):
            delay_ms = (row["ingest_time"] - row["event_time"]) // timedelta(
                milliseconds=1
            )
            delays[source, row["ingest_time"].date()].append(delay_ms)
    for row in collect_rows(queries.approx_arrival_delay(spark, folder)):
        values = delays.pop((row["source"], row["ingest_date"]))
        assert (row["records"], row["max_ms"]) == (len(values), max(values))
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile}_ms"], values, percentile / 100, error=0.002
            )
    assert not delays


def test_salary_quantiles_within_error_bounds(spark, folder):
    sql = """
        SELECT country, list(salary) AS salaries
        FROM (
            FROM user_events WHERE user_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, seq DESC) = 1
        )
        WHERE status IS DISTINCT FROM 'DELETED' AND country IS NOT NULL AND NOT isnan(salary)
        GROUP BY country
    """
    salaries = {
        row["country"]: row["salaries"] for row in run_sql(folder, sql).to_pylist()
    }
    for row in collect_rows(approx_salary_quantiles(spark, folder)):
        values = salaries.pop(row["country"])
        assert row["users"] == len(values)
        assert row["above_limit"] == sum(value > 100_000 for value in values)
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}"], values, percentile / 100, error=0.005
            )
    assert not salaries


def test_attack_breadth_within_error_bounds(spark, sample):
    expected.assert_attack_breadth(queries.stream_attack_breadth(spark, sample), sample)


def test_finds_heavy_hitter_at_exact_threshold_among_rare_items(spark):
    row_id = col("id")
    user_id = when(row_id % 500 == 7, "at").when(row_id % 510 == 0, "below")
    logins_df = spark.range(50_000, numPartitions=5).select(
        coalesce(user_id, row_id.cast("string")).alias("user_id"),
        lit(None).cast("string").alias("ip"),
        lit("FAILED").alias("login_status"),
    )
    assert estimates.find_heavy_hitters(logins_df).collect() == [("user", "at", 100)]
