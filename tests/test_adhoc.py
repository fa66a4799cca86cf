"""Tests for ad hoc SQL, run as batch queries or as streaming push queries."""

from datetime import timedelta

import pytest

from latchwork.adhoc.push import start_push_query
from latchwork.adhoc.queries import LOGINS_WITH_DEPARTMENT_SQL, push_query
from latchwork.adhoc.select import select
from latchwork.catalog import get_all_queries, get_sql_definition
from latchwork.errors import StatementError
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from tests.support.compare import assert_same_rows, collect_rows, run_sql, table_rows
from tests.support.tables import at, logged, login, profile, risk, write_tables

STATEMENTS = {
    "user_department_inner": """
        SELECT u.seq, u.name, u.salary, d.department_name, d.department_budget
        FROM USER_STREAM u JOIN DEPARTMENT_TABLE d USING (department_id)""",
    "user_country_risk": """
        SELECT seq, name, country, salary, risk_level
        FROM user_stream JOIN country_risk_table USING (country)""",
    "hopping_login_stats": """
        SELECT user_id, window.start AS window_start, window.end AS window_end,
            count_if(login_status = 'FAILED') AS fail_count,
            count_if(login_status = 'SUCCESS') AS success_count
        FROM login_stream WHERE user_id IS NOT NULL
        GROUP BY user_id, window(event_time, '30 minutes', '5 minutes')""",
    "interval_join": """
        SELECT l.seq AS login_seq, u.seq AS user_seq, l.user_id, login_id, status AS user_status,
            greatest(l.event_time, u.event_time) AS event_time,
            unix_millis(l.event_time) - unix_millis(u.event_time) AS gap_ms
        FROM login_stream l JOIN user_stream u ON u.user_id = l.user_id AND u.event_time
            BETWEEN l.event_time - INTERVAL 1 HOUR AND l.event_time + INTERVAL 1 HOUR""",
    "user_department_stream": "SELECT * FROM user_department_stream",
    "filtered_user_activity": "SELECT * FROM filtered_user_activity",
}


def definition(name: str) -> str:
    return get_sql_definition(get_all_queries()[name])


@pytest.mark.parametrize(
    ("statement", "rows"),
    [
        ("select * from login_stream;", 5),
        ("SELECT * FROM login_stream limit 8", 8),
        ("SELECT * FROM USER_STREAM EMIT CHANGES LIMIT 2;", 2),
        ("/* first */ SELECT 'LIMIT 9' FROM login_stream -- LIMIT 9", 5),
        ("SELECT * FROM (SELECT * FROM user_activity_stream LIMIT 20)", 5),
        (
            "WITH l AS (SELECT * FROM login_stream) SELECT * FROM l LIMIT 3 + 4 OFFSET 1",
            7,
        ),
    ],
)
def test_default_limit_applies_only_without_top_level_limit(
    spark, awkward, statement, rows
):
    assert select(Tables(spark, awkward), statement).count() == rows


def test_select_preserves_ordering_literal_braces_and_existing_views(spark, awkward):
    spark.range(1).createTempView("login_stream")
    try:
        statement = "SELECT seq, '{a}' FROM login_stream ORDER BY seq DESC"
        latest_seqs = sorted(row["seq"] for row in table_rows(awkward, "login_events"))[
            :-6:-1
        ]
        assert select(Tables(spark, awkward), statement).collect() == [
            (n, "{a}") for n in latest_seqs
        ]
        assert spark.table("login_stream").count() == 1
    finally:
        spark.catalog.dropTempView("login_stream")


@pytest.mark.parametrize(
    "statement",
    [
        "set latchwork.touched = 1",
        "DROP VIEW login_stream",
        "SELECT 1; SET latchwork.touched = 1",
        "WITH l AS (SELECT 1) INSERT INTO logins SELECT * FROM l",
        "FROM login_stream INSERT INTO logins SELECT *",
        "",
        "VALUES (1)",
        "TABLE login_stream",
    ],
)
def test_rejects_non_select_statements_before_execution(spark, awkward, statement):
    with pytest.raises(StatementError):
        select(Tables(spark, awkward), statement)
    assert spark.conf.get("latchwork.touched", None) is None


@pytest.mark.parametrize(
    "inner",
    [
        "SELECT TRANSFORM(seq) USING 'cat' FROM login_stream",
        "SELECT Reflect('java.lang.System', 'nanoTime')",
        "SELECT try_reflect('java.lang.System', 'nanoTime')",
        "SELECT rank() OVER w FROM user_stream WINDOW w AS (ORDER BY java_method('a', 'b'))",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'nanoTime')",
        "SELECT 1 FROM parquet.`/some/folder`",
        "SELECT 1 FROM IDENTIFIER('other' || '_table')",
        "SELECT 1 FROM other_table",
        "SELECT 1 FROM default.login_stream",
        "SELECT 1 FROM range(3)",
        "SELECT 1 FROM VALUES (1)",
        "WITH other_table AS (SELECT * FROM other_table) SELECT 1 FROM other_table",
        "SELECT 1 FROM (WITH other_table AS (SELECT 1) SELECT 2 FROM other_table), other_table",
    ],
)
def test_rejects_unsafe_functions_and_relations_outside_allowlist(
    spark, awkward, inner
):
    tables = Tables(spark, awkward)
    job = StreamJob.in_scratch(spark, "test")
    templates = [
        "{}",
        "SELECT 1 FROM user_stream WHERE EXISTS ({})",
        "WITH w AS ({}) SELECT 1",
    ]
    for statement in (template.format(inner) for template in templates):
        with pytest.raises(StatementError, match="cannot|none of"):
            select(tables, statement)
        with pytest.raises(StatementError, match="cannot|none of"):
            start_push_query(job, tables, statement)
    assert not job.stages


@pytest.mark.usefixtures("few_partitions")
def test_push_query_reflects_lookup_updates_inserts_and_deletes(spark, tmp_path):
    def make_user_events(user_id: str) -> list[dict]:
        return [
            logged(at("01:00"), **profile(user_id, country=code))
            for code in ("RU", "CN", "BR")
        ]

    statement = """SELECT user_id, country, risk_level -- needs no user_activity_stream
        FROM user_stream JOIN country_risk_table USING (country) LIMIT ALL"""
    tables = Tables(
        spark, write_tables(tmp_path, user_events=[], country_risk_events=[])
    )
    batches = {
        "a": {"RU": "LOW", "BR": "LOW"},
        "b": {"RU": "HIGH", "CN": "HIGH", "BR": None},
    }
    with StreamJob.in_scratch(spark, "test", every=timedelta(0)) as job:
        changes = start_push_query(job, tables, statement)
        for user_id, levels in batches.items():
            ratings = [risk(code, level, at("00:00")) for code, level in levels.items()]
            write_tables(
                tmp_path,
                country_risk_events=ratings,
                user_events=make_user_events(user_id),
            )
            job.catch_up()
        job.finish()
    assert "user_activity_stream" not in job.stages
    assert sorted(changes.read().collect()) == [
        ("a", "BR", "LOW"),
        ("a", "RU", "LOW"),
        ("b", "CN", "HIGH"),
        ("b", "RU", "HIGH"),
    ]


@pytest.mark.usefixtures("few_partitions")
def test_trailing_lookup_join_does_not_materialize_input_streams(spark, tmp_path):
    def make_department_event(key: str | None, name: str | None) -> dict:
        return logged(
            at("00:00"), department_id=key, department_name=name, tombstone=not name
        )

    dept_by_user = {"a": "ENG", "b": "OPS", "c": "NEW", "d": None, None: "ENG"}
    users = [
        logged(at("01:00"), **profile(u, department_id=key))
        for u, key in dept_by_user.items()
    ]
    folder = write_tables(
        tmp_path, user_events=users, login_events=[], department_events=[]
    )
    batches = {
        "0": {},
        "1": {"ENG": "Old", "OPS": "Ops", None: "Nobody"},
        "2": {"ENG": "Renamed", "OPS": None, "NEW": "New"},
    }
    with StreamJob(
        spark, tmp_path / "output", tmp_path / "progress", timedelta(0)
    ) as job:
        changes = start_push_query(
            job, Tables(spark, folder), LOGINS_WITH_DEPARTMENT_SQL
        )
        for batch_id, dept_names in batches.items():
            logins = [
                login(user, at("01:30"), login_id=batch_id) for user in dept_by_user
            ]
            departments = [
                make_department_event(*change) for change in dept_names.items()
            ]
            write_tables(
                tmp_path,
                department_events=departments,
                login_events=logins + logins[:1],
            )
            job.catch_up()
        job.finish()
    emitted = changes.read().orderBy("login_id", "user_id").collect()
    assert [row.user_id for row in emitted] == list("aabcd" * 3)
    assert [row.department_name for row in emitted] == [
        *(None, None, None, None, None),
        *("Old", "Old", "Ops", None, None),
        *("Renamed", "Renamed", None, "New", None),
    ]
    assert [path.name for path in (tmp_path / "output").iterdir()] == ["changes"]


@pytest.mark.parametrize(
    ("ending", "is_relayed"),
    [
        ("user_stream LEFT JOIN country_risk_table USING (country)", False),
        (
            """user_stream u LEFT JOIN department_table d USING (department_id)
            LEFT JOIN country_risk_table r ON r.country = u.country AND d.department_budget > 0""",
            False,
        ),
        ("user_stream JOIN country_risk_table USING (country)", True),
        (
            "user_stream LEFT JOIN country_risk_table USING (country) WHERE salary > 0",
            True,
        ),
        (
            """(SELECT * FROM user_stream WHERE salary < (SELECT max(department_budget)
            FROM department_table)) LEFT JOIN country_risk_table USING (country)""",
            True,
        ),
    ],
)
@pytest.mark.usefixtures("as_if_large", "few_partitions")
def test_only_trailing_left_joins_skip_relay_stage(spark, awkward, ending, is_relayed):
    tables = Tables(spark, awkward)
    statement = f"SELECT seq, risk_level FROM {ending} LIMIT ALL"
    with StreamJob.in_scratch(spark, "test") as job:
        changes = start_push_query(job, tables, statement)
    assert_same_rows(changes.read(), collect_rows(select(tables, statement)))
    assert ("relayed/user_stream" in job.stages) == is_relayed


@pytest.mark.parametrize("lateness", [None, timedelta(hours=1)])
@pytest.mark.parametrize(("first_limit", "stage"), [("ALL", "changes"), ("9", "push")])
@pytest.mark.usefixtures("few_partitions")
def test_lookup_query_resumes_from_checkpoint_with_original_plan(
    spark, tmp_path, first_limit, stage, lateness
):
    def run_query(limit: str) -> list:
        statement = f"""SELECT login_id, risk_level FROM login_stream JOIN user_stream
            USING (user_id) LEFT JOIN country_risk_table USING (country) LIMIT {limit}"""
        with StreamJob(spark, tmp_path / "output", tmp_path / "progress") as job:
            changes = start_push_query(job, tables, statement, lateness=lateness)
        return sorted(changes.read().collect())

    user = logged(at("01:00"), **profile("a"))
    tables = Tables(spark, write_tables(tmp_path, user_events=[user]))
    for login_id, level, limit in [
        ("first", "LOW", first_limit),
        ("second", "HIGH", "ALL"),
    ]:
        write_tables(tmp_path, country_risk_events=[risk("RU", level, at("00:00"))])
        write_tables(
            tmp_path, login_events=[login("a", at("01:00"), login_id=login_id)]
        )
        emitted = run_query(limit)
    assert emitted == [("first", "LOW"), ("second", "HIGH")]
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/progress/{stage}", joinSide="right"
    )
    assert "email" not in state_df.select("value.*").columns
    if first_limit == "ALL":
        with pytest.raises(StatementError, match="resume only"):
            run_query("9")


@pytest.mark.usefixtures("few_partitions")
def test_random_values_after_lookup_differ_across_micro_batches(spark, tmp_path):
    users = [logged(at("01:00"), **profile(user_id)) for user_id in "ab"]
    folder = write_tables(tmp_path, files=2, user_events=users, country_risk_events=[])
    rate_limited_tables = Tables(
        spark, folder, stream_options={"maxFilesPerTrigger": "1"}
    )
    statement = """SELECT uuid() AS id, risk_level
        FROM user_stream LEFT JOIN country_risk_table USING (country) LIMIT ALL"""
    with StreamJob.in_scratch(spark, "test") as job:
        changes = start_push_query(job, rate_limited_tables, statement)
    assert changes.read().distinct().count() == 2


@pytest.mark.usefixtures("few_partitions")
def test_push_query_emits_updates_and_stops_at_limit(spark, tmp_path):
    source_dir = tmp_path / "tables"
    write_tables(
        source_dir, user_events=[], department_events=[], country_risk_events=[]
    )
    write_tables(source_dir, login_events=[login("a", at("00:00"))])
    tables = Tables(spark, str(source_dir))
    statement = (
        "SELECT user_id, count(*) AS n FROM login_stream GROUP BY user_id LIMIT 3"
    )
    job_dirs = (tmp_path / "output", tmp_path / "progress")
    with StreamJob(spark, *job_dirs, every=timedelta(0)) as job:
        changes = start_push_query(job, tables, statement)
        job.catch_up()
        write_tables(source_dir, login_events=[login("a", at("00:01"))])
        job.catch_up()
        write_tables(
            source_dir, login_events=[login(user, at("00:02")) for user in "bcd"]
        )
    with StreamJob(spark, *job_dirs, every=timedelta(0)) as job:
        start_push_query(job, tables, statement)
    emitted = sorted(changes.read().collect())
    assert emitted[:2] == [("a", 1), ("a", 2)]
    assert len(emitted) == 3


def test_push_query_writes_unaliased_columns_and_applies_default_limit(spark, awkward):
    with StreamJob.in_scratch(spark, "test") as job:
        statement = "SELECT seq * 1.5, '`' FROM login_stream -- LIMIT 9"
        changes = start_push_query(job, Tables(spark, awkward), statement)
    assert changes.read().columns == ["(seq * 1.5)", "`"]
    assert len(changes.read().collect()) == 5


def test_push_query_rejects_non_literal_limit(spark, awkward):
    job = StreamJob.in_scratch(spark, "test")
    with pytest.raises(StatementError, match="final number or ALL"):
        start_push_query(
            job, Tables(spark, awkward), "SELECT * FROM login_stream LIMIT 1 + 1"
        )


def test_burst_push_query_emits_ten_rows_matching_fraud_alerts(spark, sample):
    sql = f"SELECT user_id, window_start, failed_count FROM ({definition('fraud_alerts')})"
    alerts = run_sql(sample, sql).to_pylist()
    emitted = collect_rows(push_query(spark, sample).distinct())
    assert len(emitted) == 10
    assert all(row in alerts for row in emitted)
