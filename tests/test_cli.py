"""End-to-end tests that run each job through the CLI."""

import pytest

from latchwork.cli import streams
from latchwork.cli.main import main
from latchwork.fraud.live import get_alert_table
from latchwork.users.replica import load_users, resolve_user_table
from tests.support.compare import assert_same_rows, collect_rows, table_rows

pytestmark = pytest.mark.usefixtures("spark", "few_partitions")


def run(*args: object) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_lists_and_runs_queries(awkward, capsys):
    run("list")
    assert "count_users" in capsys.readouterr().out
    run("query", "--name", "count_users", "--folder", awkward)
    assert "users_before" in capsys.readouterr().out


def test_batch_and_streaming_alerts_match_with_custom_rule(spark, awkward, tmp_path):
    rule_args = ("--tables", awkward, "--window", "1h", "--threshold", 9)
    run("alerts", *rule_args, "--save", tmp_path / "history")
    path_args = ("--output", tmp_path / "live", "--progress", tmp_path / "progress")
    run(
        "stream-alerts",
        *rule_args,
        *path_args,
        "--lateness",
        "unlimited",
        "--files-per-batch",
        1,
    )
    alert_table = get_alert_table(spark, tmp_path / "live")
    assert alert_table.changes.batches() == [0, 1]
    assert_same_rows(
        alert_table.read(), collect_rows(spark.read.parquet(str(tmp_path / "history")))
    )


def test_counts_are_queryable_only_after_streaming_job_runs(awkward, tmp_path, capsys):
    output_dir = str(tmp_path / "output")
    checkpoint_dir = str(tmp_path / "progress")
    query_args = [
        "failure-totals",
        "--counts",
        output_dir,
        "--user-ids",
        "shared",
        "nobody",
    ]
    assert main(query_args) == 1
    assert "no failed-login counts are stored yet" in capsys.readouterr().err
    path_args = ("--output", output_dir, "--progress", checkpoint_dir)
    run("stream-counts", "--tables", awkward, *path_args, "--lateness", "24h")
    run(*query_args)
    assert "nobody" in capsys.readouterr().out
    run("open-windows", "--progress", checkpoint_dir)
    assert "shared" in capsys.readouterr().out


def test_synthetic_tables_are_valid_input_for_other_commands(spark, tmp_path, capsys):
    run("make-users", "--count", 50, "--seed", 3, "--output", tmp_path / "users")
    run("make-logins", "--users", tmp_path / "users", "--output", tmp_path / "logins")
    assert (
        spark.read.parquet(str(tmp_path / "logins"))
        .select("user_id")
        .distinct()
        .count()
        == 50
    )

    table_args = ("--tables", tmp_path / "tables")
    run("make-workload", "--count", 500, "--output", tmp_path / "tables")
    run(
        "high-risk",
        *table_args,
        "--salary-limit",
        130_000,
        "--save",
        tmp_path / "risky",
    )
    salaries = [
        row.salary for row in spark.read.parquet(str(tmp_path / "risky")).collect()
    ]
    assert min(salaries) > 130_000
    run("select", *table_args, "--statement", "SELECT * FROM department_table")
    assert "ENG Department" in capsys.readouterr().out


def test_store_users_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        run("store-users", "--tables", awkward, "--target", tmp_path)
    users_df = load_users(spark, resolve_user_table(str(tmp_path)))
    assert users_df.count() == len(table_rows(awkward, "user_accounts"))


@pytest.mark.parametrize(
    "command",
    [
        "active-users",
        "archive",
        "export-logins",
        "validate-users",
        "bulk-change --op patch",
        "publish-changes",
        "publish-topic --log department_events",
        "migrate-topic --topic user-events",
        "dump-topics",
        "train-model",
    ],
)
def test_batch_commands_write_output(awkward, tmp_path, command):
    run(*command.split(), "--tables", awkward, "--output", tmp_path / "output")
    assert list(tmp_path.glob("output/**/part-*"))


@pytest.mark.parametrize(
    "command", [job.__name__.replace("_", "-") for job in streams.COMMANDS]
)
def test_stream_commands_write_output(awkward, tmp_path, command):
    sql_args = (
        ["--statement", "SELECT * FROM login_stream"]
        if command == "stream-select"
        else []
    )
    path_args = ("--output", tmp_path / "output", "--progress", tmp_path / "progress")
    run(command, "--tables", awkward, *path_args, *sql_args)
    assert list(tmp_path.glob("output/**/part-*"))
