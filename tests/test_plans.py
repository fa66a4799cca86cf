"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit

from latchwork.catalog import get_all_queries
from latchwork.operators.timeline import Timeline, running_sum
from latchwork.sources.tables import Tables
from latchwork.users.commands import apply_commands
from latchwork.users.records import version_history


@pytest.fixture
def plan_of(spark, awkward, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(name: str) -> str:
        get_all_queries()[name](spark, awkward).explain()
        return capsys.readouterr().out

    return explain


def test_high_risk_query_pushes_down_predicates_and_prunes_columns(plan_of):
    lines = plan_of("filtered_user_activity").split("\n")
    scans = "".join(line for line in lines if "FileScan" in line)
    assert "EqualTo(login_status,FAILED)" in scans
    assert "Not(EqualTo(device,CORPORATE_DEVICE))" in scans
    assert "GreaterThan(salary,100000.0)" in scans
    assert "email" not in scans
    assert "ingest_time" not in scans


def test_table_is_broadcast_only_when_small(plan_of, request):
    assert "BroadcastHashJoin" in plan_of("user_country_risk")
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in plan_of("user_country_risk")


@pytest.mark.parametrize("name", ["top_attacked_users"])
def test_rankings_apply_group_limit_before_shuffle(plan_of, name):
    assert plan_of(name).count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name", ["user_history", "command_outcomes", "failed_login_counts"]
)
def test_query_uses_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 1


def test_hopping_counts_preaggregate_before_single_shuffle_by_user_and_window(plan_of):
    plan = plan_of("hopping_login_stats")
    assert plan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(user_id#\d+, window#.*\n.*partial_sum", plan
    )


@pytest.mark.parametrize(
    ("operator", "tables"),
    [
        (version_history, ["user_events"]),
        (apply_commands, ["user_accounts", "user_commands"]),
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_chained_scans_read_their_input_once_and_slice_hot_keys(
    spark, awkward, capsys, configure, operator, tables
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    operator(*map(Tables(spark, awkward).read, tables)).explain()
    plan = capsys.readouterr().out
    num_inputs = len(tables)
    assert plan.count(awkward) == num_inputs
    regular_plan, hot_key_plan = plan.rsplit(awkward, 1)
    assert len(re.findall(r"- Filter .*NOT .?xxhash64", regular_plan)) == num_inputs
    windows = [line for line in hot_key_plan.split("\n") if "- Window [" in line]
    assert windows
    assert all("_slice" in line for line in windows)
    assert not any(keyword in plan for keyword in ("Cartesian", "NestedLoop", "Python"))


@pytest.mark.usefixtures("as_if_large")
def test_chaining_more_scans_adds_no_file_scans_or_shuffles(spark, awkward, capsys):
    logins = Tables(spark, awkward).read("login_events").withColumn("level", lit(1))
    timeline = Timeline(logins, ["user_id"], ["seq"])

    def count_scans_and_shuffles(num_steps: int) -> tuple[int, int]:
        def apply_steps(df, scan):
            for _ in range(num_steps):
                df = scan(df, level=running_sum(col("level")))
            return df

        timeline.chain(logins, apply_steps).explain()
        plan = capsys.readouterr().out
        return plan.count("FileScan"), plan.count("Exchange hashpartitioning")

    assert count_scans_and_shuffles(4) == count_scans_and_shuffles(1)


@pytest.mark.parametrize(
    "name",
    [
        "daily_risk_report",
        "fraud_activity_at_request",
        "grace_period_sweep",
        "sliding_fraud_alerts",
        "unmatched_logins",
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_windows_partition_hot_keys_by_slice(plan_of, name):
    plan = plan_of(name)
    windows = [line for line in plan.split("\n") if "- Window [" in line]
    assert windows
    assert all("_slice" in line for line in windows)
    assert not any(keyword in plan for keyword in ("Cartesian", "NestedLoop", "Python"))
