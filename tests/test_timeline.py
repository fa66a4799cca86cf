"""Tests for skew handling: hot keys are split evenly without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, zeroifnull

from latchwork.enrichment.activity import join_logins_to_users
from latchwork.operators import timeline
from latchwork.plans import hot_keys
from latchwork.plans.hot_keys import SLICE_ROWS_SETTING, HotKeys
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, make_df


@pytest.fixture
def skewed(spark):
    """Return 300,000 rows with the same timestamp, a third of which have the hot key -1."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 10_000).alias("key")
    return spark.range(300_000).select(key, lit(5).alias("instant"), "id")


@pytest.mark.parametrize("slice_rows", ["8", "40", "1000000"])
@pytest.mark.parametrize("keys", [[], ["a"], ["a", "b"]])
def test_window_aggregates_match_reference_implementation(
    spark, configure, slice_rows, keys
):
    configure({SLICE_ROWS_SETTING: slice_rows})
    choice = random.Random(3).choice
    # The keys ("x", null) and (null, "x") have the same hash but must remain separate groups.
    rows = [
        {
            "a": choice(["x", "x", None, f"rare{seq}"]),
            "b": choice(["x", None]),
            "time": choice([-(2**63), -1, 0, 0, 2**63 - 1]),
            "seq": seq,
            "value": choice([None] * 20 + [seq % 17]),
        }
        for seq in range(400)
    ]
    expected_rows = []
    for row in rows:
        group = [other for other in rows if all(other[key] == row[key] for key in keys)]
        group.sort(key=lambda other: (other["time"], other["seq"]))
        index = group.index(row)
        preceding, cumulative, following = (
            [other["value"] for other in frame if other["value"] is not None]
            for frame in (group[:index], group[: index + 1], group[index + 1 :])
        )
        expected_rows.append(
            {
                "seq": row["seq"],
                "total": sum(cumulative),
                "peak": max(cumulative, default=None),
                "last": [None, *cumulative][-1],
                "previous": [None, *preceding][-1],
                "next": [*following, None][0],
            }
        )

    df = make_df(spark, "a string, b string, time long, seq long, value long", rows)
    value = col("value")
    result_df = timeline.Timeline(df, keys, ["time", "seq"]).scan(
        df,
        total=timeline.running_sum(zeroifnull(value)),
        peak=timeline.running_max(value),
        last=timeline.forward_fill(value),
        previous=timeline.previous_non_null(value),
        next=timeline.next_non_null(value),
    )
    assert_same_rows(result_df.select(*expected_rows[0]), expected_rows)


def test_hot_key_is_split_into_balanced_contiguous_slices(skewed, configure):
    configure({SLICE_ROWS_SETTING: "5000"})
    sliced_df = HotKeys(skewed, ["key"], ["instant", "id"]).with_slice(skewed, "slice")
    assert sliced_df.filter("key <> -1 AND slice <> 0").isEmpty()
    ranges_df = (
        sliced_df.filter("key = -1")
        .groupBy("slice")
        .agg(count("*"), F.min("id"), F.max("id"))
    )
    _, sizes, min_ids, max_ids = zip(*sorted(ranges_df.collect()), strict=True)
    assert max(sizes) < 3 * 5_000
    assert all(
        max_id < next_min_id
        for max_id, next_min_id in zip(max_ids, min_ids[1:], strict=False)
    )


def test_slice_count_is_capped(skewed, configure, monkeypatch):
    configure({SLICE_ROWS_SETTING: "100"})
    monkeypatch.setattr(hot_keys, "MAX_SLICES", 30)
    sliced_df = HotKeys(skewed, ["key"], ["id"]).with_slice(skewed, "slice")
    assert 5 <= sliced_df.select("slice").distinct().count() <= 30


def test_uniform_distribution_has_no_hot_keys(skewed):
    assert not HotKeys(skewed.filter("key <> -1"), ["key"], ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot", None, "missing", "hot"]
    left_df = make_df(
        spark,
        "key string, id long",
        [(keys[n % 4], n) for n in range(400)] + [("a", -1)],
    )
    right_df = make_df(
        spark, "key string, label long", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    skewed_keys = HotKeys(left_df, ["key"])
    assert skewed_keys
    assert_same_rows(
        skewed_keys.join(left_df, right_df, how, "id"),
        collect_rows(left_df.join(right_df, "key", how)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_spreads_same_timestamp_burst_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    schema = "seq long, event_time timestamp, user_id string"
    burst = [(seq, at("10:00"), "shared") for seq in range(2_000)]
    logins_df = make_df(
        spark, schema, [*burst, (-1, at("10:00"), "calm"), (-2, at("10:00"), None)]
    )
    times = enumerate(["09:00", "11:00", "11:00:00.001"])
    user_rows = [
        (seq, at(time), user)
        for seq, time in times
        for user in ("shared", "calm", None)
    ]
    joined_df = join_logins_to_users(logins_df, make_df(spark, schema, user_rows))
    actual_rows = joined_df.select(
        "login_seq", "user_seq", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual_rows) == [
        (n, m) for n in range(-1, 2_000) for m in (0, 1)
    ]
    assert max(Counter(row.task for row in actual_rows).values()) < len(actual_rows) / 4
