"""Service-wide metrics computed from sketches whose size does not grow with traffic."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    unix_millis,
    when,
    xxhash64,
)

from latchwork.functions.logins import has_user_id, is_failure, is_successful_login
from latchwork.functions.sketches import build_hll_sketch, approx_quantiles
from latchwork.functions.time import utc_date
from latchwork.operators.union import union_tagged
from latchwork.schemas import BINARY, DATE, layout
from latchwork.sources.dated_table import DatePartitionedTable

# 2 ** 14 registers: at most 16 kB a day, for a standard error of 0.8%.
_DAILY_PRECISION = 14

# Maps each kind of heavy hitter to its source column.
_HEAVY_HITTER_COLUMNS = {"user": "user_id", "ip": "ip"}
_SKETCH_ROWS, _SKETCH_WIDTH = 3, 16_384


class ActiveUserSketches:
    """Persisted daily HyperLogLog sketches of the users who logged in successfully."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(
            spark, path, layout(sketch=BINARY, event_date=DATE)
        )

    def add(self, logins: DataFrame) -> None:
        """Merge logins into their daily sketches. Idempotent, and accepts late rows."""
        new_sketches = (
            logins.filter(is_successful_login() & has_user_id())
            .groupBy(utc_date("event_time").alias("event_date"))
            .agg(build_hll_sketch("user_id", _DAILY_PRECISION).alias("sketch"))
        )
        merged_sketches = (
            union_tagged("origin", arrived=new_sketches, stored=self._table.read())
            .groupBy("event_date")
            .agg(
                hll_union_agg("sketch").alias("sketch"),
                bool_or(col("origin") == "arrived").alias("is_changed"),
            )
        )
        self._table.replace_days(merged_sketches.filter("is_changed"))

    def report(self) -> DataFrame:
        """Estimate daily and trailing seven-day active users for each stored date."""
        day_offset = col("age")
        active_users = (
            self._table.read()
            .withColumn("age", explode(sequence(lit(0), lit(6))))
            .groupBy(date_add("event_date", day_offset).alias("event_date"))
            .agg(
                F.max(when(day_offset == 0, hll_sketch_estimate("sketch"))).alias(
                    "daily_users"
                ),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_users"),
            )
        )
        return active_users.filter(col("daily_users").isNotNull()).withColumn(
            "weekly_users", greatest("daily_users", "weekly_users")
        )


def find_heavy_hitters(
    logins: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return the users and IPs with at least ``min_share`` of all failures, with exact counts.

    The first pass builds a count-min sketch as an aggregate over a fixed number of cells. A heavy
    hitter's cell reaches the threshold in every row of the sketch, which is rare for other items.
    The second pass counts only the candidates that meet this condition.
    """
    failures = (
        logins.filter(is_failure())
        .select(*_HEAVY_HITTER_COLUMNS.values())
        .toDF(*_HEAVY_HITTER_COLUMNS)
    )
    threshold = max(1, math.ceil(failures.count() * min_share))
    items = failures.unpivot([], list(_HEAVY_HITTER_COLUMNS), "kind", "item").filter(
        col("item").isNotNull()
    )
    cells = [
        row * _SKETCH_WIDTH
        + pmod(xxhash64(lit(row), "kind", "item"), lit(_SKETCH_WIDTH))
        for row in range(_SKETCH_ROWS)
    ]
    sketch = items.select(explode(array(*cells)).alias("cell")).groupBy("cell").count()
    # Safe to collect: each sketch row has at most 1 / min_share heavy cells per kind.
    heavy_cells = [
        row.cell for row in sketch.filter(col("count") >= threshold).collect()
    ]
    for cell in cells:
        items = items.filter(cell.isin(heavy_cells))
    counts = items.groupBy("kind", "item").agg(count("*").alias("failed_count"))
    return counts.filter(col("failed_count") >= threshold)


def estimate_arrival_delays(**sources: DataFrame) -> DataFrame:
    """Estimate ingestion delay percentiles, in ms, per named source and ingest date."""
    ingest_date = utc_date("ingest_time").alias("ingest_date")
    delay_ms = (unix_millis("ingest_time") - unix_millis("event_time")).alias("delay")
    delays = union_tagged(
        "source",
        **{name: df.select(ingest_date, delay_ms) for name, df in sources.items()},
    )
    return delays.groupBy("source", "ingest_date").agg(
        count("*").alias("records"),
        *approx_quantiles("delay", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
        F.max("delay").alias("max_ms"),
    )
