"""Generate synthetic users and logins.

Every random value is a hash of the seed and the row's key, so the output does not depend on the
number of partitions, the cluster or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from latchwork.functions.values import deterministic_uuid
from latchwork.rules import CORPORATE_DEVICE, FAILED, SUCCESS, UNKNOWN_DEVICE

# Field values, sampled uniformly.
COUNTRIES = ("USA", "IN", "UK", "BR", "CA", "FR", "DE", "CN", "RU", "NG")
DEPARTMENTS = ("HR", "ENG", "SALES", "MARKETING", "FINANCE")
DEVICES = (CORPORATE_DEVICE, "PERSONAL_MOBILE", UNKNOWN_DEVICE, "TABLET")
STATUSES = (SUCCESS, FAILED)
LOWEST_SALARY, SALARY_SPREAD = 40_000, 100_000

# Traffic profile: login slots per user, burst frequency and length, and the two source subnets.
MAX_SLOTS = 3
BURST_ONE_IN, BURST_ATTEMPTS = 100, 6
ORDINARY_NETWORK = "10.0.0."
BURST_NETWORK = "192.168.1."
HOSTS = 255

# Users are created during the day that starts at 2024-01-01 00:00 UTC, and log in soon after.
START_MS = 1_704_067_200_000
_CREATION_SPAN_MS = 86_400_000
_LOGIN_SPAN_MS = 1_800_000

_USERS_PER_TASK = 2_000_000


def make_users(spark: SparkSession, num_users: int, seed: int = 0) -> DataFrame:
    """Generate ``num_users`` active users, with ``user_no`` starting at 0."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_users // _USERS_PER_TASK
    )
    rng = _SeededRandom(seed, "user_no")
    user_no = col("user_no").cast("string")
    return (
        spark.range(num_users, numPartitions=num_partitions)
        .toDF("user_no")
        .select(
            "user_no",
            rng.identifier("user_id").alias("user_id"),
            concat(lit("User_"), user_no).alias("name"),
            concat(lit("user"), user_no, lit("@example.com")).alias("email"),
            rng.one_of("country", COUNTRIES).alias("country"),
            rng.one_of("department", DEPARTMENTS).alias("department_id"),
            (LOWEST_SALARY + rng.below("cents", SALARY_SPREAD * 100) / 100).alias(
                "salary"
            ),
            lit("ACTIVE").alias("status"),
            (START_MS + rng.below("created", _CREATION_SPAN_MS)).alias(
                "created_timestamp"
            ),
        )
    )


def make_logins(users_df: DataFrame, seed: int = 0) -> DataFrame:
    """Generate a few login slots per user, each a single attempt or, rarely, a burst of failures."""
    user_rng = _SeededRandom(seed, "user_id")
    slot_rng = _SeededRandom(seed, "user_id", "slot")
    attempt_rng = _SeededRandom(seed, "user_id", "slot", "attempt")
    is_burst = col("is_burst")
    network = when(is_burst, BURST_NETWORK).otherwise(ORDINARY_NETWORK)
    status = when(is_burst, FAILED).otherwise(attempt_rng.one_of("status", STATUSES))
    device = when(is_burst, UNKNOWN_DEVICE).otherwise(
        attempt_rng.one_of("device", DEVICES)
    )
    delay_ms = slot_rng.below("delay", _LOGIN_SPAN_MS) + col("attempt")
    return (
        users_df.withColumn(
            "slot", _explode_range(1 + user_rng.below("slots", MAX_SLOTS))
        )
        .withColumn("is_burst", slot_rng.below("burst", BURST_ONE_IN) == 0)
        .withColumn(
            "attempt", _explode_range(when(is_burst, BURST_ATTEMPTS).otherwise(1))
        )
        .select(
            "user_id",
            "slot",
            "attempt",
            attempt_rng.identifier("login_id").alias("login_id"),
            status.alias("login_status"),
            device.alias("device"),
            concat(network, attempt_rng.below("host", HOSTS).cast("string")).alias(
                "ip"
            ),
            (col("created_timestamp") + delay_ms).alias("login_time"),
        )
    )


class _SeededRandom:
    """Deterministic uniform random values, independent for each label and ``key_cols`` value."""

    def __init__(self, seed: int, *key_cols: str):
        self._seed = seed
        self._identity = key_cols

    def below(self, label: str, upper_bound: int) -> Column:
        row_hash = xxhash64(lit(f"{self._seed}/{label}"), *self._identity)
        return pmod(row_hash, lit(upper_bound)).cast("int")

    def one_of(self, label: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), self.below(label, len(values)))

    def identifier(self, label: str) -> Column:
        return deterministic_uuid(
            concat_ws("/", lit(f"{self._seed}/{label}"), *self._identity)
        )


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(1), stop))
