"""Fraud model features, built from a login's own attributes and point-in-time history counts.

Counts are computed for three entities per login: the user, the IP address and the user-IP pair.
All three share one shuffle, keyed by a 64-bit entity hash (the ``party`` column).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    log1p,
    posexplode,
    unix_micros,
    when,
    xxhash64,
)

from latchwork.functions.logins import is_failure, is_successful_login
from latchwork.functions.time import ONE_MICROSECOND, min_timestamp, utc_hour
from latchwork.functions.values import all_not_null
from latchwork.operators.timeline import Timeline, running_sum
from latchwork.rules import CORPORATE_DEVICE, DEFAULT_BURST_RULE, UNKNOWN_DEVICE

ENTITY_KEYS = {"user": ("user_id",), "address": ("ip",), "pair": ("user_id", "ip")}
COUNTER_NAMES = ("successes", "failures", "recent_failures")
RECENT_WINDOW = DEFAULT_BURST_RULE.window

_NIGHT_END_HOUR = 6


def explode_by_entity(logins: DataFrame) -> DataFrame:
    """Return one row per login and non-null entity, with its type (``role``) and hash (``party``)."""
    entity_hashes = [
        when(all_not_null(key_columns), xxhash64(lit(entity_type), *key_columns))
        for entity_type, key_columns in ENTITY_KEYS.items()
    ]
    exploded = logins.select(
        "*", posexplode(array(*entity_hashes)).alias("role", "party")
    )
    return exploded.filter(col("party").isNotNull())


def get_entity_outcomes(logins: DataFrame) -> DataFrame:
    """Return the ``explode_by_entity`` rows with only the columns needed to compute counts."""
    return explode_by_entity(logins).select(
        "party",
        "seq",
        "event_time",
        "role",
        when(is_successful_login(), 1).otherwise(0).alias("successes"),
        when(is_failure(), 1).otherwise(0).alias("failures"),
    )


def compute_entity_counts(
    logins: DataFrame,
    initial_counts: DataFrame | None = None,
    prior_outcomes: DataFrame | None = None,
) -> DataFrame:
    """Compute running counts per login and entity: prior successes, and failures up to the login.

    Logins are counted in order of event time, then ``seq``, together with any
    ``get_entity_outcomes`` rows in ``prior_outcomes``. ``initial_counts`` gives the ``successes``
    and ``failures`` of each ``party`` before all of those rows.
    """
    outcomes = get_entity_outcomes(logins)
    deltas = _steps(
        outcomes if prior_outcomes is None else outcomes.unionByName(prior_outcomes)
    )
    timeline = Timeline(deltas, ["party"], ["at", "sign", "seq"])
    if initial_counts is not None:
        initial_sort_keys = {
            "at": unix_micros(min_timestamp()),
            "sign": lit(0),
            "seq": lit(0),
        }
        deltas = deltas.unionByName(
            initial_counts.withColumns(initial_sort_keys), allowMissingColumns=True
        )
    sign, failures = col("sign"), col("failures")
    running_counts = timeline.scan(
        deltas.withColumn("own_success", col("successes")),
        successes=running_sum(col("successes")),
        failures=running_sum(when(sign >= 0, failures).otherwise(0)),
        recent_failures=running_sum(sign * failures),
    )
    counts = running_counts.withColumn(
        "successes", col("successes") - col("own_success")
    )
    return counts.filter(sign == 1).select("seq", "role", *COUNTER_NAMES)


def with_entity_counts(logins: DataFrame, entity_counts: DataFrame) -> DataFrame:
    """Pivot ``compute_entity_counts`` output onto logins, as columns such as ``address_failures``."""
    columns = {
        f"{entity_type}_{counter}": F.max(when(col("role") == index, col(counter)))
        for index, entity_type in enumerate(ENTITY_KEYS)
        for counter in COUNTER_NAMES
    }
    # A login's entities are in different partitions, so map-side aggregation would only widen rows.
    by_login = entity_counts.repartition("seq").groupBy("seq")
    pivoted = by_login.agg(*(column.alias(name) for name, column in columns.items()))
    return logins.join(pivoted, "seq", "left").fillna(0, list(columns))


def build_feature_columns() -> dict[str, Column]:
    """Build the model's feature expressions over ``with_entity_counts`` output. None is ever null."""
    indicators = {
        "failed": is_failure(),
        "unknown_device": col("device") == UNKNOWN_DEVICE,
        "corporate_device": col("device") == CORPORATE_DEVICE,
        "night": utc_hour("event_time") < _NIGHT_END_HOUR,
        "known_pair": col("pair_successes") > 0,
        "known_user_elsewhere": (col("pair_successes") == 0)
        & (col("user_successes") > 0),
    }
    features = {
        name: when(condition, 1.0).otherwise(0.0)
        for name, condition in indicators.items()
    }
    for entity_type in ENTITY_KEYS:
        successes, failures, recent_failures = (
            col(f"{entity_type}_{counter}") for counter in COUNTER_NAMES
        )
        features[f"{entity_type}_failure_share"] = (failures + 0.5) / (
            failures + successes + 1
        )
        features[f"{entity_type}_recent"] = log1p(recent_failures)
    address_failure_rate = features["address_failure_share"]
    features["address_failure_weight"] = address_failure_rate**4 * log1p(
        "address_failures"
    )
    features["address_trust"] = log1p("address_successes")
    return features


def _steps(outcomes: DataFrame) -> DataFrame:
    """Emit each outcome with ``sign`` 1, and each failure again with -1 when it leaves the window."""
    signs = when(col("failures") > 0, lit([1, -1])).otherwise(lit([1]))
    delay_micros = when(col("sign") == 1, 0).otherwise(RECENT_WINDOW // ONE_MICROSECOND)
    effective_time = (unix_micros("event_time") + delay_micros).alias("at")
    deltas = outcomes.withColumn("sign", explode(signs))
    return deltas.select(
        "party", effective_time, "sign", "seq", "role", "successes", "failures"
    )
