"""Column expression helpers for numbers, identifiers and field names."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    isnan,
    lit,
    md5,
    regexp_replace,
    when,
)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in names), lit(True))


def nan_to_null(name: str) -> Column:
    """Replace NaN with null in a double column."""
    return when(~isnan(name), col(name))


def is_above(name: str, threshold: float) -> Column:
    """Return ``column > threshold``, but false for NaN, which Spark orders above every number."""
    return (col(name) > threshold) & ~isnan(name)


def deterministic_uuid(text: Column) -> Column:
    """Return the MD5 hash of ``text`` in the 8-4-4-4-12 UUID format."""
    return regexp_replace(md5(text), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with commas, in order; empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from one JSON string, because ``lit`` makes a JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)
