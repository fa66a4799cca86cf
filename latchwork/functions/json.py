"""Strict JSON Lines helpers. By default, ``from_json`` ignores trailing text and coerces types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, VariantType

from latchwork.schemas import layout

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json_line(col_names: Iterable[str]) -> Column:
    """Serialize the columns, in order, as a single-line JSON object that includes null fields."""
    return to_json(struct(*col_names), {"ignoreNullFields": "false"})


def is_single_json_object(line: Column) -> Column:
    """Return true where ``line`` is exactly one strict JSON object, ignoring whitespace.

    The line is parsed as the first element of an array that ends in a sentinel. The sentinel is
    found as the second element only if the object is complete and has no trailing content.
    Its value is the line's own hash, which the line cannot contain.
    """
    sentinel = xxhash64(line).cast("string")
    array_json = concat(lit("["), line, lit(',{"_seal":"'), sentinel, lit('"}]'))
    elements = from_json(
        array_json, "array<struct<_seal: string>>", _STRICT_JSON_OPTIONS
    )
    return get(elements, 1)["_seal"].eqNullSafe(sentinel)


def parse_json_fields(line: Column, field_names: Iterable[str]) -> Column:
    """Parse fields into a struct of variants, preserving JSON types. Duplicate keys use the last value."""
    return from_json(
        line, layout(**dict.fromkeys(field_names, VariantType())), _STRICT_JSON_OPTIONS
    )


def extract_typed_fields(
    parsed: Column, field_types: Mapping[str, DataType]
) -> list[Column]:
    """Return one typed column per field of a ``parse_json_fields`` struct, null on a type mismatch."""
    return [
        when(
            schema_of_variant(parsed[name]) == data_type.simpleString().upper(),
            parsed[name].try_cast(data_type),
        ).alias(name)
        for name, data_type in field_types.items()
    ]
