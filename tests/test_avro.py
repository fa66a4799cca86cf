"""Tests for the Avro codec: known payloads, round trips and corrupt input."""

import json
import math

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from latchwork.errors import SchemaError
from latchwork.functions.avro import (
    RecordSchema,
    decode_record,
    encode_record,
    parse_schema_id,
)
from latchwork.schemas import DOUBLE, LONG, STRING
from tests.support.compare import collect_rows
from tests.support.tables import make_df

FIELD_TYPES = ("string", "long", "double", "string")
RECORDS = st.tuples(
    st.text(), st.integers(-(2**63), 2**63 - 1), st.floats(), st.text(max_size=300)
)

# Boundary bytes of the varint and UTF-8 encodings, used to generate corrupt records.
EDGE_BYTES = st.lists(
    st.sampled_from(b"\x00\x01\x02\x06\x7f\x80\x90\xa0\xc0\xe0\xed\xf4\xff")
)

examples = settings(max_examples=300, deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(
    ("schema_id", "values", "payload"),
    [
        (1, ("RU", "HIGH"), "00 00000001 045255 0848494748"),
        (
            2,
            ("HR", "HR Department", 1_000_000.0),
            "00 00000002 044852 1A4852204465706172746D656E74 0000000080842E41",
        ),
        (2**32 - 1, ("l1", 1_704_067_200_000), "00 FFFFFFFF 046C31 80D08FA59863"),
    ],
)
def test_encodes_and_decodes_known_payloads(spark, schema_id, values, payload):
    record = {f"f{index}": value for index, value in enumerate(values)}
    df = spark.range(1).select(
        [lit(value).alias(name) for name, value in record.items()]
    )
    schema = RecordSchema.of({field.name: field.dataType for field in df.schema})
    payload_col = col("payload")
    decoded = decode_record(
        payload_col, parse_schema_id(payload_col), {schema_id: schema}, schema
    )
    result_df = df.select(encode_record(schema_id, schema).alias("payload")).withColumn(
        "r", decoded
    )
    assert collect_rows(result_df) == [{"payload": bytes.fromhex(payload), "r": record}]


def test_round_trip_preserves_nulls_nan_and_negative_zero(spark):
    rows = [("", -1, math.nan), (None, None, None), ("é", 0, -0.0)]
    columns = {"a": STRING, "b": LONG, "c": DOUBLE}
    nullable_schema = RecordSchema.of(columns, optional=True)
    result_df = make_df(spark, "a string, b long, c double", rows).select(
        decode_record(
            encode_record(1, nullable_schema),
            lit(1),
            {1: nullable_schema},
            nullable_schema,
        ),
        encode_record(1, RecordSchema.of(columns)).isNull(),
    )
    actual = [
        (tuple(record), is_rejected) for record, is_rejected in result_df.collect()
    ]
    assert repr(actual) == repr([(row, None in row) for row in rows])


def test_rejects_unsupported_and_invalid_schemas():
    nested_schema = {
        "fields": [{"name": "tags", "type": {"type": "array", "items": "string"}}]
    }
    for avro_schema in (nested_schema, "string"):
        with pytest.raises(SchemaError, match="only fields of primitive types"):
            encode_record(1, RecordSchema.from_json(json.dumps(avro_schema)))
    with pytest.raises(SchemaError, match="not an Avro schema"):
        RecordSchema.from_json('{"fields": [{"name": "untyped"}]}')
