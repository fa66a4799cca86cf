"""Column expressions for framed Avro messages: a zero magic byte, a four-byte schema id, one record."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    length,
    lit,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from latchwork.errors import SchemaError
from latchwork.functions import avro_binary
from latchwork.functions.avro_binary import (
    ARROW_TYPES,
    WireType,
    read_records,
    write_records,
)
from latchwork.schemas import BINARY

# Pickle the codec by value with the UDFs, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_binary)

HEADER_BYTES = 5
_SPARK_TYPES = {
    avro_type: from_arrow_type(arrow_type)
    for avro_type, arrow_type in ARROW_TYPES.items()
}


@dataclass(frozen=True)
class Field:
    """A field of a flat Avro record."""

    name: str
    kind: str
    aliases: tuple[str, ...] = ()
    has_default: bool = False
    default: str | int | float | None = None
    null_branch: int | None = None

    @classmethod
    def from_avro(cls, field_def: Mapping) -> Field:
        """Parse one entry of an Avro schema's ``fields``."""
        avro_type, null_branch = field_def["type"], None
        if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
            null_branch = avro_type.index("null")
            avro_type = avro_type[1 - null_branch]
        if isinstance(avro_type, dict) and avro_type["type"] in tuple(_SPARK_TYPES):
            avro_type = avro_type["type"]
        return cls(
            field_def["name"],
            (
                avro_type
                if isinstance(avro_type, str)
                else json.dumps(avro_type, sort_keys=True)
            ),
            tuple(field_def.get("aliases", ())),
            "default" in field_def,
            field_def.get("default"),
            null_branch,
        )

    def to_avro(self) -> dict:
        """Return the Avro field definition, in the format that ``from_avro`` parses."""
        type_by_null_branch = {
            None: self.kind,
            0: ["null", self.kind],
            1: [self.kind, "null"],
        }
        field_def = {
            "name": self.name,
            "type": type_by_null_branch[self.null_branch],
            "aliases": self.aliases,
        }
        return field_def | ({"default": self.default} if self.has_default else {})


@dataclass(frozen=True)
class RecordSchema:
    """The schema of a flat Avro record, with fields in serialization order.

    With ``follows_renames``, a reader schema also matches writer fields that list their former name
    as an alias, so it needs no change when a producer renames a field.
    """

    fields: tuple[Field, ...]
    follows_renames: bool = False

    @classmethod
    def from_json(cls, schema_json: str) -> RecordSchema:
        """Parse an Avro schema from JSON. A non-record schema is returned as unsupported."""
        try:
            document = json.loads(schema_json)
            if not (isinstance(document, dict) and "fields" in document):
                return cls((Field("", json.dumps(document, sort_keys=True)),))
            return cls(tuple(map(Field.from_avro, document["fields"])))
        except (ValueError, KeyError, TypeError) as error:
            raise SchemaError(f"not an Avro schema: {schema_json!r}") from error

    @classmethod
    def of(
        cls,
        columns: Mapping[str, DataType],
        optional: bool = False,
        follows_renames: bool = False,
    ) -> RecordSchema:
        """Build a record schema from Spark column types, with all fields required or all optional."""
        avro_types = {
            spark_type: avro_type
            for avro_type, spark_type in _SPARK_TYPES.items()
            if avro_type != "null"
        }
        field_kwargs = {"has_default": True, "null_branch": 0} if optional else {}
        fields = tuple(
            Field(name, avro_types[spark_type], **field_kwargs)
            for name, spark_type in columns.items()
        )
        return cls(fields, follows_renames)

    def to_json(self) -> str:
        """Serialize the schema as Avro schema JSON."""
        fields = [field.to_avro() for field in self.fields]
        return json.dumps({"type": "record", "name": "Record", "fields": fields})

    @property
    def names(self) -> list[str]:
        """The names of all fields."""
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable fields."""
        return [field.name for field in self.fields if field.null_branch is None]

    @property
    def is_supported(self) -> bool:
        """Whether every field has a primitive type, optional or not."""
        return all(field.kind in _SPARK_TYPES for field in self.fields)

    def match(self, reader_field: Field, follow_renames: bool = False) -> Field | None:
        """Return the field matching ``reader_field`` by name, falling back to its aliases in order."""
        by_alias = {
            name: field
            for field in self.fields
            for name in field.aliases
            if follow_renames
        }
        by_name = by_alias | {field.name: field for field in self.fields}
        candidate_names = (reader_field.name, *reader_field.aliases)
        return next(
            (by_name[name] for name in candidate_names if name in by_name), None
        )

    def problem_reading(self, writer: RecordSchema) -> str | None:
        """Return why this schema cannot read data written with ``writer``, or None if compatible."""
        matches = [
            (field, writer.match(field, self.follows_renames)) for field in self.fields
        ]
        if any(
            writer_field and writer_field.kind != field.kind
            for field, writer_field in matches
        ):
            return "type_change"
        if any(
            not writer_field and not field.has_default
            for field, writer_field in matches
        ):
            return "missing_field"
        return None


def parse_schema_id(payload: Column) -> Column:
    """Extract the unsigned schema id from a payload, or null if the header is missing or invalid."""
    is_framed = (length(payload) >= HEADER_BYTES) & (
        substring(payload, 1, 1) == b"\x00"
    )
    return when(is_framed, conv(F.hex(substring(payload, 2, 4)), 16, 10).cast("long"))


def encode_record(schema_id: int, schema: RecordSchema) -> Column:
    """Encode the columns in ``schema`` as a framed message, or null if a required column is null."""
    wire_types = _get_wire_types(schema)

    @arrow_udf(BINARY)
    def encode_avro(*columns: pa.Array) -> pa.Array:
        return write_records(columns, wire_types)

    columns = (
        col(field.name).cast(_SPARK_TYPES[field.kind]) for field in schema.fields
    )
    return concat(lit(b"\x00" + schema_id.to_bytes(4, "big")), encode_avro(*columns))


def decode_record(
    payload: Column,
    schema_id: Column,
    writers: Mapping[int, RecordSchema],
    reader: RecordSchema,
) -> Column:
    """Decode a payload into a struct of ``reader`` fields, using the writer schema for ``schema_id``.

    The result is null unless the id is in ``writers`` and the body is exactly one valid record. A
    field missing from the writer schema takes its default, and one with a mismatched type is null.
    """
    _require_supported(reader)
    decode_plans = {
        writer_id: (
            _get_wire_types(writer),
            [_resolve_field_source(f, writer, reader) for f in reader.fields],
        )
        for writer_id, writer in writers.items()
        if writer.is_supported
    }
    arrow_fields = [
        pa.field(field.name, ARROW_TYPES[field.kind]) for field in reader.fields
    ]
    return_type = StructType(
        [StructField(f.name, _SPARK_TYPES[f.kind]) for f in reader.fields]
    )

    @arrow_udf(return_type)
    def decode_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        writer_ids = np.asarray(schema_ids.fill_null(-1))
        chunks = [pa.nulls(1, pa.struct(arrow_fields))]
        take_indices = np.zeros(len(writer_ids), np.int64)
        for writer_id in decode_plans.keys() & set(np.unique(writer_ids).tolist()):
            wire_types, sources = decode_plans[writer_id]
            row_indices = np.flatnonzero(writer_ids == writer_id)
            is_valid, writer_columns = read_records(
                bodies.take(row_indices), wire_types
            )
            columns = [
                (
                    writer_columns[source]
                    if isinstance(source, int)
                    else pa.repeat(source, len(row_indices))
                )
                for source in sources
            ]
            take_indices[row_indices] = sum(map(len, chunks)) + np.arange(
                len(row_indices)
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    columns, fields=arrow_fields, mask=pa.array(~is_valid)
                )
            )
        return pa.concat_arrays(chunks).take(take_indices)

    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    return decode_avro.asNondeterministic()(
        schema_id, substr(payload, lit(HEADER_BYTES + 1))
    )


def _resolve_field_source(
    field: Field, writer: RecordSchema, reader: RecordSchema
) -> int | pa.Scalar:
    """Return the index of the writer field matching ``field``, or a default or null scalar."""
    writer_field = writer.match(field, reader.follows_renames)
    if writer_field and writer_field.kind == field.kind:
        return writer.fields.index(writer_field)
    return pa.scalar(None if writer_field else field.default, ARROW_TYPES[field.kind])


def _get_wire_types(schema: RecordSchema) -> Sequence[WireType]:
    _require_supported(schema)
    return [WireType(field.kind, field.null_branch) for field in schema.fields]


def _require_supported(schema: RecordSchema) -> None:
    if not schema.is_supported:
        raise SchemaError(
            f"only fields of primitive types are supported: {schema.fields}"
        )
