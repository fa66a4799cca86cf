"""A deliberately simple, byte-by-byte reference Avro codec for validating the library's codec."""

import io
import json
import struct
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from tests.support.compare import table_rows


class DecodedMessage(NamedTuple):
    """A raw message with its schema ID and either the decoded record or an error code."""

    message: dict
    schema_id: int | None
    error: str | None
    record: dict | None


def encode_varint(number: int) -> bytes:
    """Encode a long as a zigzag varint."""
    remaining = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def body(values: Sequence[str | int | float]) -> bytes:
    """Encode a record body, inferring each value's Avro type from its Python type."""
    encoded = b""
    for value in values:
        if isinstance(value, str):
            encoded += encode_varint(len(value.encode())) + value.encode()
        else:
            encoded += (
                encode_varint(value)
                if isinstance(value, int)
                else struct.pack("<d", value)
            )
    return encoded


def encode_payload(schema_id: int, values: Sequence[str | int | float]) -> bytes:
    """Encode a payload in Confluent wire format: magic byte, schema ID and record body."""
    return b"\0" + schema_id.to_bytes(4, "big") + body(values)


def decode_record(data: bytes, field_types: Sequence[str]) -> list | None:
    """Decode one record's values, or return None if the data is malformed or has trailing bytes."""
    stream = io.BytesIO(data)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(data) - stream.tell():
            raise ValueError("cut off")
        return stream.read(size)

    def read_long() -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = read_bytes(1)
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80 and zigzag < 2**64:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("not a long")

    readers = {
        "long": read_long,
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "string": lambda: read_bytes(read_long()).decode(),
    }
    try:
        values = [readers[field_type]() for field_type in field_types]
    except ValueError:
        return None
    return None if stream.read() else values


def load_registered_schemas(input_dir: str) -> dict[tuple[str, int], list[dict]]:
    """Return the fields of each registered schema, keyed by subject and schema ID."""
    return {
        (row["subject"], row["schema_id"]): json.loads(row["schema_json"])["fields"]
        for row in table_rows(input_dir, "schema_versions")
    }


def decode_messages(input_dir: str, *topics: str) -> list[DecodedMessage]:
    """Deduplicate and decode messages from the given topics, or all topics if none are given."""
    schemas = load_registered_schemas(input_dir)
    distinct_rows = {
        tuple(row.values()): row for row in table_rows(input_dir, "topic_messages")
    }
    selected_rows = (
        row for row in distinct_rows.values() if not topics or row["topic"] in topics
    )
    return [_decode(row, schemas) for row in selected_rows]


def _decode(message: dict, schemas: Mapping) -> DecodedMessage:
    payload = message["payload"]
    if payload is None:
        return DecodedMessage(message, None, "null_payload", None)
    if len(payload) < 5 or payload[0] != 0:
        return DecodedMessage(message, None, "bad_header", None)
    schema_id = int.from_bytes(payload[1:5], "big")
    fields = schemas.get((message["topic"] + "-value", schema_id))
    if fields is None:
        return DecodedMessage(message, schema_id, "unknown_schema", None)
    values = decode_record(payload[5:], [field["type"] for field in fields])
    if values is None:
        return DecodedMessage(message, schema_id, "bad_body", None)
    field_names = [field["name"] for field in fields]
    return DecodedMessage(
        message, schema_id, None, dict(zip(field_names, values, strict=True))
    )
