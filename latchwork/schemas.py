"""Explicit schemas for the input tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def layout(**columns: DataType) -> StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extended(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with ``columns`` appended."""
    return StructType([*schema, *layout(**columns)])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


USER_FIELDS = {
    "user_id": STRING,
    "name": STRING,
    "email": STRING,
    "country": STRING,
    "department_id": STRING,
    "salary": DOUBLE,
    "status": STRING,
    "created_timestamp": LONG,
}
LOGIN_FIELDS = {
    "login_id": STRING,
    "user_id": STRING,
    "login_status": STRING,
    "device": STRING,
    "ip": STRING,
    "login_time": LONG,
}
DEPARTMENT_FIELDS = {
    "department_id": STRING,
    "department_name": STRING,
    "department_budget": DOUBLE,
}
RISK_FIELDS = {"country": STRING, "risk_level": STRING}

# ``seq`` is a row's sequence number in its log; ``event_time`` is used for windows and joins.
LOG_POSITION_FIELDS = {"seq": LONG, "event_time": TIMESTAMP}
_ENVELOPE_FIELDS = {
    **LOG_POSITION_FIELDS,
    "ingest_time": TIMESTAMP,
    "record_key": STRING,
}

LOGIN_EVENTS_SCHEMA = layout(**_ENVELOPE_FIELDS, **LOGIN_FIELDS)
USER_EVENTS_SCHEMA = layout(**_ENVELOPE_FIELDS, **USER_FIELDS)
USER_STREAM = drop_fields(USER_EVENTS_SCHEMA, "created_timestamp")
USER_ACCOUNTS_SCHEMA = layout(**USER_FIELDS)
USER_COMMANDS_SCHEMA = drop_fields(
    layout(**LOG_POSITION_FIELDS, op=STRING, **USER_FIELDS), "created_timestamp"
)
TOPIC_MESSAGES_SCHEMA = layout(
    topic=STRING,
    topic_partition=INT,
    topic_offset=LONG,
    event_time=TIMESTAMP,
    record_key=STRING,
    payload=BINARY,
)

TABLE_SCHEMAS = {
    "login_events": LOGIN_EVENTS_SCHEMA,
    "user_events": USER_EVENTS_SCHEMA,
    "department_events": layout(
        **LOG_POSITION_FIELDS, **DEPARTMENT_FIELDS, tombstone=BOOLEAN
    ),
    "country_risk_events": layout(
        **LOG_POSITION_FIELDS, **RISK_FIELDS, tombstone=BOOLEAN
    ),
    "user_accounts": USER_ACCOUNTS_SCHEMA,
    "user_commands": USER_COMMANDS_SCHEMA,
    "user_lookups": layout(
        request_id=LONG, request_time=TIMESTAMP, endpoint=STRING, user_id=STRING
    ),
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "topic_deliveries": extended(TOPIC_MESSAGES_SCHEMA, ingest_time=TIMESTAMP),
    "schema_versions": layout(
        schema_id=LONG, subject=STRING, schema_version=INT, schema_json=STRING
    ),
    "console_lines": layout(line_id=LONG, dump_file=STRING, line_text=STRING),
    "login_reviews": layout(login_id=STRING, reviewed_at=TIMESTAMP, is_fraud=BOOLEAN),
}
