"""The service's topic names and the schemas used to read and write them."""

from typing import NamedTuple

from latchwork.functions.avro import Field, RecordSchema
from latchwork.schemas import DEPARTMENT_FIELDS, LOGIN_FIELDS, RISK_FIELDS, USER_FIELDS
from latchwork.sources.registry import SUBJECT_SUFFIX, SchemaVersion


class TopicFormat(NamedTuple):
    """A topic's serialization format: the message ``key`` field and the record schema."""

    topic: str
    key: str
    schema_id: int
    record: RecordSchema

    def registration(self) -> SchemaVersion:
        """Return the schema as version 1 of the topic's registry subject."""
        return SchemaVersion(
            self.schema_id, self.topic + SUBJECT_SUFFIX, 1, self.record
        )


LOGIN_TOPIC = "login-events"
USER_TOPIC = "user-events"
DEPARTMENT_TOPIC = "department-events"
RISK_TOPIC = "country-risk-events"
ALERT_TOPIC = "fraud-alerts"

# Topics with plain-text payloads rather than Avro.
TEXT_TOPICS = (ALERT_TOPIC, "fraud_alerts")

RISK_FORMAT = TopicFormat(RISK_TOPIC, "country", 1, RecordSchema.of(RISK_FIELDS))
DEPARTMENT_FORMAT = TopicFormat(
    DEPARTMENT_TOPIC, "department_id", 2, RecordSchema.of(DEPARTMENT_FIELDS)
)
LOGIN_FORMAT = TopicFormat(LOGIN_TOPIC, "user_id", 3, RecordSchema.of(LOGIN_FIELDS))
USER_FORMAT = TopicFormat(USER_TOPIC, "user_id", 4, RecordSchema.of(USER_FIELDS))

# Topic format by table name. Changelogs come first so that, when tables are written in this order,
# a job streaming the event logs can see the changelog updates from the same batch.
TABLE_FORMATS = {
    "department_events": DEPARTMENT_FORMAT,
    "country_risk_events": RISK_FORMAT,
    "user_events": USER_FORMAT,
    "login_events": LOGIN_FORMAT,
}
CHANGELOG_TOPICS = (DEPARTMENT_TOPIC, RISK_TOPIC)

LATEST_LOGIN_SCHEMA_ID = 6
LATEST_LOGIN_SCHEMA = RecordSchema(
    (
        Field("login_id", "string"),
        Field("user_id", "string"),
        Field("login_status", "string"),
        Field("device", "string"),
        Field("client_note", "string", has_default=True, default=""),
        Field("ip", "string"),
        Field("login_time", "long"),
    )
)

LATEST_USER_SCHEMA = RecordSchema(
    (
        Field("user_id", "string"),
        Field("full_name", "string", aliases=("name",)),
        Field("email", "string"),
        Field("country", "string"),
        Field("department_id", "string"),
        Field("salary", "double"),
        Field("status", "string"),
        Field("created_timestamp", "long"),
        Field("locale", "string", has_default=True, default="und"),
        Field("bonus", "double", has_default=True, default=0.0),
    )
)
