"""Small input tables that oversample the edge cases found in real data.

All data is synthetic, including the deliberately corrupted payloads and console lines.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from functools import cache

from tests.support.avro import encode_payload, encode_varint

# Cover a UTC midnight boundary and Newfoundland's daylight saving time transition.
_START_TIMES = [
    datetime(2024, 3, day, hour, tzinfo=UTC) for day, hour in ((6, 8), (9, 23), (10, 5))
]

HOT_USER = "shared"
_USERS = (
    [HOT_USER] * 8 + [f"u{n}" for n in range(10)] + ["U1", "u1 ", "", "～", "😀", None]
)
_TEXTS = ["Ada", "Ada", "", 'q"\\\t\n\r', "名前 ", "x" * 200, None]
_COUNTRIES = ["RU", "RU", "RU", "CN", "BR", "NG", "ru", "UNKNOWN", "", None]
_DEPARTMENTS = ["ENG", "ENG", "HR", "OPS", "eng", "", None]
_SALARIES = [
    150_000.5,
    150_000.5,
    100_000.0,
    100_000.01,
    5.0,
    0.0,
    -0.0,
    -1.0,
    math.nan,
    None,
]
_DEVICES = [
    "TABLET",
    "TABLET",
    "CORPORATE_DEVICE",
    "UNKNOWN_IPA",
    "FAILED_SENSOR",
    "端末",
    "",
    None,
]
_STATUSES = (
    ["FAILED"] * 10 + ["SUCCESS"] * 5 + ["failed", "FAILED ", "MFA_FAILED", None]
)
_IP_ADDRESSES = ["10.0.0.1"] * 8 + [
    "10.0.0.2",
    "10.0.1.3",
    "2001:db8::1",
    "u1",
    "",
    None,
]

_LOGIN_FIELDS = "login_id user_id login_status device ip login_time:long"
_USER_FIELDS = "user_id name email country department_id salary:double status created_timestamp:long"
_SCHEMAS = {
    1: ("country-risk-events", "country risk_level"),
    3: ("login-events", _LOGIN_FIELDS),
    6: ("login-events", _LOGIN_FIELDS.replace("ip", "client_note ip")),
    9: ("login-events", _LOGIN_FIELDS.replace("login_time:long", "login_time")),
    10: ("login-events", _LOGIN_FIELDS.replace("login_id ", "")),
    4: ("user-events", _USER_FIELDS),
    7: ("user-events", _USER_FIELDS.replace("salary:double", "salary")),
    8: ("user-events", _USER_FIELDS.replace("email ", "")),
    2**32
    - 2: (
        "user-events",
        _USER_FIELDS.replace("name", "full_name") + " locale bonus:double",
    ),
}
_FIELD_EXTRAS = {
    "client_note": {"default": ""},
    "locale": {"default": "und"},
    "bonus": {"default": 0.0},
    "full_name": {"aliases": ["label", "name"]},
}


@cache
def awkward_tables() -> dict[str, list[dict]]:
    """Generate all edge-case input tables, with each event log in arrival order."""
    generator = _EdgeCaseGenerator(random.Random(20))
    logins = [
        generator.logged(**generator.login(), record_key=generator.pick(_USERS))
        for _ in range(1_500)
    ]
    reviewed_login_ids = sorted({row["login_id"] for row in logins if row["login_id"]})[
        ::3
    ] + ["unheard-of"]
    requests = [generator.request(request_id) for request_id in range(120)]
    messages = [generator.message() for _ in range(1_500)]
    return {
        "login_events": logins,
        "user_events": [
            generator.logged(**generator.user(_USERS[5:15] + _USERS[-4:]))
            for _ in range(130)
        ]
        + [generator.logged(**generator.user([f"idle{n}"])) for n in range(40)],
        "department_events": [generator.department() for _ in range(25)],
        "country_risk_events": [generator.risk() for _ in range(30)]
        + [generator.logged(country="RU", risk_level="HIGH", tombstone=False)],
        "user_accounts": [
            generator.account(user_id)
            for user_id in (HOT_USER, "u1", "u2", "U1", "u9", "", "idle1")
        ]
        + [generator.account(f"old{n}") for n in range(10)],
        "user_commands": [generator.command() for _ in range(400)],
        "user_lookups": requests + requests[::7],
        "topic_messages": messages + messages[::9],
        "schema_versions": [
            _build_schema_row(version, schema_id)
            for version, schema_id in enumerate(_SCHEMAS)
        ],
        "console_lines": [generator.line(line_id) for line_id in range(1_500)],
        "login_reviews": [
            generator.review(login_id) for login_id in reviewed_login_ids
        ],
        "topic_deliveries": [
            generator.delivery(message) for message in messages + messages[::9]
        ],
    }


def _build_fields(schema_id: int) -> list[dict]:
    field_specs = (entry.partition(":") for entry in _SCHEMAS[schema_id][1].split())
    return [
        {"name": name, "type": field_type or "string", **_FIELD_EXTRAS.get(name, {})}
        for name, _, field_type in field_specs
    ]


def _build_schema_row(version: int, schema_id: int) -> dict:
    return {
        "schema_id": schema_id,
        "subject": f"{_SCHEMAS[schema_id][0]}-value",
        "schema_version": version,
        "schema_json": json.dumps(
            {"type": "record", "name": "R", "fields": _build_fields(schema_id)}
        ),
    }


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice
        self.seq = -50

    def time(self) -> datetime:
        """Return a timestamp, usually within 1 ms of a five-minute mark, to hit exact boundaries."""
        jitter_ms = self.pick([0, 0, 0, -1, 1, self.chance.randrange(300_000)])
        minutes = 5 * self.pick([0, 1, 2, 3, 4, 10, 11, 12, 14, 24])
        return self.pick(_START_TIMES) + timedelta(
            minutes=minutes, milliseconds=jitter_ms
        )

    def logged(self, **fields: object) -> dict:
        self.seq += self.chance.randint(1, 9)
        event_time = self.time()
        delay = timedelta(minutes=self.pick([0, 0, 0, 1, 5, -2, 3_000]))
        return {
            "seq": self.seq,
            "event_time": event_time,
            "ingest_time": event_time + delay,
            **fields,
        }

    def login(self) -> dict:
        return {
            "login_id": self.pick(
                [f"l{self.chance.randrange(2_000)}"] * 8 + ["", None]
            ),
            "user_id": self.pick(_USERS),
            "login_status": self.pick(_STATUSES),
            "device": self.pick(_DEVICES + _TEXTS[3:5]),
            "ip": self.pick(_IP_ADDRESSES),
            "login_time": self.pick(
                [1_700_000_000_000] * 3 + [0, -1, 2**63 - 1, -(2**63), None]
            ),
        }

    def user(self, user_ids: list) -> dict:
        if self.chance.random() < 0.3:
            attributes = (
                "Ada",
                "ada@example.com",
                "RU",
                "ENG",
                self.pick([150_000.5, math.nan]),
                None,
            )
        else:
            statuses = ["ACTIVE", "ACTIVE", "ACTIVE", "DELETED", "deleted", None]
            attributes = map(
                self.pick,
                (_TEXTS, _TEXTS, _COUNTRIES, _DEPARTMENTS, _SALARIES, statuses),
            )
        values = (
            self.pick(user_ids),
            *attributes,
            self.pick([1_600_000_000_000, 7, -7, None]),
        )
        return dict(
            zip((field["name"] for field in _build_fields(4)), values, strict=True)
        )

    def account(self, user_id: str) -> dict:
        required_fields = {
            "salary": self.pick(_SALARIES[:-1]),
            "created_timestamp": self.pick([7, -7]),
        }
        return self.user([user_id]) | required_fields

    def command(self) -> dict:
        op = self.pick(["CREATE"] * 5 + ["UPDATE"] * 5 + ["DELETE", "create", ""])
        return self.logged(op=op, **self.user(_USERS + [None] * 3))

    def department(self) -> dict:
        return self.logged(
            department_id=self.pick(_DEPARTMENTS + ["EMPTY"]),
            department_name=self.pick(_TEXTS),
            department_budget=self.pick([1e6, 2e6, 0.0, None]),
            tombstone=self.chance.random() < 0.3,
        )

    def risk(self) -> dict:
        return self.logged(
            country=self.pick(_COUNTRIES),
            risk_level=self.pick(["HIGH", "HIGH", "LOW", "high", None]),
            tombstone=self.chance.random() < 0.3,
        )

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "request_time": self.time(),
            "endpoint": self.pick(["user", "fraud-activity", "fraud-activity", "USER"]),
            "user_id": self.pick(_USERS[:-1] + ["nobody"]),
        }

    def review(self, login_id: str) -> dict:
        is_fraud = self.pick([True, False, False, None])
        return {"login_id": login_id, "reviewed_at": self.time(), "is_fraud": is_fraud}

    def message(self) -> dict:
        schema_id = self.pick([*_SCHEMAS, 3, 3, 3, 3, 6, 6, 4])
        topic = _SCHEMAS[schema_id][0]
        key = self.pick(_USERS)
        payload = self.damaged(encode_payload(schema_id, self.values(schema_id)))
        if topic == "country-risk-events":
            key = self.pick(_COUNTRIES)
        elif self.chance.random() < 0.08:
            topic = self.pick(
                ["fraud-alerts", "fraud_alerts", "Login-Events", "007", "a=b/c"]
            )
            payload = self.pick(
                [b" ALERT 6\r\n", b"\t \n", b"\x0bx\xc2\xa0", b"\xf0\x9f!\xed\xa0"]
            )
        row = self.logged()
        # Keep event time roughly in offset order, or a detector with no grace period would drop everything as late.
        event_time = _START_TIMES[1] + timedelta(
            seconds=row["seq"] // 3 - self.pick([0, 0, 0, 30, 600])
        )
        return {
            "topic": topic,
            "topic_partition": self.pick([0, 0, 1, 2]),
            "topic_offset": row["seq"],
            "event_time": event_time,
            "record_key": key,
            "payload": payload,
        }

    def delivery(self, message: dict) -> dict:
        """Return the message produced on or near an hour boundary and ingested early, on time or late."""
        hour_start = message["event_time"].replace(minute=0, second=0)
        event_time = hour_start + timedelta(
            minutes=[0, 0, 20, 59][message["topic_offset"] % 4]
        )
        delay = timedelta(minutes=self.pick([0, -70, 1, 40, 60, 61, 300]))
        return message | {"event_time": event_time, "ingest_time": event_time + delay}

    def values(self, schema_id: int) -> list:
        record = (
            self.user(_USERS)
            | self.login()
            | {"risk_level": self.pick(["HIGH"] * 3 + ["LOW"])}
        )
        python_types = {"string": str, "long": int, "double": float}
        return [
            python_types[field["type"]](
                0 if record.get(field["name"]) is None else record[field["name"]]
            )
            for field in _build_fields(schema_id)
        ]

    def damaged(self, payload: bytes) -> bytes | None:
        if self.chance.random() < 0.8:
            return payload
        position = self.chance.randrange(len(payload))
        random_byte = bytes([self.chance.randrange(256)])
        return self.pick(
            [
                None,
                payload[:position],
                payload[: position % 6],
                payload + random_byte,
                payload[:position] + random_byte + payload[position + 1 :],
                payload[:5] + encode_varint(self.pick([-3, 2**62])) + payload[6:],
                encode_payload(self.pick([1, 4, 99]), []) + payload[5:],
                b'{"login_status":"FAILED"}',
            ]
        )

    def line(self, line_id: int) -> dict:
        members = list(self.login().items())
        unexpected_values = [
            1,
            1.0,
            1e3,
            2**63,
            "12",
            True,
            None,
            [],
            {"ip": "inner"},
            "\\u0041",
        ]
        for _ in range(self.pick([0, 0, 1, 2])):
            name = self.pick(["login_time", "ip", "device", "IP", "extra", "_seal"])
            members.insert(
                self.chance.randrange(8), (name, self.pick(unexpected_values))
            )
        ascii_only = self.chance.random() < 0.5
        serialized_members = (
            f'"{name}": {json.dumps(value, ensure_ascii=ascii_only)}'
            for name, value in members
        )
        text = "{" + ",".join(serialized_members) + "}"
        position = self.chance.randrange(len(text))
        suffixes = [
            " \t\r\n",
            " x",
            "]",
            "}",
            ",",
            "," + text,
            text,
            ',{"_seal":"0"}]',
            "\0",
            "//",
        ]
        insertions = [
            '"',
            "\\",
            ",",
            "\t",
            "0",
            "-",
            "}",
            "'",
            "NaN",
            "/**/",
            " ",
            "e1",
        ]
        variants = [
            text[:position],
            text + self.pick(suffixes),
            text[:position] + self.pick(insertions) + text[position:],
            text[:position] + text[position + 1 :],
            self.pick(
                [" " + text, f"[{text}]", text.replace('"', "'"), "INFO {}", "{}"]
            ),
        ]
        return {
            "line_id": line_id,
            "dump_file": "d",
            "line_text": self.pick([text, *variants]),
        }
