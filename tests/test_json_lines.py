"""Check JSON Lines parsing and export against Python's ``json`` module."""

import json

from latchwork.logins.queries import export_json, parse_json_lines
from latchwork.schemas import LOGIN_FIELDS
from tests.support.compare import assert_same_rows, collect_rows, table_rows


def parse_strict_json(line: str) -> dict:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    fields = dict.fromkeys(LOGIN_FIELDS)
    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return fields | {"raw": line}
    for name in fields:
        value = parsed.get(name)
        if name == "login_time":
            fields[name] = (
                value if type(value) is int and -(2**63) <= value < 2**63 else None
            )
        elif isinstance(value, str):
            fields[name] = value.encode(errors="replace").decode()
    return fields | {"raw": None}


def test_parse_json_lines_matches_strict_parser(spark, folder):
    expected = [
        {"line_id": row["line_id"], **parse_strict_json(row["line_text"])}
        for row in table_rows(folder, "console_lines")
        if row["line_text"].startswith("{")
    ]
    assert_same_rows(parse_json_lines(spark, folder), expected)


def test_export_json_round_trips_losslessly(spark, folder):
    columns = ["seq", *LOGIN_FIELDS]
    exported = collect_rows(export_json(spark, folder))
    for row in exported:
        parsed = json.loads(row.pop("line"))
        assert list(parsed.items()) == [(name, row[name]) for name in columns]
    expected = [
        {name: row[name] for name in columns}
        for row in table_rows(folder, "login_events")
    ]
    assert_same_rows(exported, expected)
