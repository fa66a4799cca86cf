"""Shared CLI options. Each command accepts the options that match its parameter names."""

import re
from argparse import ArgumentTypeError
from datetime import timedelta

from latchwork.catalog import get_all_queries
from latchwork.enrichment.risk_as_of import DEFAULT_MAX_WAIT
from latchwork.rules import DEFAULT_BURST_RULE, SALARY_LIMIT
from latchwork.topics.formats import TABLE_FORMATS
from latchwork.topics.publishing import TOPIC_PARTITIONS

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``10m``, ``24h`` or ``4d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ArgumentTypeError(
            f"{text!r} is not a duration such as 30s, 10m, 24h or 4d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def duration_or_unlimited(text: str) -> timedelta | None:
    """Parse a duration, returning None for ``unlimited``."""
    return None if text == "unlimited" else duration(text)


def location(text: str) -> tuple[str, str]:
    """Parse ``TABLE=PATH`` into a ``(table, path)`` tuple."""
    table, _, path = text.partition("=")
    if not path:
        raise ArgumentTypeError(f"{text!r} is not of the form TABLE=PATH")
    return table, path


OPTIONS = {
    "tables": {"required": True, "help": "folder of the input tables"},
    "format": {
        "default": "parquet",
        "choices": ["parquet", "json"],
        "help": "format of the input",
    },
    "table": {
        "type": location,
        "action": "append",
        "default": [],
        "metavar": "TABLE=PATH",
        "help": "a table that lies elsewhere, or topic_messages=kafka://SERVERS/TOPICS; repeatable",
    },
    "files_per_batch": {
        "type": int,
        "help": "most input files that a stream takes in at once",
    },
    "output": {"required": True, "help": "folder to write to"},
    "save": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "progress": {
        "required": True,
        "help": "folder of the job's checkpoints, and so its identity",
    },
    "every": {
        "type": duration,
        "help": "keep running at this pace; without it, catch up and end",
    },
    "lateness": {
        "type": duration_or_unlimited,
        "help": "how long to wait for late rows, which are then set aside (default: unlimited)",
    },
    "patience": {
        "type": duration_or_unlimited,
        "default": DEFAULT_MAX_WAIT,
        "help": "how long a record waits for risk changes, or 'unlimited' (default: 1h)",
    },
    "flush": {
        "action": "store_true",
        "help": "after catching up, release all waiting records",
    },
    "log": {
        "required": True,
        "choices": list(TABLE_FORMATS),
        "help": "the table to publish",
    },
    "partitions": {
        "type": int,
        "default": TOPIC_PARTITIONS,
        "help": "default: %(default)s",
    },
    "window": {
        "type": duration,
        "default": DEFAULT_BURST_RULE.window,
        "help": "default: 10m",
    },
    "threshold": {
        "type": int,
        "default": DEFAULT_BURST_RULE.threshold,
        "help": "alert above this many failures (default: %(default)s)",
    },
    "salary_limit": {
        "type": float,
        "default": SALARY_LIMIT,
        "help": "salaries above this are high (default: %(default)s)",
    },
    "shared_accounts": {
        "nargs": "*",
        "default": [],
        "help": "users too busy for one task",
    },
    "send_to": {"metavar": "SERVERS", "help": "Kafka servers to send the alerts on to"},
    "target": {"required": True, "help": "a folder, or the JDBC URL of a database"},
    "statement": {"required": True, "help": "a SELECT in Spark SQL"},
    "name": {
        "required": True,
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "a name from the 'list' command",
    },
    "folder": {"required": True, "help": "folder of the input tables, as Parquet"},
    "topic": {"required": True, "help": "name of the topic"},
    "op": {
        "required": True,
        "choices": ["insert", "patch", "delete"],
        "help": "what to apply",
    },
    "counts": {"required": True, "help": "output folder of a 'stream-counts' job"},
    "user_ids": {"nargs": "+", "required": True, "help": "the users to answer for"},
    "users": {"required": True, "help": "Parquet table of users"},
    "count": {"type": int, "required": True, "help": "number of users"},
    "seed": {"type": int, "default": 0, "help": "the same seed gives the same rows"},
}
