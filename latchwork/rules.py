"""The service's business rules: status codes, thresholds and alert messages."""

from dataclasses import dataclass
from datetime import timedelta

# Codes used in records. Comparisons are exact: case and whitespace matter.
FAILED = "FAILED"
SUCCESS = "SUCCESS"
DELETED = "DELETED"
CORPORATE_DEVICE = "CORPORATE_DEVICE"
UNKNOWN_DEVICE = "UNKNOWN_IPA"
HIGH_RISK = "HIGH"
LOW_RISK = "LOW"

# High-risk rule criteria: the user's country, salary, and how recent the user record must be.
HIGH_RISK_COUNTRIES = ("RU", "CN", "NG")
SALARY_LIMIT = 100_000.0
JOIN_WINDOW = timedelta(hours=1)

# Alert message prefix, followed by the number of failed attempts.
ALERT_PREFIX = "FRAUD_ALERT - Failed Attempts: "


@dataclass(frozen=True)
class BurstRule:
    """Defines a burst as more than ``threshold`` failed logins within one ``window``."""

    window: timedelta = timedelta(minutes=10)
    threshold: int = 5


DEFAULT_BURST_RULE = BurstRule()
