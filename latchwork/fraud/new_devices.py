"""Alerts for a known user's first successful login from a new device type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from latchwork.functions.logins import is_successful_login
from latchwork.functions.values import all_not_null
from latchwork.plans.scratch import cached
from latchwork.schemas import LOG_POSITION_FIELDS, LONG, STRING, layout
from latchwork.sources.batch_log import BatchLog
from latchwork.streaming.first_seen import deduplicate_stream
from latchwork.streaming.job import StreamJob
from latchwork.streaming.running_count import RunningCount

_LOGIN_FIELDS = {
    **LOG_POSITION_FIELDS,
    "user_id": STRING,
    "device": STRING,
    "ip": STRING,
}
NEW_DEVICE_SCHEMA = layout(**_LOGIN_FIELDS, known_devices=LONG)


def start_new_device_alerts(job: StreamJob, logins: DataFrame) -> BatchLog:
    """Append an alert for each successful login from a new device, except a user's first device.

    Logins must arrive in ``seq`` order. Device state never expires.
    """
    dedup_keys = ["user_id", "device"]
    successful_logins = logins.filter(
        is_successful_login() & all_not_null(dedup_keys)
    ).select(*_LOGIN_FIELDS)
    device_counter = RunningCount(
        job.spark, f"{job.output}/known_devices", layout(user_id=STRING)
    )
    alert_log = job.log("new_devices", NEW_DEVICE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_devices = device_counter.number(batch, batch_id).withColumn(
                "known_devices", col("number") - 1
            )
            alert_log.append(new_devices.filter(col("known_devices") > 0), batch_id)

    job.each_batch(
        "new_devices",
        deduplicate_stream(successful_logins, dedup_keys),
        process_batch,
        mode="update",
    )
    return alert_log
