"""Login traffic metrics in hopping windows, for batch and streaming input."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, hll_sketch_estimate, hll_union_agg

from latchwork.functions.logins import is_failure, is_successful_login
from latchwork.functions.sketches import build_hll_sketch
from latchwork.functions.time import shift_timestamp, window_end
from latchwork.operators.windows import (
    aggregate_windows,
    hopping_counts,
    explode_panes_to_windows,
)
from latchwork.sources.keyed_table import KeyedTable
from latchwork.streaming.job import StreamJob
from latchwork.streaming.lateness import drop_late_rows

HOP_SIZE = timedelta(minutes=30)
HOP_ADVANCE = timedelta(minutes=5)

_WINDOW_COLUMNS = ("window_start", "window_end")


def hopping_stats(
    logins: DataFrame, size: timedelta = HOP_SIZE, advance: timedelta = HOP_ADVANCE
) -> DataFrame:
    """Count failures and successes per user and window. Other statuses count as neither."""
    conditions = {"fail_count": is_failure(), "success_count": is_successful_login()}
    # A stream should emit only the windows that changed, so group by window directly.
    if logins.isStreaming:
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        return aggregate_windows(logins, ["user_id"], counts, size, advance)
    return hopping_counts(logins, "user_id", conditions, size, advance)


def start_hopping_stats(
    job: StreamJob, logins: DataFrame, lateness: timedelta | None = None
) -> KeyedTable:
    """Maintain a table of ``hopping_stats``. Each batch upserts only the windows it changed."""
    stats = hopping_stats(_drop_late_logins(job, "logins", logins, lateness))
    return job.store_table("hopping_stats", stats, ["user_id", "window_start"])


def start_attack_breadth(
    job: StreamJob, logins: DataFrame, lateness: timedelta | None = None
) -> KeyedTable:
    """Maintain per-window failure counts and estimates of the distinct users and IPs involved.

    State is two HLL sketches of a few kilobytes per five-minute pane, regardless of attack size.
    Each batch upserts the panes it changed and recomputes the windows that contain them.
    """
    failures = _drop_late_logins(
        job, "failed_logins", logins.filter(is_failure()), lateness
    )
    sketches = {
        "users": build_hll_sketch("user_id"),
        "addresses": build_hll_sketch("ip"),
    }
    metrics = {"failed_count": count("*"), **sketches}
    pane_updates = aggregate_windows(
        failures, [], [agg.alias(name) for name, agg in metrics.items()], HOP_ADVANCE
    )

    def merge_panes(panes: DataFrame) -> DataFrame:
        estimates = [
            hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketches
        ]
        by_window = explode_panes_to_windows(panes, HOP_SIZE, HOP_ADVANCE).groupBy(
            *_WINDOW_COLUMNS
        )
        return by_window.agg(F.sum("failed_count").alias("failed_count"), *estimates)

    pane_table = job.table(
        "attack_panes", pane_updates.schema, ["window_start"], time="window_start"
    )
    breadth_table = job.table(
        "attack_breadth", merge_panes(pane_updates).schema, ["window_start"]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        pane_table.upsert(batch, batch_id)
        changed_windows = explode_panes_to_windows(
            pane_table.changes.read_batch(batch_id), HOP_SIZE, HOP_ADVANCE
        )
        last_panes = changed_windows.select(
            shift_timestamp("window_end", -HOP_ADVANCE).alias("window_start")
        )
        input_panes = pane_table.rows_for(
            explode_panes_to_windows(last_panes, HOP_SIZE, HOP_ADVANCE), batch_id + 1
        )
        breadth_table.upsert(
            merge_panes(input_panes).join(changed_windows, "window_start", "left_semi"),
            batch_id,
        )

    job.each_batch("attack_breadth", pane_updates, upsert_batch, mode="update")
    return breadth_table


def _drop_late_logins(
    job: StreamJob, name: str, logins: DataFrame, lateness: timedelta | None
) -> DataFrame:
    """Drop logins whose earliest window has closed, so each counts in all its windows or none."""
    projected = logins.select("seq", "event_time", "user_id", "login_status", "ip")
    return drop_late_rows(
        job, name, projected, lateness, window_end("event_time", HOP_ADVANCE)
    )
