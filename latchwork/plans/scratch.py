"""Helpers for materializing intermediate DataFrames to shared storage or caching them."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from latchwork.session import default_settings, is_local
from latchwork.sources.files import HadoopPath
from latchwork.sources.tables import read_events, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, AQE neither coalesces small partitions nor splits skewed ones in a cached plan.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_lifetime", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the application ends, or an enclosing ``short_lived_scratch`` does.
    """
    root = HadoopPath(spark, _get_checkpoint_root(spark))
    return root.make_temporary_child(
        f"{label}-{uuid.uuid4().hex}", _cleanup_stack.get()
    ).path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the block's scratch directories on exit, as streaming micro-batches require."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    the actual size of the result.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    write_parquet(rows, path)
    return read_events(spark, path, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block; lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="latchwork-"))
    return sc.getCheckpointDir()
