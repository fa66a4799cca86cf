"""Run this package's Python code on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from functools import partial
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import latchwork
from latchwork.plans.scratch import scratch_folder
from latchwork.sources.files import HadoopPath

Batches = Iterable[pa.RecordBatch]

MAX_CHUNK_BYTES = 512 * 1024

# Spark's default suits narrow rows. Text batches need a lower limit because several copies are held off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = "4m"

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it need not be preinstalled."""
    sc = spark.sparkContext
    package_dir = Path(latchwork.__file__).parent
    # A package imported from an archive came through --py-files, so the executors already have it.
    if sc in _initialized_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    # Executors that start later also fetch the archive, so it must outlive any short-lived scratch scope.
    staging_dir = HadoopPath(spark, Context().run(scratch_folder, spark, "code"))
    staging_dir.write_bytes("latchwork.zip", zip_buffer.getvalue())
    sc.addPyFile((staging_dir / "latchwork.zip").uri)
    _initialized_contexts.add(sc)


def map_batches(
    df: DataFrame,
    function: Callable[..., Batches],
    schema: StructType | str,
    **settings: object
) -> DataFrame:
    """Call ``function(batches, **settings)`` on the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(function, **settings), schema)


def split_batches(
    batches: Batches, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``max_bytes`` or has one row. Drop empty batches."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch
