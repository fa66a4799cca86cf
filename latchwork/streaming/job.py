"""One or more streaming queries that are started, resumed and stopped together."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from latchwork.functions.time import format_duration
from latchwork.plans.broadcast import estimate_size_bytes
from latchwork.plans.scratch import scratch_folder, short_lived_scratch
from latchwork.session import default_settings, is_local
from latchwork.sources.batch_log import BatchLog, write_noop
from latchwork.sources.files import HadoopPath
from latchwork.sources.keyed_table import KeyedTable
from latchwork.sources.tables import create_empty_df

# Keep state off-heap in RocksDB. With changelog checkpointing, a batch uploads only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A group of streaming stages that write under ``output`` and checkpoint under ``progress``.

    The checkpoint directory identifies the job: reusing it resumes where the job stopped, and a
    new one starts from the earliest record. If ``every`` is set, stages run concurrently with
    that trigger interval until they are stopped. Otherwise, each stage processes the available
    input and terminates.

    As a context manager, the job waits for its stages at the end of the block, and stops all of
    them if one fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        every: timedelta | None = None,
    ):
        self.spark = spark
        self.output = str(output)
        self.progress = str(progress)
        self.every = every
        self.stages: dict[str, StreamingQuery] = {}
        self.resources = ExitStack()
        self._finished = threading.Event()
        self._claim_output()

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, label: str, every: timedelta | None = None
    ) -> StreamJob:
        """Create a job whose output and checkpoints last only as long as the Spark application."""
        scratch_dir = scratch_folder(spark, label)
        return cls(spark, f"{scratch_dir}/output", f"{scratch_dir}/progress", every)

    def each_batch(
        self,
        stage: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a stage that calls ``handler`` on each batch. Interrupted batches are replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch():
                handler(batch_df, batch_id)

        checkpoint = self.checkpoint_of(stage)
        writer = (
            df.writeStream.queryName(checkpoint)
            .outputMode(mode)
            .foreachBatch(process_batch)
        )
        with default_settings(self.spark, self._settings()):
            self.stages[stage] = self._paced(writer).start(
                checkpointLocation=checkpoint
            )
        return self.stages[stage]

    def log(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> BatchLog:
        """Return a batch log under the job's output directory."""
        return BatchLog(self.spark, f"{self.output}/{name}", schema, partition_by)

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        time: str | None = None,
    ) -> KeyedTable:
        """Return a keyed table under the job's output directory."""
        return KeyedTable(self.spark, f"{self.output}/{name}", schema, keys, time)

    def store_stream(
        self,
        name: str,
        df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> BatchLog:
        """Start a stage that appends ``df`` to a batch log for downstream jobs to consume.

        ``enrich`` is called for each batch, so the tables that it reads are always up to date.
        """
        log = self.log(name, enrich(create_empty_df(self.spark, df.schema)).schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            enriched_df = enrich(batch_df)
            # Spark skips a plan that it can prove empty, so force the batch to be evaluated.
            if estimate_size_bytes(enriched_df) == 0:
                write_noop(batch_df)
            log.append(enriched_df, batch_id)

        self.each_batch(name, df, write_batch)
        return log

    def store_table(
        self, name: str, agg_df: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Start a stage that upserts the changed rows of a streaming aggregate into a keyed table."""
        table = self.table(name, agg_df.schema, keys)
        self.each_batch(name, agg_df, table.upsert, mode="update")
        return table

    def decide_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Compute a value once and persist it as JSON, so that restarts return the same value."""
        checkpoint_dir = HadoopPath(self.spark, self.progress)
        filename = f"{name}.json"
        if not (checkpoint_dir / filename).exists():
            checkpoint_dir.write_text(filename, json.dumps(compute_value()))
        return json.loads(checkpoint_dir.read_text(filename))

    def recall(self, name: str) -> Any:
        """Return the value that ``decide_once`` persisted under ``name``, or None."""
        checkpoint_dir = HadoopPath(self.spark, self.progress)
        filename = f"{name}.json"
        return (
            json.loads(checkpoint_dir.read_text(filename))
            if (checkpoint_dir / filename).exists()
            else None
        )

    def state_partitions(self) -> int:
        """Return the number of state partitions that a new stateful stage will use."""
        with default_settings(self.spark, self._settings()):
            return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def checkpoint_of(self, stage: str) -> str:
        """Return a stage's checkpoint location, which is also its query name."""
        return f"{self.progress}/{stage}"

    def after_earlier_stages(self) -> None:
        """Wait for upstream stages if needed. Call before starting a stage that reads their output.

        An ``availableNow`` stage must not start until its input is complete. Stages with a
        processing-time trigger keep running, so they need no such ordering.
        """
        if self.every is None:
            self.wait()

    def await_first_batches(self) -> None:
        """Block until every stage has processed the input that was available when it started."""
        self.after_earlier_stages()
        for query in self.stages.values():
            while query.lastProgress is None and not query.awaitTermination(0.1):
                pass

    def catch_up(self) -> None:
        """Block until the running stages have processed all available input."""
        self.after_earlier_stages()
        for query in self.stages.values():
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until every stage has terminated, and raise the error of any that fails."""
        active_queries = list(self.stages.values())
        while active_queries and not self._finished.is_set():
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]

    def finish(self) -> None:
        """Unblock ``wait`` without stopping stages. Unlike ``stop``, safe in a batch handler."""
        self._finished.set()

    def stop(self) -> None:
        """Stop all stages. Incomplete batches are replayed when the job restarts."""
        with self.resources:
            for query in self.stages.values():
                query.stop()

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self.wait()
        finally:
            self.stop()

    def _settings(self) -> dict[str, str]:
        """Return the state store settings, with one shuffle partition per core in local mode.

        Stateful batches are never coalesced, and 200 state stores are too many for one machine.
        """
        if not is_local(self.spark):
            return STATE_SETTINGS
        num_cores = self.spark.sparkContext.defaultParallelism
        return {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_cores)}

    def _paced(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=format_duration(self.every))

    def _claim_output(self) -> None:
        """Mark the job as started, failing if it is new and the output directory is not empty.

        A new job numbers its batches from 0, so it would mistake existing batches for its own.
        """
        checkpoint_dir = HadoopPath(self.spark, self.progress)
        if not checkpoint_dir.names() and HadoopPath(self.spark, self.output).names():
            raise FileExistsError(
                f"{self.output} holds another job's output: resume with that job's progress"
                " folder, or choose a new output folder"
            )
        (checkpoint_dir / "_started").make()
