"""Streaming sinks that write to an output directory with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.sources.outputs import OutputFolder

_SNAPSHOT = "snapshot"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_state_store_lock = threading.Lock()


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger settings for a streaming query.

    With an ``interval`` such as '1 minute', the query runs until stopped. Otherwise it processes all available data
    and terminates.
    """

    interval: str | None = None
    files_per_batch: int | None = 1_000


AVAILABLE_NOW = StreamTrigger()


def _start(
    writer: DataStreamWriter, output: OutputFolder, name: str, trigger: StreamTrigger
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", output.path(f"{name}_progress")
    ).start()


def append_to_table(
    df: DataFrame, output: OutputFolder, name: str, trigger: StreamTrigger
) -> StreamingQuery:
    """Append to a Parquet table. The sink's metadata log exposes only committed batches to readers."""
    return _start(
        df.writeStream.format("parquet").option("path", output.path(name)),
        output,
        name,
        trigger,
    )


def overwrite_snapshot_table(
    aggregates_df: DataFrame, output: OutputFolder, name: str, trigger: StreamTrigger
) -> StreamingQuery:
    """Overwrite a table with the running aggregates after each micro-batch. Replaying a batch is idempotent.

    Dynamic partition overwrite replaces the table's single partition when the batch commits. A static overwrite
    would leave the table unavailable to readers while a batch is running and after a failed batch.
    """

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        writer = batch_df.withColumn(_SNAPSHOT, lit("current")).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(output.path(name), mode="overwrite", partitionBy=_SNAPSHOT)

    return _start(
        aggregates_df.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        output,
        name,
        trigger,
    )


def read_snapshot_table(output: OutputFolder, name: str, schema: str) -> DataFrame:
    """Read a table written by ``overwrite_snapshot_table``. It has no data files until there are rows to aggregate."""
    return output.spark.read.schema(schema).parquet(output.path(name)).drop(_SNAPSHOT)


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    name: str,
    trigger: StreamTrigger,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID. It must overwrite any earlier output for that ID."""
    return _start(df.writeStream.foreachBatch(write_batch), output, name, trigger)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block so state can exceed the heap, unless a state store is configured."""
    with _state_store_lock:
        is_configured = spark.conf.get(_STATE_STORE_SETTING, None) is not None
        if not is_configured:
            spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
        try:
            yield
        finally:
            if not is_configured:
                spark.conf.unset(_STATE_STORE_SETTING)
