"""Monitor deployed classifiers using a prediction log that may contain late and duplicate records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.metrics import compute_confusion_metrics
from tablewright.sources.catalog import CLASSIFIER_LOG
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming.sinks import (
    AVAILABLE_NOW,
    StreamTrigger,
    overwrite_snapshot_table,
    read_snapshot_table,
    state_on_disk,
)

DAILY_TABLE = "daily_metrics"


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle. Streaming ``dropDuplicates`` sends all copies to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def start_daily_metrics(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``daily_metrics`` per model and date, deduplicating on ``log_id``.

    Records can arrive or be redelivered arbitrarily late, so no watermark can evict IDs and state is stored on disk.
    """
    log_df = drop_incomplete(
        CLASSIFIER_LOG.read_stream(spark, input_path, pace.files_per_batch),
        ["target", "predicted"],
    )
    dated_df = log_df.select(
        "log_id",
        "model",
        col("scored_at").cast("date").alias("scored_on"),
        "target",
        "predicted",
    )
    deduplicated_df = dated_df.mapInArrow(
        _deduplicate_batches, dated_df.schema
    ).dropDuplicates(["log_id"])
    metrics_df = compute_confusion_metrics(deduplicated_df, ["model", "scored_on"])
    with state_on_disk(spark):
        return overwrite_snapshot_table(
            metrics_df, OutputFolder(spark, output_dir), DAILY_TABLE, pace
        )


def read_daily_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest metrics snapshot written by ``start_daily_metrics``."""
    schema = """model string, scored_on date, tp bigint, fp bigint, fn bigint, tn bigint,
        accuracy double, precision double, recall double, f1 double"""
    return read_snapshot_table(OutputFolder(spark, output_dir), DAILY_TABLE, schema)


def stream_daily_classifier_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available classifier log records in ``data_dir`` and return the metrics per model and date."""
    output = OutputFolder(spark, output_dir)
    start_daily_metrics(
        spark, CLASSIFIER_LOG.path_in(data_dir), output.root
    ).awaitTermination()
    return read_daily_metrics(spark, output.root)
