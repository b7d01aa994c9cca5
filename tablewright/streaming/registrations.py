"""Streaming registration jobs: parse raw lines into typed records and maintain running counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.csv_lines import ACCEPTED, REJECTED, SKIPPED
from tablewright.operators.frequencies import COUNT_COLUMN, value_counts
from tablewright.operators.imputation import drop_incomplete
from tablewright.operators.partitioning import cached, repartition_small_scan
from tablewright.plans.exports import ingestion
from tablewright.sources.catalog import REGISTRATION_LINES, REGISTRATIONS
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming.sinks import (
    AVAILABLE_NOW,
    StreamTrigger,
    for_each_batch,
    overwrite_snapshot_table,
    read_snapshot_table,
)

TALLY_TABLE = "line_tallies"
COUNTS_TABLE = "make_year_counts"
_QUALITY_COUNT_COLUMNS = (
    "n_skipped",
    "n_rejected",
    "n_accepted",
    "n_complete",
    "missing_cells",
)


def _aggregate_file_quality(parsed_df: DataFrame) -> DataFrame:
    null_count = expr(
        " + ".join(f"int({name} IS NULL)" for name in ingestion.record_schema().names)
    )
    accepted_null_count = when(col("status") == ACCEPTED, null_count)
    return parsed_df.groupBy("file_name").agg(
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in (SKIPPED, REJECTED, ACCEPTED)
        ),
        count_if(accepted_null_count == 0).alias("n_complete"),
        F.sum(coalesce(accepted_null_count, lit(0))).alias("missing_cells"),
    )


def start_registration_ingest(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Parse incoming lines into ``registrations``, ``quarantine`` and ``line_tallies``, partitioned by batch ID."""
    output = OutputFolder(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            ingestion.parse_registration_lines(repartition_small_scan(batch_df))
        ) as parsed_df:
            output.write_all(
                {
                    f"{ingestion.ACCEPTED_TABLE}/batch_no={batch_id}": lambda: ingestion.select_accepted_rows(
                        parsed_df
                    ),
                    f"{ingestion.QUARANTINE_TABLE}/batch_no={batch_id}": lambda: ingestion.select_rejected_lines(
                        parsed_df
                    ),
                    f"{TALLY_TABLE}/batch_no={batch_id}": lambda: _aggregate_file_quality(
                        parsed_df
                    ),
                }
            )

    lines_df = REGISTRATION_LINES.read_stream(spark, input_path, pace.files_per_batch)
    return for_each_batch(lines_df, write_batch, output, ingestion.ACCEPTED_TABLE, pace)


def read_file_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return data quality counts per export file, summed over the batches written by ``start_registration_ingest``."""
    batch_counts_df = OutputFolder(spark, output_dir).read(TALLY_TABLE)
    return batch_counts_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _QUALITY_COUNT_COLUMNS)
    )


def start_make_year_counts(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``make_year_counts``. No watermark is used, so old model years are counted whenever they arrive."""
    complete_df = drop_incomplete(
        REGISTRATIONS.read_stream(spark, input_path, pace.files_per_batch)
    )
    counts_df = value_counts(complete_df, ["make", "model_year"]).withColumnRenamed(
        COUNT_COLUMN, "n_vehicles"
    )
    return overwrite_snapshot_table(
        counts_df, OutputFolder(spark, output_dir), COUNTS_TABLE, pace
    )


def read_make_year_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest counts snapshot written by ``start_make_year_counts``."""
    schema = "make string, model_year bigint, n_vehicles bigint"
    return read_snapshot_table(OutputFolder(spark, output_dir), COUNTS_TABLE, schema)


def stream_registration_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available export lines in ``data_dir`` and return the data quality counts per file."""
    output = OutputFolder(spark, output_dir)
    start_registration_ingest(
        spark, REGISTRATION_LINES.path_in(data_dir), output.root
    ).awaitTermination()
    return read_file_quality(spark, output.root)


def stream_make_year_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available registrations in ``data_dir`` and return the counts per make and model year."""
    output = OutputFolder(spark, output_dir)
    start_make_year_counts(
        spark, REGISTRATIONS.path_in(data_dir), output.root
    ).awaitTermination()
    return read_make_year_counts(spark, output.root)
