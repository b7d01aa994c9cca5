"""Ingest raw registration CSV lines, profile CSV files and round-trip tables through CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when
from pyspark.sql.types import StructType

from tablewright.functions.columns import numeric_columns
from tablewright.operators.correlation import correlations
from tablewright.operators.csv_lines import (
    ACCEPTED,
    REJECTED,
    infer_column_types,
    infer_line_types,
    parse_lines,
    with_inferred_types,
)
from tablewright.operators.partitioning import cached, repartition_small_scan
from tablewright.operators.profile import (
    describe_columns,
    missing_values,
    summary_statistics,
)
from tablewright.sources.catalog import LISTINGS, REGISTRATION_LINES, REGISTRATIONS
from tablewright.sources.csv_files import missing_tokens_to_null
from tablewright.sources.csv_records import read_csv_text
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import Workspace, checkpoint

ACCEPTED_TABLE = "registrations"
QUARANTINE_TABLE = "quarantine"


def record_schema() -> StructType:
    """Return the schema of an exported line: the registration columns without the row ID."""
    return REGISTRATIONS.schema[1:]


def _is_header() -> Column:
    return col("line_no") == 1


def parse_registration_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed fields and a status. Only rejected lines have a reason and keep their raw text."""
    parsed_df = parse_lines(lines_df, "line_text", _is_header(), record_schema())
    return parsed_df.withColumn(
        "line_text", when(col("status") == REJECTED, col("line_text"))
    )


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows."""
    return parsed_df.where(col("status") == ACCEPTED).select(
        "line_id", *record_schema().names
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their file name, line number and rejection reason."""
    return parsed_df.where(col("status") == REJECTED).select(
        "line_id", "file_name", "line_no", "line_text", "reason"
    )


def ingest_registrations(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted lines to the typed ``registrations`` table and rejected lines to ``quarantine``; return the former."""
    lines_df = repartition_small_scan(REGISTRATION_LINES.read(spark, input_path))
    with cached(parse_registration_lines(lines_df)) as parsed_df:
        tables = {
            ACCEPTED_TABLE: lambda: select_accepted_rows(parsed_df),
            QUARANTINE_TABLE: lambda: select_rejected_lines(parsed_df),
        }
        return OutputFolder(spark, output_dir).write_all(tables)[ACCEPTED_TABLE]


def registrations_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``ingest_registrations`` on a data directory."""
    return ingest_registrations(spark, REGISTRATION_LINES.path_in(data_dir), output_dir)


def csv_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected line count and first line number per file and reason, so senders can fix their exports."""
    rejected_df = select_rejected_lines(
        parse_registration_lines(
            repartition_small_scan(REGISTRATION_LINES.load(spark, data_dir))
        )
    )
    by_reason = rejected_df.groupBy("file_name", "reason")
    return by_reason.agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the exports from all parseable lines."""
    return infer_line_types(
        REGISTRATION_LINES.load(spark, data_dir), "line_text", _is_header()
    )


def profile_csv(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Profile a CSV file or directory of unknown schema: each column's type, missing values and statistics.

    Writes the result as ``profile``, the rows with inferred types as ``typed``, and the reports ``columns``,
    ``missing_values``, ``summary`` and ``correlation``. The median is exact; string columns have no statistics.
    """
    output = OutputFolder(spark, output_dir)
    with Workspace(spark) as workspace:
        raw_df = workspace.stage(read_csv_text(spark, input_path))
        types_df = checkpoint(infer_column_types(raw_df))
        typed_df = output.write("typed", with_inferred_types(raw_df, types_df))
    numeric_cols = numeric_columns(typed_df)
    reports = {
        "summary": lambda: summary_statistics(typed_df, numeric_cols),
        "columns": lambda: describe_columns(typed_df),
        "missing_values": lambda: missing_values(typed_df),
    }
    if numeric_cols:
        reports["correlation"] = lambda: correlations(typed_df, numeric_cols)
    summary_df = output.write_all(reports)["summary"]
    n_rows = col("n_missing") + col("n_numbers") + col("n_text")
    percent_missing = try_divide(100.0 * col("n_missing"), n_rows)
    missing_value_stats = [
        n_rows.alias("n_rows"),
        "n_missing",
        percent_missing.alias("percent_missing"),
    ]
    profile_df = types_df.join(summary_df, "column_name", "left").select(
        "ordinal",
        "column_name",
        "inferred_type",
        *missing_value_stats,
        "max_length",
        "mean",
        "median",
        "stddev"
    )
    return output.write("profile", profile_df)


def listings_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw listings to ``listings.csv`` and read them back, converting only missing-value tokens to null."""
    reloaded_df = OutputFolder(spark, output_dir).write_csv(
        "listings.csv", LISTINGS.load(spark, data_dir)
    )
    return missing_tokens_to_null(reloaded_df)
