"""Read multiline CSV files in parallel, with one task per file split.

Spark's built-in reader processes each multiline file in a single task, because a line feed only terminates a record
outside quotes. However, a line starts outside quotes if and only if the preceding lines contain an even number of
quotes. This module reads files line by line, finds record boundaries from a cumulative quote count, and reassembles
only the records that span multiple lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    format_string,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tablewright.functions.columns import deduplicate_column_names, with_columns_once
from tablewright.functions.csv_fields import null_if_missing, split_record, unquote
from tablewright.operators.ordered import RANGE_COLUMN, RangePartitionedRows
from tablewright.operators.partitioning import choose_shuffle_partitions
from tablewright.sources.scratch import stage_to_parquet

FILE, RECORD_NO = "_file", "_record_no"

_EXCERPT_LENGTH = 200


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``record`` without its line terminator, numbered from 1 per file. Empty lines are skipped."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias(FILE),
        col("_metadata.file_block_start").alias(RANGE_COLUMN),
        monotonically_increasing_id().alias("place"),
        (octet_length("value") - octet_length(replace("value", lit('"')))).alias(
            "quotes"
        ),
    )
    ordered_lines = RangePartitionedRows(
        lines, ["place"], [FILE], n_partitions=choose_shuffle_partitions(spark)
    ).with_running_totals(["quotes"])
    unclosed_quote_error = raise_error(concat(lit("A quote is never closed in "), FILE))
    is_continuation = when(
        col("quotes_total") % 2 == 0, (col("quotes_running") - col("quotes")) % 2 == 1
    )
    flagged_lines = ordered_lines.rows.withColumn(
        "starts", (~is_continuation.otherwise(unclosed_quote_error)).cast("int")
    )
    flagged_lines = flagged_lines.where(
        (col("starts") == 0) | ~col("line").isin("", "\r")
    )
    is_single_line = (col("starts") == 1) & (col("quotes") % 2 == 0)
    numbered_lines = stage_to_parquet(
        ordered_lines.with_rows(flagged_lines)
        .with_running_totals(["starts"])
        .rows.select(
            FILE,
            col("starts_running").alias(RECORD_NO),
            RANGE_COLUMN,
            "place",
            "line",
            is_single_line.alias("is_whole"),
        )
    )
    record_lines = sort_array(collect_list(struct(RANGE_COLUMN, "place", "line")))[
        "line"
    ]
    multiline_records = (
        numbered_lines.where("NOT is_whole")
        .groupBy(FILE, RECORD_NO)
        .agg(array_join(record_lines, "\n"))
    )
    records = (
        numbered_lines.where("is_whole")
        .select(FILE, RECORD_NO, "line")
        .union(multiline_records)
    )
    record = when(
        col("line").endswith("\r"), left("line", length("line") - 1)
    ).otherwise(col("line"))
    return records.select(FILE, RECORD_NO, record.alias("record"))


def _read_header(records: DataFrame) -> list[str]:
    """Return the column names, validating that all files have the same well-formed header."""
    headers = records.where(col(RECORD_NO) == 1).select(
        transform(split_record(col("record")), unquote)
    )
    distinct_headers = [names for [names] in headers.distinct().take(2)]
    if len(distinct_headers) != 1 or distinct_headers[0] is None:
        raise ValueError(
            f"The CSV files must all start with the same, well-formed header, but have {distinct_headers}"
        )
    return deduplicate_column_names(distinct_headers[0])


def read_numbered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_csv_text``, but add each row's source ``FILE`` and per-file ``RECORD_NO`` (the header is 1)."""
    records = _read_records(spark, path)
    column_names = _read_header(records)
    error_message = format_string(
        "Record %d of %s has broken quoting or too many fields: %s",
        RECORD_NO,
        FILE,
        left("record", lit(_EXCERPT_LENGTH)),
    )
    split_df = with_columns_once(
        records.where(col(RECORD_NO) > 1), {"found": split_record(col("record"))}
    )
    validated_fields = when(
        array_size("found") <= len(column_names), col("found")
    ).otherwise(raise_error(error_message))
    value_columns = (
        null_if_missing(unquote(get("fields", index))).alias(name)
        for index, name in enumerate(column_names)
    )
    return with_columns_once(split_df, {"fields": validated_fields}).select(
        *value_columns, FILE, RECORD_NO
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file or directory into string columns named after the header.

    Records end in LF or CRLF, and line breaks inside quotes are preserved. Empty lines are skipped. Missing trailing
    fields and missing-value tokens become null. Quoting that violates RFC 4180 or an extra field fails the job.
    """
    return read_numbered_csv(spark, path).drop(FILE, RECORD_NO)
