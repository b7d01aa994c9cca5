"""Parse raw CSV lines independently, so that a malformed line never affects another, and infer column types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructType

from tablewright.functions.columns import column, text_columns, with_columns_once
from tablewright.functions.csv_fields import (
    null_if_missing,
    parse_as,
    split_record,
    unquote,
)
from tablewright.functions.numbers import parse_integer, parse_number
from tablewright.operators.partitioning import repartition_small_scan
from tablewright.sources.frames import create_small_dataframe

SKIPPED = "skipped"
REJECTED = "rejected"
ACCEPTED = "accepted"


def parse_lines(
    lines: DataFrame, text_col: str, is_header: Column, schema: StructType
) -> DataFrame:
    """Add the typed columns of ``schema``, a ``status`` and, for rejected lines, a ``reason``.

    Headers and empty lines are skipped. The rejection reason is the first that applies: malformed quoting, too many
    fields, or a field that cannot be parsed as its type. Absent trailing fields and missing-value tokens become null.
    """
    is_skipped = is_header | (column(text_col) == "")
    fields = col("_fields")
    raw_cols = {field.name: f"_text_{index}" for index, field in enumerate(schema)}
    parsed = (
        with_columns_once(
            lines, {"_fields": when(~is_skipped, split_record(column(text_col)))}
        )
        .withColumns(
            {
                name: unquote(get(fields, index))
                for index, name in enumerate(raw_cols.values())
            }
        )
        .withColumns({name: null_if_missing(col(name)) for name in raw_cols.values()})
        .withColumns(
            {
                field.name: parse_as(col(raw_cols[field.name]), field.dataType)
                for field in schema
            }
        )
    )
    reason = (
        when(is_skipped, None)
        .when(fields.isNull(), "broken quoting")
        .when(size(fields) > len(schema), "too many fields")
    )
    for field in schema:
        if not isinstance(field.dataType, StringType):
            parse_failed = (
                col(raw_cols[field.name]).isNotNull() & column(field.name).isNull()
            )
            reason = reason.when(
                parse_failed, f"{field.name} is no {field.dataType.simpleString()}"
            )
    status = (
        when(is_skipped, SKIPPED)
        .when(col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        with_columns_once(parsed, {"reason": reason})
        .withColumn("status", status)
        .drop("_fields", *raw_cols.values())
    )


def _build_type_report(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer each column's type and summary counts from (ordinal, value) rows."""
    value = col("value")
    n_numbers = count(parse_number(value))
    n_text = count(value) - n_numbers
    inferred_type = when(n_text > 0, "string").when(
        count(parse_integer(value)) == count("*"), "bigint"
    )
    counts = values.groupBy("ordinal").agg(
        inferred_type.otherwise("double").alias("inferred_type"),
        count_if(value.isNull()).alias("n_missing"),
        n_numbers.alias("n_numbers"),
        n_text.alias("n_text"),
        F.max(length(value)).alias("max_length"),
    )
    names_df = create_small_dataframe(
        values.sparkSession,
        enumerate(names, start=1),
        "ordinal int, column_name string",
    )
    empty_defaults = {
        "inferred_type": "bigint",
        "n_missing": 0,
        "n_numbers": 0,
        "n_text": 0,
    }
    return names_df.join(counts, "ordinal", "left").fillna(empty_defaults)


def infer_line_types(lines: DataFrame, text_col: str, is_header: Column) -> DataFrame:
    """Infer each column's type from all well-formed lines, and count its missing, numeric and non-numeric values.

    A column is 'string' if any value is non-numeric, 'bigint' if all are non-null integers, and 'double' otherwise.
    """
    line = column(text_col)
    header = (
        lines.where(is_header).select(transform(split_record(line), unquote)).first()
    )
    names = header[0] if header else []
    records = with_columns_once(
        repartition_small_scan(lines).where(~is_header & (line != "")),
        {"_fields": split_record(line)},
    )
    values = (
        records.where(array_size("_fields") <= len(names))
        .withColumn("ordinal", explode(sequence(lit(1), lit(len(names)))))
        .select("ordinal", unquote(try_element_at("_fields", "ordinal")).alias("value"))
    )
    return _build_type_report(
        values.withColumn("value", null_if_missing(col("value"))), names
    ).drop("max_length")


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the types of string columns with the rules of ``infer_line_types``, and add each one's ``max_length``."""
    names = text_columns(df)
    values = posexplode(array(*map(column, names)).cast("array<string>")).alias(
        "place", "value"
    )
    return _build_type_report(
        df.select(values).withColumn("ordinal", col("place") + 1), names
    )


def with_inferred_types(
    df: DataFrame, type_report: DataFrame | None = None
) -> DataFrame:
    """Cast string columns that hold only numbers. Pass ``type_report`` to reuse an ``infer_column_types`` result."""
    rows = (infer_column_types(df) if type_report is None else type_report).collect()
    return df.withColumns(
        {
            row.column_name: column(row.column_name).cast(row.inferred_type)
            for row in rows
        }
    )
