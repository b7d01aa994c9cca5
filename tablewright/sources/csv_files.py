"""Write and read RFC 4180 CSV files, preserving special characters on a round trip."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from tablewright.functions.columns import column, text_columns
from tablewright.functions.csv_fields import null_if_missing, quote_field
from tablewright.sources.paths import change_file_extensions

# Keep files small because many readers cannot split a multiline CSV file across tasks.
ROWS_PER_FILE = 2**19

_LINE_TERMINATOR = "\r\n"


def _format_csv_record(fields: list[Column]) -> Column:
    return concat_ws(",", *(coalesce(field, lit("")) for field in fields))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV files. Nulls are written as empty fields and empty strings as "".

    Spark's CSV writer cannot terminate records with CRLF without also rewriting line feeds inside values, so records
    are formatted manually and the header is prepended to the first record of each file.
    """
    string_columns = text_columns(df)
    record = _format_csv_record(
        [
            (
                quote_field(column(name))
                if name in string_columns
                else column(name).cast("string")
            )
            for name in df.columns
        ]
    )
    header = concat(
        _format_csv_record([quote_field(lit(name)) for name in df.columns]),
        lit(_LINE_TERMINATOR),
    )
    # The lower 33 bits of the ID are the row index within the partition.
    is_first_in_file = monotonically_increasing_id() % 2**33 % ROWS_PER_FILE == 0
    lines = df.select(concat_ws("", when(is_first_in_file, header), record))
    lines.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).text(
        path, lineSep=_LINE_TERMINATOR
    )
    change_file_extensions(df.sparkSession, path, ".txt", ".csv")


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output losslessly. A header or value that does not match ``schema`` fails the job."""
    return spark.read.schema(schema).csv(
        path,
        header=True,
        encoding="UTF-8",
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        # An explicit line separator stops Spark from normalizing line breaks inside values.
        lineSep=_LINE_TERMINATOR,
        # Spark's default null marker is the empty string, which would also turn quoted empty values into nulls.
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )


def missing_tokens_to_null(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens such as 'NA', 'null' and the empty string with null in all string columns."""
    return df.withColumns(
        {name: null_if_missing(column(name)) for name in text_columns(df)}
    )
