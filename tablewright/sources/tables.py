"""Read tables with a declared schema from Parquet, from CSV with a header, or as a stream."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, raise_error, when
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tablewright.functions.columns import column, require_columns
from tablewright.functions.csv_fields import parse_as
from tablewright.functions.numbers import parse_whole_number
from tablewright.sources.csv_records import FILE, RECORD_NO, read_numbered_csv
from tablewright.sources.paths import is_csv, is_file
from tablewright.sources.scratch import stage_to_parquet


@dataclass(frozen=True)
class Table:
    """An input table. The first column is the primary key; ``header_aliases`` maps CSV headers to column names."""

    name: str
    ddl: str
    header_aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The declared schema. Parsing the DDL requires an active session."""
        return StructType.fromDDL(self.ddl)

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.ddl.split()[0]

    def path_in(self, data_dir: str) -> str:
        """Return the table's path in a directory that contains one ``<name>.parquet`` per table."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return spark.read.schema(self.ddl).parquet(self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from a file or directory, as CSV if the path has a CSV extension and as Parquet otherwise.

        Raises ``ValueError`` if a column is missing. A value of the wrong type fails the job.
        """
        if is_csv(path):
            return self._read_csv(spark, path)
        source_df = spark.read.parquet(path)
        schema = self.schema
        require_columns(source_df, schema.names)
        return source_df.select(
            *(
                column(schema_field.name).cast(schema_field.dataType)
                for schema_field in schema
            )
        )

    def read_stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a Parquet directory or a single Parquet file as a stream."""
        reader = spark.readStream.schema(self.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not is_file(spark, path):
            return reader.parquet(path)
        # The streaming file source rejects a plain file path but accepts a glob that matches only that file.
        parent, separator, name = path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def _read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        """Parse the CSV files once and stage them as Parquet, since every job reads its input multiple times."""
        raw_df = read_numbered_csv(spark, path)
        headers = [
            re.sub(r"\W+", "_", header.lower()).strip("_")
            for header in raw_df.columns[:-2]
        ]
        raw_df = raw_df.toDF(
            *(self.header_aliases.get(header, header) for header in headers),
            FILE,
            RECORD_NO,
        )
        has_key = self.key in raw_df.columns
        fields = self.schema if has_key else self.schema[1:]
        require_columns(raw_df, fields.names)
        typed_columns = [
            _cast_or_fail(schema_field).alias(schema_field.name)
            for schema_field in fields
        ]
        if has_key:
            return stage_to_parquet(raw_df.select(*typed_columns))
        return _assign_row_ids(
            stage_to_parquet(raw_df.select(*typed_columns, FILE, RECORD_NO)), self.key
        )


def _assign_row_ids(df: DataFrame, key: str) -> DataFrame:
    """Replace the file and record number columns with a 1-based sequential ID ordered by those columns."""
    file_stats = df.groupBy(FILE).agg(
        count("*").alias("n_rows"), F.max(RECORD_NO).alias("last_record_no")
    )
    # The unpartitioned window is safe because there is only one row per file.
    offset = F.sum("n_rows").over(Window.orderBy(FILE)) - col("last_record_no")
    joined_df = df.join(file_stats.select(FILE, offset.alias("_shift")), FILE)
    return joined_df.select(
        (col(RECORD_NO) + col("_shift")).alias(key), *map(column, df.columns[:-2])
    )


def _cast_or_fail(schema_field: StructField) -> Column:
    raw_value = column(schema_field.name)
    data_type = schema_field.dataType
    if isinstance(data_type, StringType):
        return raw_value
    # Many tools export integer columns that contain nulls as floats, e.g. 2021.0.
    parsed_value = (
        parse_whole_number(raw_value).try_cast(data_type)
        if isinstance(data_type, IntegralType)
        else parse_as(raw_value, data_type)
    )
    error_message = concat(
        lit(
            f"Column {schema_field.name} holds a value that is no {data_type.simpleString()}: "
        ),
        raw_value,
    )
    return when(
        raw_value.isNotNull(), coalesce(parsed_value, raise_error(error_message))
    )
