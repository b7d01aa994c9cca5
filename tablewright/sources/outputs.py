"""Manage the output directory for a job's tables, reports and fitted models."""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import run_concurrently
from tablewright.sources.csv_files import read_written_csv, write_csv
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.paths import is_write_committed
from tablewright.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

_PARAMETERS_NAME = "parameters"


class OutputFolder:
    """Named outputs under a root directory. Writes overwrite existing data, so reruns are idempotent."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Use ``root``, defaulting to a new directory in the session's shared scratch storage."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name), mode="overwrite")
        logger.info("Wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(
        self, table_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return DataFrames backed by the written files."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, table_builders[name]())

        return run_concurrently(
            self.spark,
            {name: partial(build_and_write, name) for name in table_builders},
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with headers and return a DataFrame backed by the written files."""
        write_csv(df, self.path(name))
        logger.info("Wrote %s", self.path(name))
        return read_written_csv(self.spark, self.path(name), df.schema)


def save_parameters(
    spark: SparkSession, parameters: Mapping[str, Any], directory: str
) -> None:
    """Save fitted parameters as JSON under ``directory`` on any Spark-writable file system, at full float precision."""
    json_df = create_small_dataframe(spark, [(json.dumps(parameters),)], "value string")
    json_df.write.mode("overwrite").text(f"{directory}/{_PARAMETERS_NAME}")


def has_parameters(spark: SparkSession, directory: str) -> bool:
    """Return whether ``save_parameters`` has committed a write under ``directory``."""
    return is_write_committed(spark, f"{directory}/{_PARAMETERS_NAME}")


def load_parameters(spark: SparkSession, directory: str) -> dict[str, Any]:
    """Load the parameters written by ``save_parameters``."""
    return json.loads(spark.read.text(f"{directory}/{_PARAMETERS_NAME}").first().value)
