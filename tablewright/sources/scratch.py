"""Intermediate results that outlive any executor, kept in the folder named by ``spark.checkpoint.dir``."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import is_local, temporary_setting
from tablewright.sources.paths import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
# Limit the batch size because both the JVM and the Python worker retain buffers for the largest batch exchanged.
_SMALL_ARROW_BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch", "16000000"
_checkpoint_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and ensure that Spark uses it for checkpoints.

    If none is configured, only local sessions fall back to a temporary directory, which is deleted when Python exits.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or current_dir
            or _create_local_temp_dir(sc.master)
        )
        if (
            current_dir is None
            or posixpath.normpath(urlparse(checkpoint_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_local_temp_dir(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tablewright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Use for results that are read multiple times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for wide results whose readers benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A temporary directory for an operator's intermediate tables, deleted when the ``with`` block exits.

    Staging a table truncates its lineage, so its shuffle files are released immediately. Peak shuffle disk usage
    for a long pipeline is therefore that of its largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that remains readable until the ``with`` block exits."""
        return _write_and_read_back(df, f"{self._folder}/{uuid.uuid4().hex}")


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``Workspace.stage``, but as a table that remains readable after workspace cleanup."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "result"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with temporary_setting(spark, *_SHUFFLE_CLEANUP), temporary_setting(
        spark, *_SMALL_ARROW_BATCHES
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
