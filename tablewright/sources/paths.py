"""Path utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_csv(path: str) -> bool:
    """Return whether a file or directory path has a CSV extension."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_write_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` has committed, based on its ``_SUCCESS`` marker."""
    return is_file(spark, f"{path}/_SUCCESS")


def change_file_extensions(
    spark: SparkSession, directory: str, old_extension: str, new_extension: str
) -> None:
    """Change the extension of the output files in ``directory``, since Spark has no write option for it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        target_path = spark._jvm.org.apache.hadoop.fs.Path(
            hadoop_path, name.removesuffix(old_extension) + new_extension
        )
        if name.endswith(old_extension) and not file_system.rename(
            status.getPath(), target_path
        ):
            raise OSError(f"Could not rename {name} in {directory}")
