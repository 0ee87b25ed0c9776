"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system that Spark supports."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark writes this marker last, after all part files in a directory are committed.
SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# IDs and amounts compress poorly with Snappy, Spark's default codec, and large dictionaries for them only waste memory.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(64 * 1024),
}


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_pattern = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_pattern) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_scratch_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a unique temporary directory in `parent_dir`. Only the new directory is deleted on application exit."""
    scratch_dir = f"{parent_dir}/scratch-{uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def is_write_failure(error: Py4JJavaError) -> bool:
    """Return whether a job failed with an I/O error on write, rather than while reading or computing its rows."""
    cause = error.java_exception
    while cause is not None and "FAILED_READ_FILE" not in cause.toString():
        exception_class = cause.getClass()
        while exception_class is not None:
            if exception_class.getName() == "java.io.IOException":
                return True
            exception_class = exception_class.getSuperclass()
        cause = cause.getCause()
    return False
