"""Helpers for directories and small files on any file system accessible to the Spark session."""

from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> bool:
    """Create a directory if it does not exist and return whether it was created."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)


def move_into(spark: SparkSession, file_url: str, folder: str) -> bool:
    """Move a file written by this run into ``folder`` and return whether the rename succeeded.

    Renames fail across file systems, mount points and encryption zones.
    """
    source_fs, source_path = resolve_hadoop_path(spark, unquote(file_url))
    target_fs, target_path = resolve_hadoop_path(
        spark, f"{folder}/{source_path.getName()}"
    )
    try:
        return source_fs.getUri() == target_fs.getUri() and target_fs.rename(
            source_path, target_path
        )
    except Py4JJavaError:
        return False


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Return a file's contents, or an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file via a temp file and rename, so a crash cannot leave it incomplete."""
    write_bytes(spark, f"{path}.new", text.encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    (fs, temp_path), (_, target_path) = resolve_hadoop_path(
        spark, f"{path}.new"
    ), resolve_hadoop_path(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(target_path), options
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
