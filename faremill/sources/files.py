"""File system utilities that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_temp_folders: set[str] = set()


def join_path(folder: str, *names: str) -> str:
    """Join a folder and path segments with forward slashes."""
    return "/".join([str(folder).rstrip("/"), *names])


def unique_name(prefix: str) -> str:
    """Return the prefix with a random UUID suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def literal(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the file at the path, or all files under it that Spark does not ignore."""
    fs, hadoop_path = _locate(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        yield path
        return
    for status in fs.listStatus(hadoop_path):
        if not (name := status.getPath().getName()).startswith(("_", ".")):
            yield from iter_data_files(spark, join_path(path, name))


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    fs, hadoop_path = _locate(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_parquet_schema(spark: SparkSession, path: str) -> str:
    """Return a file's native Parquet schema string, including types Spark does not support."""
    fs, hadoop_path = _locate(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    )
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def encoded_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path as it appears in ``_metadata.file_path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, or raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(unique_name(".draft"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def publish_file(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Rename a fully written file over the target so that readers never see a partial file."""
    fs, source = _locate(spark, staged_path)
    _, destination = _locate(spark, target_path)
    fs.mkdirs(destination.getParent())
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(source, destination, options)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = join_path(parent, unique_name("faremill"))
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temp_folders.add(folder)
    return folder


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a temporary folder early. Raises ``KeyError`` if this process did not create it."""
    _temp_folders.remove(folder)
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _get_hadoop_fs_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
