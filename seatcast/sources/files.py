"""File utilities for any Hadoop-compatible file system."""

import json
import re
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    return _get_fs_and_path(spark, qualify_path(spark, path))[1].toUri().toASCIIString()


def resolve_uri_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``to_uri`` to a PyArrow file system and path for use in a Spark task."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_exists(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing input: {path}")
    return path


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_parquet_column_names(df: DataFrame) -> list[str] | None:
    """Read column names from the footer of the first input file, if any, without a Spark job."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    if not len(paths):
        return None
    _, hadoop_path = _get_fs_and_path(spark, unquote(paths[0]))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    return [
        field.getName() for field in footer.getFileMetaData().getSchema().getFields()
    ]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Cannot rename {path} to {new_path}")


def create_scratch(spark: SparkSession, path: str) -> None:
    """Create a scratch directory that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a directory early, but only if this application created it with ``create_scratch``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, content) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Read a JSON document written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
