"""Helpers for any Hadoop-compatible file system available to the Spark session."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_numeric_names(spark: SparkSession, path: str) -> list[int]:
    """Return a directory's numeric entry names as integers, in ascending order."""
    return sorted(int(name) for name in list_names(spark, path) if name.isdigit())


def get_directory_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when Spark writes to the directory or a file is deleted.

    Spark never reuses a file name, so the file count and one file name are sufficient. The
    fingerprint is empty if the directory has no data files.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return next(
        (f"{len(statuses)} {name}" for name in names if not name.startswith("_")), ""
    )


def write_record(spark: SparkSession, path: str, record: Any) -> None:
    """Atomically create a small JSON file by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    output_stream = fs.create(temp_path, False)
    try:
        output_stream.write(json.dumps(record).encode())
    finally:
        output_stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_record(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_record``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    input_stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(input_stream.readAllBytes()))
    finally:
        input_stream.close()
