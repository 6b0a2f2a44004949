"""Hadoop FileSystem helpers for small control files. Data files are always read and written through Spark."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves to the same location in any context."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/temporary-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()


def create_json_atomically(
    spark: SparkSession, path: str, record: dict[str, Any]
) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
    write_json(spark, temp_path, record)
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _locate(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")
