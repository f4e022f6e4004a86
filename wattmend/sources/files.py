"""Helpers for small files on any file system that Spark can access (HDFS, object stores, local disk)."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for readers that do not know Spark's default file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class ManagedFolder:
    """A uniquely named folder created under ``parent``. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file, creating parent folders and overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON document, creating parent folders and overwriting any existing file."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))
