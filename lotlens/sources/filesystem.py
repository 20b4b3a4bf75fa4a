"""Helpers for paths and small metadata files, using the same Hadoop file systems that Spark writes data to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and authority so it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temporary path to write to, and rename it to `path` when the block succeeds."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}.draft"
    yield temp_path
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under `folder` and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a JSON file atomically. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document, indent=indent), "utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)
