"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from riskframe.errors import MissingInputError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``MissingInputError`` describing the input as ``what``."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found at {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_staging_path(target: str) -> str:
    """Return a unique sibling path of ``target``, prefixed with an underscore so that Spark readers ignore it."""
    return posixpath.join(posixpath.dirname(target), f"_staging-{uuid.uuid4().hex}")


def promote(spark: SparkSession, staged: str, target: str) -> None:
    """Commit a fully written file or directory by renaming it to ``target``, which must not exist."""
    fs, source = _get_filesystem_and_path(spark, staged)
    if exists(spark, target) or not fs.rename(
        source, _get_filesystem_and_path(spark, target)[1]
    ):
        raise FileExistsError(f"cannot commit {target}: another writer got there first")


def make_scratch_folder(spark: SparkSession, path: str) -> str:
    """Create a new directory that is deleted on application exit, and return its fully qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"scratch folder {path} already exists")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a report or model to a new JSON file. Non-finite numbers are written as null."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; outputs are never overwritten")
    staging_path = make_staging_path(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(
            json.dumps(_replace_non_finite(document), indent=2, default=str).encode()
        )
    promote(spark, staging_path, path)


def read_json(spark: SparkSession, path: str, what: str = "JSON document") -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, require_path(spark, path, what))
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def _replace_non_finite(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _replace_non_finite(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_replace_non_finite(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
