"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

import json
import uuid
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size of a small set of files, given their ``DataFrame.inputFiles`` URIs."""
    resolved_paths = (resolve_path(spark, unquote(uri)) for uri in uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically, so readers never see a partial write."""
    fs, temp_path = resolve_path(spark, f"{path}.{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    _, target_path = resolve_path(spark, path)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(
            f"could not create {path}; is another job writing to its folder?"
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def compute_fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Return a hash that changes when any file under ``paths`` is added, removed or rewritten.

    Only file paths, sizes and modification times are read, never file contents.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
