"""Binary files in the folder that all executors share, on whatever store holds it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme. A path without one belongs to the cluster's default file system,
    which executors cannot tell by themselves."""
    if "://" in path or path.startswith("file:"):
        return path
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def open_store(uri: str) -> tuple:
    """The pyarrow file system of a qualified path, and the path in it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


def write_whole(uri: str, content: bytes) -> None:
    """Write a file that readers see whole or not at all."""
    store, path = open_store(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(part) as out:
        out.write(content)
    store.move(part, path)
