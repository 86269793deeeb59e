"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallyweir.runtime import new_scratch_path


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or 0 if it is not a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing file or directory, independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may not exist yet."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class DataFile(NamedTuple):
    """A file's fully qualified URI, size in bytes, and modification time in epoch milliseconds."""

    path: str
    n_bytes: int
    changed: int


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """List the file at ``path``, or the files in that directory sorted by name.

    Like Spark's readers, this skips names starting with ``_`` or ``.``. Returns an empty list if the path is missing.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = [status for status in fs.listStatus(hadoop_path) if status.isFile()]
    files = [
        DataFile(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
    ]
    return sorted(
        file
        for file in files
        if not file.path.rpartition("/")[2].startswith(("_", "."))
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create a small JSON document. It is written to a temp file and renamed, so readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, ensure_ascii=False, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another run has written {path}.")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a randomly named subdirectory of the shared scratch directory, and delete that subdirectory on exit."""
    path = new_scratch_path(spark, "temporary")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
