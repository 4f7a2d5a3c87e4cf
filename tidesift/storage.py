"""File operations on any Hadoop-compatible file system that Spark is configured for."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _matches(spark: SparkSession, pattern: str):
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return file_system.globStatus(path) or []


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without the scheme and host."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath().rstrip("/")


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, with the scheme and host resolved by Spark."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob ``pattern``."""
    return len(_matches(spark, pattern)) > 0


def file_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file matches the glob ``pattern``."""
    return any(status.isFile() for status in _matches(spark, pattern))


def files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files that match the glob ``pattern``, sorted by path."""
    return sorted(
        status.getPath().toString()
        for status in _matches(spark, pattern)
        if status.isFile()
    )


def list_directories(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match the glob ``pattern``, sorted by path."""
    return sorted(
        status.getPath().toString()
        for status in _matches(spark, pattern)
        if status.isDirectory()
    )


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory within the same file system."""
    file_system, path = _get_filesystem_and_path(spark, location)
    _, new_path = _get_filesystem_and_path(spark, new_location)
    file_system.mkdirs(new_path.getParent())
    if not file_system.rename(path, new_path):
        raise OSError(f"Could not rename {location} to {new_location}.")


@contextmanager
def draft_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path in ``folder`` that is hidden from Spark's readers and deleted on exit."""
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        file_system, path = _get_filesystem_and_path(spark, staging_path)
        file_system.delete(path, True)


def publish(
    spark: SparkSession, location: str, write_fn: Callable[[str], bool | None]
) -> None:
    """Create ``location`` atomically.

    ``write_fn`` writes to a sibling staging path, which Spark's readers ignore because of its leading underscore. A
    single rename then commits the output. The staged output is discarded if ``write_fn`` raises or returns ``False``.
    """
    if exists(spark, location):
        raise FileExistsError(f"{location} exists already.")
    file_system, path = _get_filesystem_and_path(spark, location)
    with draft_in(
        spark, file_system.makeQualified(path).getParent().toString()
    ) as staging_path:
        if write_fn(staging_path) is not False:
            rename(spark, staging_path, location)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Atomically write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    publish(df.sparkSession, folder, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Atomically write a small value to a new JSON file."""

    def write_file(staging_path: str) -> None:
        file_system, path = _get_filesystem_and_path(spark, staging_path)
        with closing(file_system.create(path, False)) as stream:
            stream.write(json.dumps(value).encode())

    publish(spark, location, write_file)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())
