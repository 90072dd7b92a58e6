"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatledger.scratch import new_scratch_path, materialize_parquet_at


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the path, including scheme and authority."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    fs, hadoop_path = _open(spark, path)
    fs.create(hadoop_path, False).close()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a new scratch directory, yield the result, and delete the directory on exit."""
    folder = new_scratch_path(rows.sparkSession)
    materialized = materialize_parquet_at(rows, folder)
    try:
        yield materialized
    finally:
        fs, hadoop_path = _open(rows.sparkSession, folder)
        fs.delete(hadoop_path, True)


class ChunkedTable:
    """A table stored in chunks, each in its own scratch directory, so disk space can be freed incrementally."""

    def __init__(self, parts: Iterable[DataFrame] = ()):
        self._parts: dict[str, DataFrame] = {}
        for chunk in parts:
            self.add(chunk)

    def __len__(self) -> int:
        return len(self._parts)

    def add(self, rows: DataFrame) -> None:
        """Materialize ``rows`` as a new chunk."""
        folder = new_scratch_path(rows.sparkSession)
        self._parts[folder] = materialize_parquet_at(rows, folder)

    def whole(self) -> DataFrame:
        """Read all chunks in a single scan. Requires at least one chunk."""
        first_chunk, *_ = self._parts.values()
        return first_chunk.sparkSession.read.schema(first_chunk.schema).parquet(
            *self._parts
        )

    def use_up(self) -> Iterator[DataFrame]:
        """Yield each chunk, deleting it when the iterator advances."""
        for folder, chunk in list(self._parts.items()):
            yield chunk
            fs, hadoop_path = _open(chunk.sparkSession, folder)
            fs.delete(hadoop_path, True)
            del self._parts[folder]

    def close(self) -> None:
        """Delete the remaining chunks."""
        list(self.use_up())


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of the job output called ``name``.

    Jobs write only to subdirectories, never to ``output_dir`` itself, so overwriting an output cannot
    affect anything else in it. ``output_dir`` defaults to a new scratch directory.
    """
    if not re.fullmatch(r"[^\W_][\w .,+()-]*", name):
        raise ValueError(f"{name!r} cannot be used as the name of an output folder.")
    parent = str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark)
    return f"{parent}/{name}"
