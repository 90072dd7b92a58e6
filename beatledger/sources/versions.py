"""Versioned Parquet tables with atomic commits.

Each transaction writes new directories followed by an empty commit marker. Readers see only committed
versions, so an interrupted job leaves the previous state readable. Nothing is ever renamed or deleted::

    <path>/<table>/version=<number>-<attempt>/*.parquet
    <path>/_commits/<number>-<attempt>.<label>

Only one job may write to a path at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, rank
from pyspark.sql.types import StructType

from beatledger.sources import folders

# Writes one table within a transaction and returns the written rows, read back from storage.
TableWriter = Callable[[str, DataFrame], DataFrame]

# An incremental table is compacted once readers would have to merge more than this many versions.
MAX_VERSIONS = 64

# Tables that have this column are partitioned by it.
BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 32


def assign_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash the keys into :data:`BUCKET_COLUMN` and rebalance so that each bucket is written by few tasks."""
    return df.withColumn(BUCKET_COLUMN, pmod(F.hash(*keys), _NUM_BUCKETS)).hint(
        "rebalance", BUCKET_COLUMN
    )


def bucket_pruning_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a filter that prunes a table to the :func:`assign_buckets` buckets that may contain ``df``'s keys."""
    buckets = df.select(pmod(F.hash(*keys), _NUM_BUCKETS)).distinct().collect()
    return col(BUCKET_COLUMN).isin([row[0] for row in buckets])


class VersionedTables:
    """A job's versioned tables, stored under one directory.

    The read method to use depends on what each commit writes: a full snapshot (:meth:`latest`),
    appended rows (:meth:`appended`), or upserts by key (:meth:`merged`).
    Each returns ``None`` if the table has no committed version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schemas: dict[str, StructType] = {}

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return list(self._commits().values())

    @contextmanager
    def step(self, label: str) -> Iterator[TableWriter]:
        """Open a transaction whose writes are committed atomically, and only if the block exits normally."""
        version = f"{len(self._commits()):010d}-{uuid.uuid4().hex[:8]}"

        def write(table: str, df: DataFrame) -> DataFrame:
            partition_cols = [BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else None
            if partition_cols and not self._versions(table):
                # An empty partitioned write produces no data files, so store the schema separately for later runs.
                df.limit(0).write.parquet(f"{self.path}/{table}/columns", mode="append")
            df.write.parquet(
                f"{self.path}/{table}/version={version}", partitionBy=partition_cols
            )
            self._schemas[table] = df.schema
            return self._read(table, [version]).drop("version")

        yield write
        folders.create_marker(
            self.spark, f"{self.path}/_commits/{version}.{quote(label, safe='')}"
        )

    def latest(self, table: str) -> DataFrame | None:
        """Return the latest committed version of the table."""
        versions = self._versions(table)
        return self._read(table, versions[-1:]).drop("version") if versions else None

    def appended(self, table: str) -> DataFrame | None:
        """Return the rows appended to the table across all commits."""
        versions = self._versions(table)
        return self._read(table, versions).drop("version") if versions else None

    def merged(
        self,
        table: str,
        keys: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame | None:
        """Return each key's rows from the latest version that contains that key.

        ``prefilter`` selects the relevant keys before the merge, so that only their rows are shuffled.
        """
        versions = self._versions(table)
        if not versions:
            return None
        df = self._read(table, versions)
        df = prefilter(df) if prefilter else df
        if len(versions) > 1:
            version_rank = rank().over(
                Window.partitionBy(*keys).orderBy(desc("version"))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1")
        return df.drop("version", "_age")

    def compact(self, table: str, keys: Sequence[str] = ()) -> None:
        """Compact a table exceeding :data:`MAX_VERSIONS`, using :meth:`merged` if given keys, else :meth:`appended`."""
        if len(self._versions(table)) > MAX_VERSIONS:
            with self.step(f"compact {table}") as write:
                write(table, self.merged(table, keys) if keys else self.appended(table))

    def _commits(self) -> dict[str, str]:
        markers = (
            name.split(".", 1)
            for name in folders.list_names(self.spark, f"{self.path}/_commits")
        )
        return {version: unquote(label) for version, label in markers}

    def _versions(self, table: str) -> list[str]:
        existing_dirs = set(folders.list_names(self.spark, f"{self.path}/{table}"))
        versions = []
        for version, label in self._commits().items():
            if label == f"compact {table}":
                versions.clear()
            if f"version={version}" in existing_dirs:
                versions.append(version)
        return versions

    def _read(self, table: str, versions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.path}/{table}")
        if table not in self._schemas and folders.exists(
            self.spark, f"{self.path}/{table}/columns"
        ):
            self._schemas[table] = self.spark.read.parquet(
                f"{self.path}/{table}/columns"
            ).schema
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        return reader.parquet(
            *(f"{self.path}/{table}/version={version}" for version in versions)
        )
