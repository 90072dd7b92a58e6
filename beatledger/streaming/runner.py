"""Shared infrastructure for streaming jobs: file sources, checkpoints and exactly-once sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from beatledger.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    is_local,
    get_parallelism,
)
from beatledger.sources import folders
from beatledger.sources.schemas import PERIODS, TABLE_COLUMNS, to_ddl
from beatledger.sources.tables import (
    DataLocation,
    union_by_name,
    conform_to_schema,
    create_local_df,
    read_table,
    require_columns,
    table_path,
)
from beatledger.sources.versions import TableWriter, VersionedTables

# Process a backlog in about this many batches, so that results appear early and a failure loses
# only part of the work. The resulting batch size is capped at _MAX_FILES_PER_BATCH.
_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 1_000

# Without a watermark, state outgrows the heap, so default to RocksDB. Session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, Hadoop's FileContext API spawns several processes per checkpoint file, so use FileSystem.
_LOCAL_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Writes one micro-batch's changes using the writer for that batch's transaction.
BatchHandler = Callable[[DataFrame, TableWriter], object]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming job.

    By default the job processes the available files and returns. With an ``interval`` such as ``"5 minutes"``
    it runs until stopped, and each batch reads all new files unless ``files_per_batch`` is set.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """Manages a streaming job's output directory, ``<output_dir>/<name>``, and the queries that write to it."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data: DataLocation,
        output_dir: str | None,
        pace: Pace | None,
    ):
        self.spark = spark
        self.data = data
        self.pace = pace or Pace()
        self.path = folders.output_path(spark, output_dir, name)
        self.tables = VersionedTables(spark, self.path)

    def read(self, table: str) -> DataFrame:
        """Read a table as a stream with its declared schema.

        A directory is monitored for Parquet files, which may use the published headers if one such file exists
        at startup. A single-file table is first split into several files, since a batch cannot be smaller
        than one file.
        """
        source_dir = self._folder_of(table)
        num_files, schema = self._inspect(source_dir, table)
        files_per_batch = self.pace.files_per_batch
        if files_per_batch is None and self.pace.interval is None:
            files_per_batch = min(
                _MAX_FILES_PER_BATCH, max(1, math.ceil(num_files / _BACKLOG_BATCHES))
            )
        # By default Spark ignores files more than a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d").schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return conform_to_schema(reader.parquet(source_dir), table).select(
            *TABLE_COLUMNS[table]
        )

    def arrived(self, table: str) -> DataFrame:
        """Read all currently available rows of a source table, including those not yet processed."""
        return conform_to_schema(self.spark.read.parquet(self._folder_of(table)), table)

    def read_incidents(self) -> DataFrame:
        """Union the incident tables of all periods into one stream."""
        return union_by_name({table: self.read(table) for table in PERIODS})

    def appending(
        self, stream: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Build a writer that appends a stream to the Parquet table ``<path>/<table>``."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.path}/{table}"
        )
        return self._checkpointed(writer.partitionBy(*partition_by), table)

    def appended(self, stream: DataFrame, table: str) -> DataFrame:
        """Read the output of the stream's :meth:`appending` writer."""
        return self.spark.read.schema(stream.schema).parquet(f"{self.path}/{table}")

    def stepping(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        compact: Mapping[str, Sequence[str]] | None = None,
    ) -> DataStreamWriter:
        """Build a writer that commits each batch to :attr:`tables` in one transaction. Use at most one per job.

        ``compact`` maps the tables to compact (those that batches read across all versions) to their keys.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch {batch_id}"
            if label in self.tables.labels():
                # Already committed before a restart. Spark still requires the replayed batch to be consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                with self.tables.step(label) as write:
                    handler(batch_df, write)
            for table, keys in (compact or {}).items():
                self.tables.compact(table, keys)

        return self._checkpointed(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch), "steps"
        )

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently until all terminate. If one fails, the others are stopped."""
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        settings = {
            SHUFFLE_PARTITIONS: str(get_parallelism(self.spark)),
            **_STATE_STORE_CONF,
        }
        if is_local(self.spark):
            settings |= _LOCAL_CONF
        queries: list[StreamingQuery] = []
        try:
            # Each query copies the session settings on start, so they can be restored afterwards.
            with default_settings(self.spark, settings):
                queries.extend(writer.trigger(**trigger).start() for writer in writers)
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def or_empty(self, df: DataFrame | None, schema: str) -> DataFrame:
        """Return ``df``, or an empty DataFrame if it is ``None`` because no file has arrived yet."""
        return create_local_df(self.spark, [], schema) if df is None else df

    def _checkpointed(self, writer: DataStreamWriter, name: str) -> DataStreamWriter:
        return writer.option("checkpointLocation", f"{self.path}/checkpoints/{name}")

    def _inspect(self, source_dir: str, table: str) -> tuple[int, StructType | str]:
        """Return the number of source files and their schema, or the declared schema if there are none."""
        num_files = sum(
            not name.startswith(("_", "."))
            for name in folders.list_names(self.spark, source_dir)
        )
        if not num_files:
            return 0, to_ddl(TABLE_COLUMNS[table])
        source_df = self.spark.read.parquet(source_dir)
        require_columns(
            conform_to_schema(source_df, table), TABLE_COLUMNS[table], table
        )
        return num_files, source_df.schema

    def _folder_of(self, table: str) -> str:
        path = table_path(self.data, table)
        if not folders.is_file(self.spark, path):
            return path
        backlog_dir = f"{self.path}/backlog/{table}"
        if not folders.exists(self.spark, f"{backlog_dir}.ready"):
            df = read_table(self.spark, self.data, table).select(*TABLE_COLUMNS[table])
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / _BACKLOG_BATCHES)
            )
            writer.parquet(backlog_dir, mode="overwrite")
            folders.create_marker(self.spark, f"{backlog_dir}.ready")
        return backlog_dir


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, however far apart duplicates arrive. Rows sharing a key must be identical.

    Streaming deduplication shuffles all duplicates of a key to one task. Each Arrow batch is therefore
    deduplicated before the shuffle, so that a message repeated millions of times does not stall its micro-batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
