"""Helpers for running this package's Python code in Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from beatledger.functions import ColumnOrName
from beatledger.operators.joins import spread

Batches = Iterator[pa.RecordBatch]

# Process text in slices of about this many bytes to keep intermediate arrays small.
SLICE_BYTES = 1 << 19


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Append the driver's library location to the workers' ``PYTHONPATH``, alongside any copy shipped to them."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and memory they retain is unavailable to the executor."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through libc, and only glibc provides malloc_trim.
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making the library importable on workers."""

    def process_batches(batches):
        yield from func(batches)
        _release_memory()

    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply ``func`` to the given columns as an Arrow UDF, making the library importable on workers."""
    has_multiple_columns = len(columns) > 1

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Spark passes a single column as a bare array rather than a tuple.
        yield from (
            starmap(func, batches) if has_multiple_columns else map(func, batches)
        )
        _release_memory()

    _add_library_to_worker_path(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(*columns)


def byte_slices(offsets: np.ndarray, target_bytes: int) -> Iterator[slice]:
    """Split items by their offsets into slices that exceed ``target_bytes`` by at most their last item."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(offsets) - 1]))


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a text array into slices of about ``target_bytes`` bytes."""
    return byte_slices(
        np.append(0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())),
        target_bytes,
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF in slices sized by the first column, which must be string or binary."""

    def apply_in_slices(*arrays):
        chunks = text_slices(arrays[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return apply_arrow_udf(apply_in_slices, return_type, *columns)


def align_batches_to_groups(
    batches: Batches, find_group_starts: Callable[[pa.RecordBatch], np.ndarray]
) -> Batches:
    """Realign batch boundaries so that no group of consecutive rows is split across batches.

    ``find_group_starts`` returns the ascending row indices in a batch at which a group is known to start.
    """
    pending = []
    for batch in batches:
        starts = find_group_starts(batch)
        if len(starts) and (pending or starts[-1]):
            yield pa.concat_batches([*pending, batch[: starts[-1]]])
            pending = [batch[starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Repartition by an integer key and apply ``func`` to batches that contain only complete groups.

    Unlike ``applyInArrow``, this passes many small groups in one call. The caller must bound the group size.
    """

    def process_groups(batches: Batches) -> Batches:
        for groups in align_batches_to_groups(
            batches, lambda batch: 1 + np.flatnonzero(np.diff(batch[key].to_numpy()))
        ):
            yield from func(groups)

    return map_batches(
        spread(df, key).sortWithinPartitions(key), process_groups, schema
    )
