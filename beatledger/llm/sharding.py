"""Deterministic global shuffle into shards whose row counts differ by at most one.

Rows are indexed in key order, and a Feistel network permutes the indices. Shard and slot are derived from
the permuted position alone. The permutation is invertible, so a training run can determine which row it
saw at any step without reading the shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, xxhash64

from beatledger.functions import exact_column
from beatledger.llm.arrays import GOLDEN_RATIO, mix64
from beatledger.llm.batches import apply_arrow_udf
from beatledger.llm.numbering import with_row_index
from beatledger.session import get_parallelism

_FEISTEL_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` computed without a lookup table."""

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        mixed_seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            mixed_seed
            + np.arange(1, _FEISTEL_STEPS + 1, dtype=np.uint64) * GOLDEN_RATIO
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk: reapply the network, whose domain size is a power of four, until each value is below ``size``."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} can be permuted."
            )
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add a zero-based ``row_number`` ordered by the integer ``key``, and the ``shard`` and ``slot`` derived from it.

    A row's permuted position is ``slot * num_shards + shard``, so slots are contiguous from 0. The result depends
    on the data and the seed, not on the physical layout. Null keys sort first, ties are broken by a hash of the
    row content, and each duplicate row gets its own slot. Other columns may have any type; existing columns
    with an output column's name are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    permutation = FeistelPermutation(df.count(), seed)
    row_hash = xxhash64(to_json(struct(*map(exact_column, df.columns))))
    position = apply_arrow_udf(
        lambda indices: pa.array(permutation.forward(indices.to_numpy())),
        "bigint",
        "row_number",
    )
    permuted_df = with_row_index(df, "row_number", key, [row_hash]).withColumn(
        "slot", position
    )
    return permuted_df.withColumns(
        {
            "slot": expr(f"slot div {num_shards}"),
            "shard": (col("slot") % num_shards).cast("int"),
        }
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, *, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new Parquet directory and read it back.

    Each shard is a partition directory ``shard=N`` that multiple tasks may write to. Reading its files in
    filename order yields the rows in slot order.
    """
    spark = df.sparkSession
    sharded_df = assign_shards(df, num_shards, seed=seed, key=key)
    files_per_shard = -(-get_parallelism(spark) // num_shards)
    slots_per_file = df.count() // (num_shards * files_per_shard) + 1
    partition_id = expr(
        f"cast(shard * {files_per_shard} + slot div {slots_per_file} AS int)"
    )
    sorted_df = sharded_df.repartitionById(
        num_shards * files_per_shard, partition_id
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded_df.schema).parquet(path)
