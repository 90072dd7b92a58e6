"""Test that Python workers release memory between tasks."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
import pytest

from beatledger.llm.batches import apply_arrow_udf, map_batches


@pytest.mark.parametrize("as_column", [True, False])
def test_worker_releases_freed_memory_after_task(spark, as_column):
    def get_anon_rss_mb(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def fragment_heap(ids):
        blocks = [b"x" * 50_000 for _ in range(4_000)]
        # Retain scattered blocks so that the fragmented heap cannot shrink on its own.
        os.blocks_of_the_test = blocks[::100] + blocks[-1:]
        return pa.array([[os.getpid(), get_anon_rss_mb("self")]] * len(ids))

    def process_batches(batches):
        return (pa.record_batch([fragment_heap(batch)], ["peak"]) for batch in batches)

    input_df = spark.range(1, numPartitions=1)
    if as_column:
        memory_df = input_df.select(
            apply_arrow_udf(fragment_heap, "array<bigint>", "id")
        )
    else:
        memory_df = map_batches(input_df, process_batches, "peak array<bigint>")
    [((worker_pid, peak_mb),)] = memory_df.collect()
    assert get_anon_rss_mb(worker_pid) < peak_mb - 150
