"""Tests for theme mixtures and expected counts against a reference that processes one code list at a time."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from beatledger.models import themes
from beatledger.sources.tables import create_local_df


def test_batched_mixtures_and_counts_match_per_list_reference(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(themes, "_CODES_AT_ONCE", 10)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = np.random.default_rng(1)
    weights = rng.random((20, 3))
    expected_counts = np.zeros((20, 3))
    expected_mixtures = []
    code_sets = [
        (rng.integers(0, 20, n).tolist(), int(rng.integers(1, 9)))
        for n in [*rng.integers(1, 6, 99), 40]
    ]
    for code_indices, report_count in code_sets:
        mixture = np.ones(3)
        for _ in range(8):
            responsibilities = (
                weights[code_indices]
                * mixture
                / (weights[code_indices] @ mixture)[:, None]
            )
            mixture = responsibilities.mean(axis=0)
        np.add.at(expected_counts, code_indices, report_count * responsibilities)
        expected_mixtures.append(mixture)
    broadcast_weights = spark.sparkContext.broadcast(weights)
    packed_df = themes._pack_code_sets(
        create_local_df(spark, code_sets, "slots array<int>, count bigint")
    )
    assert packed_df.count() == 3
    assert themes._expected_counts(packed_df, broadcast_weights, 3) == pytest.approx(
        expected_counts, rel=1e-12
    )
    actual = themes._make_mixture_estimator(broadcast_weights)(
        pa.array([code_indices for code_indices, _ in code_sets])
    )
    assert actual == pytest.approx(np.array(expected_mixtures), rel=1e-12)


def test_mixture_estimator_does_not_materialize_full_responsibility_matrix():
    code_lists = pa.array([list(range(100))] * 3_000)
    weights = np.ones((100, 12))
    tracemalloc.start()
    try:
        themes._make_mixture_estimator(SimpleNamespace(value=weights))(code_lists)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(code_lists) * weights.nbytes / 2
