"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from beatledger.operators import (
    codebook,
    components,
    density,
    joins,
    linkage,
    nearest,
    similarity,
)
from beatledger.sources import folders
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("beatledger tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving time; results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def city() -> Path:
    """Return the path to the sample city dataset (about 33,000 incidents)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward(awkward_rows, tmp_path_factory) -> Path:
    """Write small edge-case tables with nulls, duplicates, ties and hot keys, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    monkeypatch.setattr(joins, "HOT_MULTIPLYING_ROWS", 10)
    monkeypatch.setattr(nearest, "INLINE_SITES", 2)
    monkeypatch.setattr(codebook, "INLINE_CODES", 1)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 500)
    monkeypatch.setattr(density, "SPARSE_OCCUPANCY", 0)
    monkeypatch.setattr(linkage, "CROWDED_EVENTS", 2)
    monkeypatch.setattr(similarity, "MAX_SUBSETS", 6)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects and expects a failure between the table writes and the commit marker."""

    def fail_create_marker(spark, path):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def expect_interruption():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(folders, "create_marker", fail_create_marker)
            yield

    return expect_interruption
