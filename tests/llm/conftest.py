"""Shared tokenizer and Spark config fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from beatledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from beatledger.llm.tokens import SharedTokenizer, tokenizer_file


@pytest.fixture(scope="session")
def byte_tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer.load(spark, tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer.load(spark, tokenizer_file(WORD_TOKENIZER))


@pytest.fixture
def small_batches(settings):
    """Disable automatic broadcast joins and shrink Arrow batches so that groups and documents span batches."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
