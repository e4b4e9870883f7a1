"""Spark configuration and tokenizer vocabulary fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
