"""Fixtures of the corpus tests."""

from __future__ import annotations

import pytest
from corpus_rows import frame, odd_texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    return frame(spark, odd_texts()).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])
