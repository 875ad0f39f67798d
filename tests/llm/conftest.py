"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import setting


@pytest.fixture
def odd(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, make_edge_case_rows(), clashing=True)


@pytest.fixture
def empty(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small tables span multiple tasks, as large ones do."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
