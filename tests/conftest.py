"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import get_data_folder, make_data, read
from ticketloom.session import create_session

# Maps each ticket table to its non-nullable columns.
INCREMENTAL_TABLE_KEYS = {
    "tickets_current": ["unique_key"],
    "tickets_historic": ["unique_key"],
    "ticket_feed": [],
    "ticket_vectors": ["unique_key", "problem_detail", "embedding"],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On small tables, the optimizing JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(get_data_folder("sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(get_data_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory, medium_data: str) -> str:
    """Tables with random nulls, duplicate keys and skew: one hot row makes up a third of each."""
    rng, tables = random.Random(7), {}
    for name, required_columns in INCREMENTAL_TABLE_KEYS.items():
        rows = read(medium_data, name).to_pylist()[::2]
        for row in rows:
            if rng.random() < 0.05:
                row["unique_key"] = rng.choice(rows[:5])["unique_key"]
            for column in row:
                if column not in required_columns and rng.random() < 0.03:
                    row[column] = None
        hot_row = next(row for row in rows[10:] if None not in row.values())
        tables[name] = rows + [hot_row] * (len(rows) // 2)
    return make_data(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {name: [] for name in (*INCREMENTAL_TABLE_KEYS, "export_pages")}
    return make_data(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def workspace(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("workspace"))
