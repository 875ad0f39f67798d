"""Helpers for comparing results and building small test datasets."""

from __future__ import annotations

import math
import os
import shutil
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.tables import RAW_SOURCES, SCHEMAS
from ticketloom.sources.workspace import MANIFEST_SUFFIX

TABLES = (*RAW_SOURCES, *SCHEMAS)


def get_data_folder(name: str) -> Path:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01."
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def read(data_dir: Path | str, table: str) -> pa.Table:
    """Read an input Parquet table from a data directory."""
    return pq.read_table(f"{data_dir}/{table}.parquet")


def make_data(data_dir: Path, **tables: list[dict]) -> str:
    """Copy the smallest dataset to `data_dir`, overriding the given tables, and return the path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        source = get_data_folder("sf0.001") / f"{name}.parquet"
        target = data_dir / f"{name}.parquet"
        rows = tables.get(name)
        if rows is None:
            shutil.copyfile(source, target)
        else:
            pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(source)), target)
    return str(data_dir)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    corpus_tables = (
        ["documents"] if Path(data_dir, "documents.parquet").exists() else []
    )
    with duckdb.connect() as connection:
        for name in (*TABLES, *corpus_tables):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_row_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples of hashable Python values."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(map(_to_hashable, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match within float tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sorted_rows = [
        sorted(to_row_tuples(table), key=_sort_key) for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def macro_f1(pairs: Iterable[tuple[str, str]]) -> float:
    """Compute the macro-averaged F1 score from (true, predicted) label pairs."""
    label_counts = Counter()
    true_positives = Counter()
    for true_label, predicted_label in pairs:
        label_counts.update([true_label, predicted_label])
        true_positives[true_label] += true_label == predicted_label
    return sum(
        2 * true_positives[label] / count for label, count in label_counts.items()
    ) / len(label_counts)


def purity_gain(pairs: list[tuple[int, str]]) -> float:
    """Return the ratio of purity to the majority-class baseline for (cluster, label) pairs."""
    majority_counts: dict[int, int] = {}
    for (cluster, _), count in Counter(pairs).items():
        majority_counts[cluster] = max(count, majority_counts.get(cluster, 0))
    return sum(majority_counts.values()) / max(
        Counter(label for _, label in pairs).values()
    )


def versions(workspace: Path | str) -> dict[str, int]:
    """Count the versions of each output in a workspace."""
    return Counter(
        path.parent.name for path in Path(workspace).glob("*/v??????-????????")
    )


def newest(workspace: Path | str, output_name: str) -> Path:
    """Return the directory of an output's latest version."""
    return max((Path(workspace) / output_name).glob("v??????-????????"))


def get_manifest_path(version_dir: Path) -> Path:
    """Return the path of the manifest that marks an output version as complete."""
    return Path(f"{version_dir}{MANIFEST_SUFFIX}")


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


@contextmanager
def collected_bytes(table: DataFrame) -> Iterator[list[int]]:
    """Temporarily patch `collect` on the DataFrame's class to record each binary value's size."""
    original_collect, sizes = type(table).collect, []

    def collect_spy(self: DataFrame) -> list:
        rows = original_collect(self)
        sizes.extend(
            len(value) for row in rows for value in row if isinstance(value, bytes)
        )
        return rows

    with patch.object(type(table), "collect", collect_spy):
        yield sizes


def _to_hashable(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple:
    values = [
        item
        for value in row
        for item in (value if isinstance(value, tuple) else [value])
    ]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 7) for value in values if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
