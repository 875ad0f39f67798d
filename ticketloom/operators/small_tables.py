"""Helpers for moving model parameters and other fixed-size tables between Python and Spark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ValueError if there are more than `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows


def table_from_columns(spark: SparkSession, columns: Mapping[str, object]) -> DataFrame:
    """Create a single-partition DataFrame from lists, NumPy arrays or Arrow arrays."""
    return spark.createDataFrame(pa.table(dict(columns))).coalesce(1)


def table_from_names(
    spark: SparkSession, column: str, names: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame with one row per name."""
    return table_from_columns(spark, {column: pa.array(names, pa.string())})


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the column names and types of `schema`."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols)
