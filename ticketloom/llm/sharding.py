"""Hilbert curve sharding, which lets a filter on any clustering column skip most files.

The sort order and file boundaries are computed from metadata alone. The texts are then shuffled
once, directly to the task that writes their file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.functions.expressions import total
from ticketloom.llm.hilbert import hilbert_index
from ticketloom.llm.spread import floor_index, with_running_totals
from ticketloom.llm.storage import materialize
from ticketloom.llm.text import utf8
from ticketloom.session import run_concurrently, configure_session
from ticketloom.sources.workspace import Output, Workspace

# Limits the broadcast size: every executor receives each file's first key, at 32 bytes per file.
MAX_FILES = 4_000_000

_FILE_ASSIGNMENT_SCHEMA = "shard int, part int, first_slot bigint"


def document_size() -> Column:
    """Return a document's contribution to shard size: its text bytes plus one for the row."""
    return F.length(utf8()).cast("long") + 1


class ShardSet:
    """Reader for the output of `write_shards`. Each shard consists of parts, one file per part."""

    def __init__(self, spark: SparkSession, path: str):
        self._output = Workspace(spark, path).latest("shards")
        if self._output is None:
            raise FileNotFoundError(f"There are no complete shards in {path}.")

    def manifest(self) -> DataFrame:
        """Return `rows`, `bytes` and each dimension's `low` and `high` per `shard` and `part`."""
        return self._output.table("manifest")

    def parts_within(self, bounds: Mapping[str, tuple]) -> DataFrame:
        """Return the manifest rows of files whose min/max ranges overlap all inclusive `bounds`."""
        parts = self.manifest()
        for name, (low, high) in bounds.items():
            parts = parts.where(
                (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
            )
        return parts

    def read(self, bounds: Mapping[str, tuple] | None = None) -> DataFrame:
        """Read the documents with `shard`, `part` and `slot`, optionally filtered by `bounds`."""
        documents = self._output.table("documents")
        if bounds:
            part_ids = [
                row.part for row in self.parts_within(bounds).select("part").collect()
            ]
            documents = documents.where(
                f"part IN ({', '.join(map(str, part_ids)) or 'NULL'})"
            )
            for name, (low, high) in bounds.items():
                documents = documents.where(F.col(name).between(low, high))
        return documents


def write_shards(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[str],
    *,
    shards: int = 16,
    balance: str = "rows",
    bits: int = 8,
    file_bytes: int = 128 * 2**20,
) -> ShardSet:
    """Sort documents by their Hilbert index over `dimensions` and write them as contiguous shards.

    Each dimension is binned into 2**bits quantile cells, with nulls in the lowest. Ties within a
    cell are broken by `doc_id`, so a hot cell can be split like any other range. With
    `balance="rows"`, shard row counts differ by at most one; with "bytes", each shard is within one
    document of its target size. `slot` is the consecutive, zero-based row number within a shard.

    A null id falls back to a hash of the text. Rows with the same cell and id are never split and
    can skew the balance by that many rows. An empty table produces no files.
    """
    if (
        balance not in ("rows", "bytes")
        or shards < 1
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            "Shards need a balance of rows or bytes, and a curve of 1 to 63 bits."
        )
    if {"shard", "part", "slot"} & set(dimensions):
        raise ValueError("A dimension cannot be named shard, part or slot.")
    spark = configure_session(documents.sparkSession)
    dimension_values = F.struct(*dimensions).alias("values")
    tiebreaker = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias(
        "tie"
    )

    metadata = materialize(
        documents.select(dimension_values, tiebreaker, document_size().alias("bytes"))
    )
    totals = metadata.agg(
        F.count("*").alias("rows"), total("bytes").alias("bytes")
    ).first()
    quantise = partial(_quantile_cell, metadata, totals.rows, bits)
    cells = run_concurrently(spark, *(partial(quantise, name) for name in dimensions))
    hilbert_key = _hilbert_key(cells, bits).alias("curve")
    parts = materialize(
        _plan_files(
            metadata.select("*", hilbert_key),
            shards,
            balance,
            totals[balance],
            file_bytes,
        )
    )

    row_struct = F.struct("*").alias("row")
    keyed = (
        documents.drop("shard", "part", "slot")
        .select(dimension_values, tiebreaker, row_struct)
        .select("*", hilbert_key)
    )
    assigned = keyed.withColumn("place", _assign_file(parts)).select(
        "curve", "tie", "row", "place.*"
    )
    file_window = Window.partitionBy("shard", "part").orderBy("curve", "tie")
    slot = F.col("first_slot") + F.row_number().over(file_window) - 1

    def write_tables(output: Output) -> None:
        rows = assigned.withColumn("slot", slot).select(
            "row.*", "slot", "shard", "part"
        )
        output.write_table("documents", rows, split_by=["shard", "part"])
        output.write_table("manifest", parts.drop("curve", "tie"))

    Workspace(spark, path).publish("shards", balance, write_tables)
    return ShardSet(spark, path)


def _quantile_cell(metadata: DataFrame, rows: int, bits: int, dimension: str) -> Column:
    """Return the quantile cell: the fraction of rows with a lower value, in steps of 2**-bits."""
    value = F.col("values")[dimension]
    counts = metadata.groupBy(value.alias("value")).count()
    ranked = with_running_totals(counts, ["value"], {"lower": F.col("count")})
    cell = F.expr(f"lower * {2**bits} div {max(rows, 1)}")
    cell_minimums = (
        ranked.groupBy(cell).agg(F.min("value").cast("string")).dropna().collect()
    )

    bounds: list[str] = []
    for cell_index, lower_bound in sorted(cell_minimums):
        bounds += [lower_bound] * (cell_index + 1 - len(bounds))
    return floor_index(bounds, dict(counts.dtypes)["value"], value)


def _hilbert_key(cells: Sequence[Column], bits: int) -> Column:
    num_dimensions = len(cells)

    @F.arrow_udf("bigint")
    def encode_points(points: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(points.flatten().to_numpy().reshape(-1, num_dimensions), bits)
        )

    return encode_points(F.array(*cells))


def _plan_files(
    metadata: DataFrame, shards: int, balance: str, total_size: int, file_bytes: int
) -> DataFrame:
    """Return one row per output file with its first key, first slot, size and bounding box."""
    dimensions = metadata.schema["values"].dataType.names

    def aggregate_stats(low_col: str, high_col: str) -> list[Column]:
        return [
            F.struct(
                *(F.min(F.col(low_col)[name]).alias(name) for name in dimensions)
            ).alias("low"),
            F.struct(
                *(F.max(F.col(high_col)[name]).alias(name) for name in dimensions)
            ).alias("high"),
            F.sum("bytes").alias("bytes"),
        ]

    key_stats = metadata.groupBy("curve", "tie").agg(
        F.count("*").alias("rows"), *aggregate_stats("values", "values")
    )
    weights = {"rows_before": F.col("rows"), "bytes_before": F.col("bytes")}
    shard = F.expr(
        f"CAST({balance}_before AS DECIMAL(38)) * {shards} div {max(total_size, 1)}"
    )
    part = shard + F.expr(f"bytes_before div {file_bytes}")
    parts = (
        with_running_totals(key_stats, ["curve", "tie"], weights)
        .groupBy(shard.cast("int").alias("shard"), part.cast("int").alias("part"))
        .agg(
            F.min(F.struct("curve", "tie", "rows_before")).alias("first"),
            F.sum("rows").alias("rows"),
            *aggregate_stats("low", "high"),
        )
        .select("*", "first.*")
    )
    first_slot = F.col("rows_before") - F.min("rows_before").over(
        Window.partitionBy("shard")
    )
    return parts.withColumn("first_slot", first_slot).drop("first", "rows_before")


def _assign_file(parts: DataFrame) -> Column:
    """Assign each row to the last file whose first key is at most the row's (`curve`, `tie`)."""
    file_starts = parts.select("curve", "tie", "shard", "part", "first_slot")
    boundaries = file_starts.limit(MAX_FILES + 1).toArrow()
    if len(boundaries) > MAX_FILES:
        raise ValueError(f"That makes more than {MAX_FILES} files; raise file_bytes.")
    boundaries = boundaries.sort_by("part")
    first_keys = np.rec.fromarrays(
        [boundaries["curve"].to_numpy(), boundaries["tie"].to_numpy()]
    )
    assignments = boundaries.drop(["curve", "tie"]).to_pandas()
    broadcast_index = parts.sparkSession.sparkContext.broadcast(
        (first_keys, assignments)
    )

    @F.arrow_udf(_FILE_ASSIGNMENT_SCHEMA)
    def find_file(hilbert_keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        first_keys, assignments = broadcast_index.value
        keys = np.rec.fromarrays([hilbert_keys.to_numpy(), tiebreakers.to_numpy()])
        matched = assignments.iloc[np.searchsorted(first_keys, keys, side="right") - 1]
        return pa.RecordBatch.from_pandas(
            matched, preserve_index=False
        ).to_struct_array()

    return find_file("curve", "tie")
