"""Blockwise top-k cosine similarity search between two tables of vectors.

Both tables have a `vector` column. A match contains the other columns of both plus `similarity`.
Each block is scored by matrix multiplication and emits only the top-k matches per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.functions.expressions import evaluate_once
from ticketloom.functions.hashing import fingerprint
from ticketloom.functions.vectors import to_matrix, top_k_indices, normalize_rows
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.ranking import top_per_group

# Approximate row limit for each side of a block, and the maximum number of query rows to broadcast.
BLOCK_ROWS = 8_192

_QUERY_BATCH_SIZE = 256
_SINGLE_PRECISION_ERROR = 1e-4
_NO_MATCH = -2.0

Comparison = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class Matcher:
    """Finds the `top` most similar targets for each query, identified by `query_keys`.

    Targets are selected in single precision. If `ties` lists target columns to use as tie-breakers,
    near ties are then rescored in double precision. `apart` names a query column and a target
    column whose values must differ.
    """

    top: int
    query_keys: Sequence[str]
    ties: Sequence[str] = ()
    apart: tuple[str, str] | None = None

    def everywhere(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Search all targets and return each query's top matches with their `rank`."""
        # A plain literal would be constant-folded, leaving joins on it without a join key.
        single_cell = evaluate_once(F.lit(0)).alias("cell")
        return self.within_cells(
            queries.select("*", single_cell),
            targets.drop("cell").select("*", single_cell),
        )

    def within_cells(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Return each query's top matches, given one query row per `cell` to search."""
        query_schema, target_schema = (
            df.drop("cell", "vector").schema for df in (queries, targets)
        )
        schema = StructType([*query_schema, *target_schema]).add("similarity", "double")
        if queries.limit(BLOCK_ROWS + 1).count() <= BLOCK_ROWS:
            matches = _compare_by_broadcast(
                queries, targets, self._best_in_block, schema
            )
        else:
            candidates = self._contenders(targets)
            matches = compare_by_shuffle(
                queries, candidates, self._best_in_block, schema
            )
        order = [
            F.desc("similarity"),
            *map(F.asc_nulls_last, self.ties or matches.columns),
        ]
        return top_per_group(matches, self.query_keys, order, self.top)

    def _contenders(self, targets: DataFrame) -> DataFrame:
        """Prune targets with duplicate vectors that cannot rank in the top k, to keep blocks small."""
        if self.apart or not self.ties:
            return targets
        order = [F.asc_nulls_last(name) for name in self.ties]
        fingerprinted = targets.withColumn("_id", fingerprint("cell", "vector"))
        return top_per_group(fingerprinted, ["_id"], order, self.top).select(
            targets.columns
        )

    def _best_in_block(self, queries: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.combine_chunks()
        target_vectors = normalize_rows(to_matrix(targets["vector"], np.float32))
        batches = queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        return pa.concat_tables(
            self._best_for(pa.table(batch), targets, target_vectors)
            for batch in batches
        )

    def _best_for(
        self, queries: pa.Table, targets: pa.Table, target_vectors: np.ndarray
    ) -> pa.Table:
        query_vectors = normalize_rows(to_matrix(queries["vector"]))
        scores = self._allowed(
            query_vectors.astype(np.float32) @ target_vectors.T, queries, targets
        )
        if self.ties:
            kth_scores = np.take_along_axis(
                scores, top_k_indices(scores, self.top)[:, -1:], axis=1
            )
            targets = targets.filter(
                (scores >= kth_scores - _SINGLE_PRECISION_ERROR).any(axis=0)
            )
            targets = targets.sort_by([(name, "ascending") for name in self.ties])
            # Unlike BLAS, einsum gives identical vectors identical scores regardless of position.
            exact_scores = np.einsum(
                "qd,td->qt", query_vectors, normalize_rows(to_matrix(targets["vector"]))
            )
            scores = self._allowed(exact_scores, queries, targets)

        top_indices = top_k_indices(scores, self.top)
        rows, cols = np.nonzero(
            np.take_along_axis(scores, top_indices, axis=1) > _NO_MATCH
        )
        matched = targets.take(top_indices[rows, cols])
        matched_vectors = normalize_rows(to_matrix(matched["vector"])).reshape(
            -1, query_vectors.shape[1]
        )
        similarity = np.einsum("ij,ij->i", query_vectors[rows], matched_vectors)
        left = queries.drop("vector").take(rows)
        right = matched.drop("vector")
        names = [*left.column_names, *right.column_names, "similarity"]
        return pa.table([*left.columns, *right.columns, similarity.clip(-1, 1)], names)

    def _allowed(
        self, scores: np.ndarray, queries: pa.Table, targets: pa.Table
    ) -> np.ndarray:
        if self.apart:
            columns = [queries[self.apart[0]], targets[self.apart[1]]]
            query_codes, target_codes = (
                pc.index_in(col, columns[0]).fill_null(-1).to_numpy() for col in columns
            )
            conflict_indices = np.flatnonzero(target_codes >= 0)
            rows, cols = np.nonzero(
                query_codes[:, None] == target_codes[conflict_indices]
            )
            scores[rows, conflict_indices[cols]] = _NO_MATCH
        return scores


def compare_by_shuffle(
    queries: DataFrame, targets: DataFrame, compare: Comparison, schema: StructType
) -> DataFrame:
    """Call `compare` on cogrouped blocks that cover each query-target pair in a `cell` once.

    A cell that is oversized on either side is split into enough blocks to keep each one small.
    """
    num_splits = F.ceil(F.col("count") / BLOCK_ROWS)
    query_splits = (
        queries.groupBy("cell").count().select("cell", num_splits.alias("_lanes"))
    )
    target_splits = (
        targets.groupBy("cell").count().select("cell", num_splits.alias("_shards"))
    )
    cell_splits = query_splits.join(target_splits, "cell").checkpoint()
    block_keys = ["cell", "_lane", "_shard"]

    def assign_blocks(df: DataFrame, split_col: str, replica_col: str) -> DataFrame:
        # Fresh aliases avoid ambiguous column references when both sides come from the same table.
        return join_lookup(df, cell_splits, ["cell"], "inner").select(
            *(F.col(name).alias(name) for name in df.columns),
            F.pmod(F.xxhash64(*df.columns), f"{split_col}s").alias(split_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )

    def compare_block(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) and len(right):
            return compare(left.drop(block_keys), right.drop(block_keys))
        return pa.table({})

    left = assign_blocks(queries, "_lane", "_shard")
    right = assign_blocks(targets, "_shard", "_lane")
    return (
        left.groupBy(block_keys)
        .cogroup(right.groupBy(block_keys))
        .applyInArrow(compare_block, schema)
    )


def _compare_by_broadcast(
    queries: DataFrame, targets: DataFrame, compare: Comparison, schema: StructType
) -> DataFrame:
    """Like `compare_by_shuffle`, but broadcast a small query table to avoid shuffling the targets."""
    queries_by_cell = dict(_group_by_cell(queries.toArrow()))
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries_by_cell)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, rows in _group_by_cell(pa.table(batch)):
                yield from compare(broadcast_queries.value[cell], rows).to_batches()

    candidates = targets.filter(F.col("cell").isin(list(queries_by_cell)))
    return candidates.mapInArrow(compare_batches, schema)


def _group_by_cell(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    cells = rows["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    cell_ids, start_offsets = np.unique(cells[order], return_index=True)
    payload = rows.drop("cell").combine_chunks()
    for cell_id, row_indices in zip(
        cell_ids.tolist(), np.split(order, start_offsets[1:])
    ):
        yield cell_id, payload.take(row_indices)
