"""An approximate nearest neighbour index that avoids all-pairs vector comparison.

Vectors are partitioned into cells around pivots sampled from the data. Oversized cells are split
recursively, so cells stay small regardless of data volume or skew. A search probes the cells
closest to the query, and `reach` controls how many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.hashing import uniform
from ticketloom.functions.vectors import to_matrix, top_k_indices, normalize_rows
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.matching import BLOCK_ROWS, compare_by_shuffle
from ticketloom.operators.ranking import top_per_group

# The maximum number of children per cell, and the row count above which a cell is split.
MAX_PIVOTS = 1_000
MAX_CELL_ROWS = BLOCK_ROWS

# Deep enough for any table. Cells still oversized at this depth hold vectors of the same direction.
MAX_LEVELS = 6


@dataclass(frozen=True)
class CellTree:
    """A tree of depth `levels`, with splits defined by `pivots` (level, cell, child, vector)."""

    pivots: DataFrame
    levels: int

    def visits(self, queries: DataFrame, reach: int) -> DataFrame:
        """Return one row per query and `cell` to probe.

        Descending into a cell's r-th closest child multiplies the path cost by r. Every path with
        a cost of at most `reach` is followed.
        """
        rows = _assign_top_level_cells(
            queries, self.pivots.filter(F.col("level") == 0), reach
        )
        for level in range(1, self.levels):
            rows = _assign_child_cells(
                rows.checkpoint(), self.pivots.filter(F.col("level") == level), reach
            )
        return rows.drop("_cost")


def build_cell_tree(
    vectors: DataFrame, max_cell_rows: int = MAX_CELL_ROWS
) -> tuple[CellTree, DataFrame]:
    """Build the tree from a materialized table of distinct vectors and assign each row a `cell`.

    Rows are sorted by cell within each partition so that a search reads each cell contiguously.
    """
    level_pivots = [_sample_root_pivots(vectors)]
    rows = (
        _assign_top_level_cells(vectors, level_pivots[0], reach=1)
        .sortWithinPartitions("cell")
        .checkpoint()
    )
    while len(level_pivots) < MAX_LEVELS:
        oversized_cells = (
            rows.groupBy("cell")
            .count()
            .filter(F.col("count") > max_cell_rows)
            .checkpoint()
        )
        if oversized_cells.isEmpty():
            break
        level_pivots.append(
            _sample_child_pivots(rows, oversized_cells, len(level_pivots))
        )
        rows = (
            _assign_child_cells(rows, level_pivots[-1], reach=1)
            .sortWithinPartitions("cell")
            .checkpoint()
        )
    return CellTree(
        reduce(DataFrame.union, level_pivots), len(level_pivots)
    ), rows.drop("_cost")


def _sample_root_pivots(vectors: DataFrame) -> DataFrame:
    root_rows = vectors.select(F.lit(0).cast("long").alias("cell"), "vector")
    return _sample_pivots(root_rows.withColumn("count", F.lit(vectors.count())), 0)


def _sample_child_pivots(
    rows: DataFrame, oversized_cells: DataFrame, level: int
) -> DataFrame:
    cell_rows = join_lookup(
        rows.select("cell", "vector"), oversized_cells, ["cell"], "inner"
    )
    return _sample_pivots(cell_rows, level)


def _sample_pivots(cell_rows: DataFrame, level: int) -> DataFrame:
    """Sample pivots per cell from (cell, vector, count) rows. Larger cells get more pivots."""
    num_pivots = F.least(F.ceil(2 * F.sqrt("count")), F.lit(MAX_PIVOTS))
    # Pre-filter to rows likely to have the lowest random values, to reduce the shuffle.
    is_candidate = F.col("draw") * F.col("count") < 2 * num_pivots + 50
    candidates = cell_rows.withColumn("draw", uniform("vector", seed=level)).filter(
        is_candidate
    )
    sampled = top_per_group(candidates, ["cell"], ["draw"], MAX_PIVOTS).filter(
        F.col("rank") <= num_pivots
    )
    child = F.xxhash64("cell", "rank").alias("child")
    return sampled.select(
        F.lit(level).alias("level"), "cell", child, "vector"
    ).checkpoint()


def _assign_top_level_cells(
    rows: DataFrame, root_pivots: DataFrame, reach: int
) -> DataFrame:
    """Assign rows to top-level cells. The pivots (at most MAX_PIVOTS) are sent to every task."""
    pivots = root_pivots.toArrow()

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(BLOCK_ROWS // reach + 1):
                yield from _choose_children(pa.table(chunk), pivots, reach).to_batches()

    schema = rows.schema.toNullable().add("cell", "long").add("_cost", "long")
    input_df = rows if len(pivots) else rows.limit(0)
    return input_df.withColumn("_cost", F.lit(1).cast("long")).mapInArrow(
        assign_cells, schema
    )


def _assign_child_cells(rows: DataFrame, pivots: DataFrame, reach: int) -> DataFrame:
    """Reassign rows in the cells split by `pivots` to child cells, leaving other rows unchanged."""
    reassigned = compare_by_shuffle(
        rows, pivots, partial(_choose_children, reach=reach), rows.schema
    )
    return join_lookup(
        rows, pivots.select("cell").distinct(), ["cell"], "anti"
    ).unionByName(reassigned)


def _choose_children(rows: pa.Table, pivots: pa.Table, reach: int) -> pa.Table:
    # Subtract the pivots' centroid so that rows are not all assigned to the most central pivot.
    pivots = pivots.sort_by("child")
    pivot_vectors = normalize_rows(to_matrix(pivots["vector"]))
    centroid = pivot_vectors.mean(axis=0)
    similarity = (
        normalize_rows(to_matrix(rows["vector"])) - centroid
    ) @ normalize_rows(pivot_vectors - centroid).T
    top_indices = top_k_indices(similarity, reach)
    costs = rows["_cost"].to_numpy()[:, None] * np.arange(1, top_indices.shape[1] + 1)
    row_idx, rank_idx = np.nonzero(costs <= reach)
    assigned = rows.drop("_cost").take(row_idx)
    assigned = assigned.append_column(
        "cell", pivots["child"].take(top_indices[row_idx, rank_idx])
    )
    return assigned.append_column("_cost", pa.array(costs[row_idx, rank_idx]))
