"""Deduplicated vectors as weighted points, with aggregation and sampling."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.hashing import uniform
from ticketloom.functions.vectors import to_matrix, pack_vector
from ticketloom.operators.batch_sums import sum_over_batches
from ticketloom.operators.ranking import top_per_group


class Points:
    """The distinct vectors of a column, checkpointed as `rows` (vector, copies) for repeated scans.

    Tickets with the same text have the same vector, so deduplication makes this far smaller than
    its source, and even the most common text takes only one row.
    """

    def __init__(self, source: DataFrame, vector: str, weight: str | None = None):
        total_weight = F.sum(weight) if weight else F.count("*")
        vectors = source.withColumn("vector", pack_vector(vector))
        self.rows = (
            vectors.groupBy("vector").agg(total_weight.alias("copies")).checkpoint()
        )
        self._partitions = self.rows.rdd.getNumPartitions()

    def sum(
        self, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray | None:
        """Return the flattened sum of `batch_fn(matrix, copies)` over all batches, or None if empty."""

        def process_batch(batch: pa.RecordBatch) -> np.ndarray:
            return batch_fn(to_matrix(batch["vector"]), batch["copies"].to_numpy())

        return sum_over_batches(self.rows, self._partitions, process_batch)


def weighted_sample(
    points: DataFrame, size: int, group_col: str | None = None
) -> dict[object, tuple[np.ndarray, np.ndarray]]:
    """Return a representative sample of at most `size` points per group, as (matrix, weights).

    Uses priority sampling (Duffield, Lund and Thorup, 2007): high-weight points are always included,
    and weighted sums over the sample are unbiased. Without `group_col`, the only key is None.
    """
    group_cols = [group_col] if group_col else []
    priority = F.col("copies") / uniform("vector")
    candidates = points.select(
        *group_cols, "vector", "copies", priority.alias("priority")
    )
    ranked = top_per_group(
        candidates, group_cols, [F.desc("priority"), "vector"], size + 1
    )
    rows_by_group: dict[object, list] = {}
    for row in sorted(ranked.collect()):
        rows_by_group.setdefault(row[group_col] if group_col else None, []).append(row)

    def build_sample(rows: list) -> tuple[np.ndarray, np.ndarray]:
        threshold = rows[size].priority if len(rows) > size else 0.0
        matrix = to_matrix(pa.array([row.vector for row in rows[:size]], pa.binary()))
        return matrix, np.maximum([row.copies for row in rows[:size]], threshold)

    return {key: build_sample(rows) for key, rows in rows_by_group.items()}
