"""K-means over weighted points.

MLlib's estimator does not accept initial centres and fits one k at a time. This implementation fits
multiple clusterings together, so a sweep over six values of k scans the data as often as one fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once
from ticketloom.functions.hashing import SEED
from ticketloom.functions.vectors import (
    to_list_array,
    to_matrix,
    squared_distances,
    squared_norms,
)
from ticketloom.operators.points import Points, weighted_sample
from ticketloom.operators.small_tables import collect_bounded, table_from_columns

ITERATIONS = 20
MAX_CENTERS = 2_048

# Sample size for initialization, and the number of candidates tried for each initial centre.
_INIT_SAMPLE_SIZE = 2_048
_INIT_TRIALS = 16

# Relative differences below these are noise from the order of floating-point additions.
_TIE_TOLERANCE = 1e-10
_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Centers:
    """Cluster centres stored as matrix rows, in ascending order of `ids`."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> Centers:
        """Load centres from a (cluster_id, center) table."""
        rows = sorted(
            collect_bounded(
                table.select("cluster_id", "center"), MAX_CENTERS, "centres"
            )
        )
        if not rows:
            raise ValueError("The table of cluster centres is empty.")
        ids, centers = zip(*rows)
        return cls(np.array(ids), np.array(centers))

    def to_table(self, spark: SparkSession, **extra_columns: np.ndarray) -> DataFrame:
        """Return a (cluster_id, center) table with any extra per-cluster columns."""
        columns = {
            "cluster_id": self.ids,
            "center": to_list_array(self.matrix),
            **extra_columns,
        }
        return table_from_columns(spark, columns)

    def assign(self, df: DataFrame, vector: str) -> DataFrame:
        """Add the nearest centre's `cluster_id` and `squared_distance`. Ties go to the lowest ID."""
        assigned = df.withColumn("_closest", evaluate_once(self.closest(F.col(vector))))
        return assigned.select(*df.columns, "_closest.*")

    def closest(self, vector: Column) -> Column:
        """Return a (cluster_id, squared_distance) struct for the nearest centre."""
        ids, centers = self.ids, self.matrix

        @F.arrow_udf("struct<cluster_id: bigint, squared_distance: double>")
        def closest(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            nearest = find_nearest_centers(matrix, centers)
            return pa.StructArray.from_arrays(
                [ids[nearest], squared_norms(matrix - centers[nearest])],
                ["cluster_id", "squared_distance"],
            )

        return closest(vector)


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with each cluster's point count, vector sum and sum of squared norms."""

    centers: Centers
    sizes: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster. An empty cluster keeps its current centre."""
        means = self.sums / np.maximum(self.sizes, 1)[:, None]
        return np.where(self.sizes[:, None] > 0, means, self.centers.matrix)

    @property
    def is_settled(self) -> bool:
        """Whether the clustering has converged, so another iteration would not move any centre."""
        matrix = self.centers.matrix
        return bool(
            np.abs(self.means - matrix).max()
            <= _CONVERGENCE_TOLERANCE * np.abs(matrix).max()
        )


def find_nearest_centers(matrix: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre. Ties go to the lowest index.

    Matrix multiplication is fast, but its rounding error depends on the batch. Near ties are
    therefore recomputed from element-wise differences, which depend only on the row.
    """
    center_sq_norms = squared_norms(centers)
    scores = matrix @ (-2 * centers.T) + center_sq_norms
    nearest = scores.argmin(axis=1)
    min_scores = scores.min(axis=1, keepdims=True)
    is_candidate = scores <= min_scores + _TIE_TOLERANCE * (
        np.abs(min_scores) + center_sq_norms.max()
    )
    near_ties = np.flatnonzero(is_candidate.sum(axis=1) > 1)
    if len(near_ties):
        nearest[near_ties] = np.argmin(
            [squared_norms(matrix[near_ties] - c) for c in centers], axis=0
        )
    return nearest


def compute_cluster_stats(
    points: Points, center_sets: Sequence[Centers]
) -> list[Clustering]:
    """Assign points and compute cluster statistics for every set of centres in a single pass."""
    matrices = [centers.matrix for centers in center_sets]

    def compute_moments(matrix: np.ndarray, counts: np.ndarray) -> np.ndarray:
        memberships = [
            np.arange(len(m))[:, None] == find_nearest_centers(matrix, m)
            for m in matrices
        ]
        weights = np.vstack(memberships) * counts.astype(np.float64)
        sum_squares = weights @ squared_norms(matrix)
        return np.column_stack([weights.sum(axis=1), sum_squares, weights @ matrix])

    end_offsets = np.cumsum([len(matrix) for matrix in matrices])
    shape = (end_offsets[-1], 2 + matrices[0].shape[1])
    moments = points.sum(compute_moments)
    blocks = np.split(
        np.zeros(shape) if moments is None else moments.reshape(shape), end_offsets[:-1]
    )
    return [
        Clustering(centers, block[:, 0].astype(np.int64), block[:, 2:], block[:, 1])
        for centers, block in zip(center_sets, blocks)
    ]


def run_lloyd(
    points: Points, initial_centers: Sequence[Centers], iterations: int = ITERATIONS
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialization until convergence or `iterations` updates."""
    clusterings = compute_cluster_stats(points, initial_centers)
    for _ in range(iterations):
        updated = {
            index: Centers(clustering.centers.ids, clustering.means)
            for index, clustering in enumerate(clusterings)
            if not clustering.is_settled
        }
        if not updated:
            break
        for index, clustering in zip(
            updated, compute_cluster_stats(points, list(updated.values()))
        ):
            clusterings[index] = clustering
    return clusterings


def initialize_centers(points: Points, k_values: Sequence[int]) -> list[Centers]:
    """Choose initial centres for each k using greedy k-means++ on a small weighted sample."""
    sample = weighted_sample(points.rows, _INIT_SAMPLE_SIZE)
    if not sample:
        raise ValueError("There are no vectors to cluster.")
    matrix, weights = sample[None]
    rng = np.random.default_rng(SEED)
    center_indices, min_distances = [], None
    for _ in range(max(k_values)):
        sampling_weights = (
            weights
            if min_distances is None or not min_distances.any()
            else weights * min_distances
        )
        candidates = rng.choice(
            len(matrix), _INIT_TRIALS, p=sampling_weights / sampling_weights.sum()
        )
        distances = squared_distances(matrix[candidates], matrix)
        new_min_distances = (
            distances if min_distances is None else np.minimum(distances, min_distances)
        )
        best = (new_min_distances @ weights).argmin()
        center_indices.append(candidates[best])
        min_distances = new_min_distances[best]
    return [Centers(np.arange(k), matrix[center_indices[:k]]) for k in k_values]
