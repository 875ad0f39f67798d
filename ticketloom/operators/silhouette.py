"""Silhouette scores for evaluating a clustering without computing all pairwise distances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ticketloom.functions.vectors import squared_distances, squared_norms
from ticketloom.operators.kmeans import Clustering, find_nearest_centers
from ticketloom.operators.points import Points, weighted_sample

# The Euclidean estimate starts with this many landmarks (sampled points) per cluster, and doubles
# the number until the estimate changes by at most a quarter of the error tolerance.
INITIAL_LANDMARKS = 128
ERROR_TOLERANCE = 0.01

# Cap the total size of the landmarks because they are sent to every task.
MAX_LANDMARK_BYTES = 2**30


def silhouette_sums(
    points: Points, clusterings: Sequence[Clustering]
) -> list[np.ndarray]:
    """Sum the squared-Euclidean silhouette scores per cluster for each clustering.

    The result is exact and takes one pass, because a row's mean squared distance to a cluster can
    be derived from the cluster's mean and variance.
    """

    def sum_batch_scores(matrix: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        cluster_sums = []
        for clustering in clusterings:
            assignments = find_nearest_centers(matrix, clustering.centers.matrix)
            scores = _compute_silhouettes(
                _mean_squared_distances(matrix, clustering),
                assignments,
                clustering.sizes,
            )
            cluster_sums.append(
                np.bincount(assignments, row_weights * scores, len(clustering.sizes))
            )
        return np.concatenate(cluster_sums)

    end_offsets = np.cumsum([len(clustering.sizes) for clustering in clusterings])
    totals = points.sum(sum_batch_scores)
    return np.split(
        np.zeros(end_offsets[-1]) if totals is None else totals, end_offsets[:-1]
    )


def estimate_euclidean_silhouette(
    points: Points, clustering: Clustering, landmarks: int = INITIAL_LANDMARKS
) -> float:
    """Estimate the mean silhouette score of all rows using Euclidean distance.

    Each row is compared with a weighted sample of each cluster. The sampling error in the mean
    squared distance is known exactly, and correcting for it removes most of the estimation error.
    """
    estimates = []
    while (
        len(estimates) < 2 or abs(estimates[-1] - estimates[-2]) > ERROR_TOLERANCE / 4
    ):
        estimates.append(
            _estimate_from_landmarks(
                points, clustering, landmarks * 2 ** len(estimates)
            )
        )
    return estimates[-1]


def _estimate_from_landmarks(
    points: Points, clustering: Clustering, landmarks: int
) -> float:
    point_bytes = clustering.centers.matrix[0].nbytes
    if np.minimum(clustering.sizes, landmarks).sum() * point_bytes > MAX_LANDMARK_BYTES:
        raise ValueError(
            f"There are too many clusters for an estimate within {ERROR_TOLERANCE}."
        )
    assigned_df = clustering.centers.assign(points.rows, "vector")
    samples = weighted_sample(assigned_df, landmarks, "cluster_id")

    def sum_batch_scores(matrix: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        distances = np.sqrt(_mean_squared_distances(matrix, clustering))
        for cluster_index in np.flatnonzero(clustering.sizes):
            sample_points, weights = samples[clustering.centers.ids[cluster_index]]
            sq_distances = squared_distances(matrix, sample_points)
            proportions = weights / weights.sum()
            distances[:, cluster_index] *= _safe_divide(
                np.sqrt(sq_distances) @ proportions, np.sqrt(sq_distances @ proportions)
            )
        assignments = find_nearest_centers(matrix, clustering.centers.matrix)
        return np.array(
            [
                row_weights
                @ _compute_silhouettes(distances, assignments, clustering.sizes)
            ]
        )

    return float(points.sum(sum_batch_scores)[0] / clustering.sizes.sum())


def has_silhouette(clustering: Clustering) -> bool:
    """Return whether the silhouette is defined, which requires at least two non-empty clusters."""
    return bool(np.count_nonzero(clustering.sizes) > 1)


def _mean_squared_distances(matrix: np.ndarray, clustering: Clustering) -> np.ndarray:
    means = clustering.means
    variances = clustering.squares / np.maximum(clustering.sizes, 1) - squared_norms(
        means
    )
    return squared_distances(matrix, means) + np.maximum(variances, 0)


def _compute_silhouettes(
    distances: np.ndarray, assignments: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores from each row's mean distance to each cluster.

    The mean distance to a row's own cluster must include the row itself.
    """
    if np.count_nonzero(sizes) < 2:
        return np.zeros(len(assignments))
    is_other_cluster = (sizes > 0) & (np.arange(len(sizes)) != assignments[:, None])
    intra_dist = distances[np.arange(len(assignments)), assignments] * _safe_divide(
        sizes[assignments], sizes[assignments] - 1
    )
    inter_dist = np.where(is_other_cluster, distances, np.inf).min(axis=1)
    return np.where(
        sizes[assignments] > 1,
        _safe_divide(inter_dist - intra_dist, np.maximum(intra_dist, inter_dist)),
        0.0,
    )


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    zeros = np.zeros(len(numerators))
    return np.divide(numerators, denominators, out=zeros, where=denominators > 0)
