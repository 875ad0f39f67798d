"""Test k-means and silhouette scores against NumPy reference implementations."""

from collections import Counter

import numpy as np
import pytest

from tests.support import (
    collected_bytes,
    newest,
    purity_gain,
    read,
    to_row_tuples,
    setting,
)
from ticketloom.functions.vectors import to_matrix
from ticketloom.operators.batch_sums import sum_over_batches
from ticketloom.operators.kmeans import (
    Centers,
    compute_cluster_stats,
    find_nearest_centers,
    run_lloyd,
    initialize_centers,
)
from ticketloom.operators.points import Points
from ticketloom.operators.silhouette import (
    estimate_euclidean_silhouette,
    silhouette_sums,
)
from ticketloom.plans import clusters, discovery


def make_points(spark, matrix):
    return Points(
        spark.createDataFrame([(row,) for row in matrix.tolist()], "v array<float>"),
        "v",
    )


def assign(matrix, centers):
    return np.argmin(
        [((matrix - center) ** 2).sum(axis=1) for center in centers], axis=0
    )


def silhouette(matrix, assignments, power):
    scores = []
    for row, cluster in zip(matrix, assignments):
        distances = np.linalg.norm(matrix - row, axis=1) ** power
        num_peers = (assignments == cluster).sum() - 1
        intra_distance = distances[assignments == cluster].sum() / max(1, num_peers)
        inter_distance = min(
            distances[assignments == other].mean()
            for other in set(assignments) - {cluster}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if num_peers
            else 0.0
        )
    return np.mean(scores)


def test_tree_aggregation_matches_direct_sum(spark):
    numbers_df = spark.range(5_000, numPartitions=9).filter(
        "id NOT BETWEEN 1000 AND 2999"
    )

    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    expected = [3_000, sum(range(1_000)) + sum(range(3_000, 5_000))]
    assert sum_over_batches(numbers_df, 9, count_and_sum, fan_in=2).tolist() == expected
    assert sum_over_batches(numbers_df.filter("id < 0"), 9, count_and_sum) is None


def test_k_sweep_collected_bytes_are_independent_of_partition_count(spark):
    matrix = np.random.default_rng(6).normal(size=(600, 8)).astype(np.float32)
    initial_centers = [Centers(np.arange(k), matrix[:k].astype(float)) for k in (2, 5)]

    def run_sweep(num_partitions):
        with (
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
            setting(spark, "spark.sql.shuffle.partitions", num_partitions),
        ):
            points = make_points(spark, matrix)
        assert points.rows.rdd.getNumPartitions() == num_partitions
        with collected_bytes(points.rows) as sizes:
            sums = silhouette_sums(
                points, run_lloyd(points, initial_centers, iterations=2)
            )
        return sum(sizes), np.concatenate(sums)

    (single_partition_bytes, expected), (multi_partition_bytes, actual) = map(
        run_sweep, (1, 12)
    )
    assert multi_partition_bytes == single_partition_bytes > 0
    assert actual == pytest.approx(expected, rel=1e-9)


def test_nearest_center_breaks_ties_by_lowest_index():
    rng = np.random.default_rng(0)
    centers = np.tile(rng.normal(size=(3, 384)), (7, 1))
    assert find_nearest_centers(rng.normal(size=(500, 384)), centers).max() < 3
    assert find_nearest_centers(
        np.array([[1e8, 0.0]]), np.array([[1e8, 2], [1e8, -1], [1e8, 1]])
    ) == [1]


def test_silhouette_handles_duplicates_singleton_and_empty_cluster(spark):
    rng = np.random.default_rng(1)
    centers = np.vstack([rng.normal(size=(3, 8)), np.full(8, 9.0), np.full(8, -50.0)])
    samples = centers[rng.integers(3, size=1_500)] + 0.7 * rng.normal(size=(1_500, 8))
    matrix = np.vstack([samples, np.tile(samples[0], (750, 1)), centers[3]]).astype(
        np.float32
    )
    points = make_points(spark, matrix)
    [clustering] = compute_cluster_stats(points, [Centers(np.arange(5) * 10, centers)])
    matrix = matrix.astype(float)
    assignments = assign(matrix, centers)

    [sums] = silhouette_sums(points, [clustering])
    assert clustering.sizes[3:].tolist() == [1, 0]
    assert sums.sum() / len(matrix) == pytest.approx(
        silhouette(matrix, assignments, power=2)
    )
    estimate = estimate_euclidean_silhouette(points, clustering, landmarks=100)
    assert estimate == pytest.approx(silhouette(matrix, assignments, power=1), abs=0.01)


def test_more_clusters_than_distinct_points(spark):
    points = make_points(spark, np.array([[0.0, 1.0]] * 3 + [[1.0, 0.0]] * 2))
    [clustering] = run_lloyd(points, initialize_centers(points, [5]))
    assert sorted(clustering.sizes) == [0, 0, 0, 2, 3]


def test_refined_centers_match_lloyds_algorithm(spark, odd_data, workspace):
    matrix = to_matrix(read(odd_data, "ticket_vectors")["embedding"])
    saved_centers = read(odd_data, "saved_centers").sort_by("cluster_id")
    centers = to_matrix(saved_centers["center"]).copy()
    for _ in range(20):
        assignments = assign(matrix, centers)
        for cluster in set(assignments):
            centers[cluster] = matrix[assignments == cluster].mean(axis=0)

    rows = sorted(to_row_tuples(clusters.refine_centers(spark, odd_data, workspace)))
    assert [row[2] for row in rows] == pytest.approx(centers.ravel(), abs=1e-12)
    sizes = np.bincount(assign(matrix, centers), minlength=len(centers))
    assert {row[0]: row[3] for row in rows} == dict(
        zip(saved_centers["cluster_id"].to_pylist(), sizes)
    )

    centers_dir = str(newest(workspace, "refined_centers"))
    assigned = clusters.assign_clusters(
        spark, odd_data, centers_dir=centers_dir
    ).collect()
    assert Counter(row.cluster_id for row in assigned) == Counter(
        {row[0]: row[3] for row in rows}
    )


def test_euclidean_silhouette_of_saved_clustering(spark, odd_data):
    matrix = to_matrix(read(odd_data, "ticket_vectors")["embedding"])
    assignments = assign(matrix, to_matrix(read(odd_data, "saved_centers")["center"]))
    expected = (
        len(matrix),
        len(set(assignments)),
        pytest.approx(silhouette(matrix, assignments, 1), abs=0.01),
    )
    assert to_row_tuples(clusters.cluster_silhouette_approx(spark, odd_data)) == [
        expected
    ]


def test_sentence_clustering_converges_and_reports_silhouette(spark, medium_data):
    vectors = read(medium_data, "ticket_vectors")
    embeddings = dict(
        zip(vectors["unique_key"].to_pylist(), to_matrix(vectors["embedding"]))
    )
    rows = discovery.cluster_sentence_vectors(spark, medium_data).collect()
    assert Counter(row.unique_key for row in rows) == Counter(
        vectors["unique_key"].to_pylist()
    )

    matrix = np.array([embeddings[row.unique_key] for row in rows])
    cluster_ids, assignments = np.unique(
        [row.cluster for row in rows], return_inverse=True
    )
    centers = [matrix[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    [(k, reported_silhouette)] = {(row.k, row.silhouette) for row in rows}
    assert 0 <= cluster_ids.min() <= cluster_ids.max() < k
    assert (assign(matrix, centers) == assignments).mean() >= 0.95
    assert reported_silhouette == pytest.approx(
        silhouette(matrix, assignments, power=2)
    )


def test_unsupervised_latent_issues_align_with_labels(spark, medium_data):
    rows = discovery.discover_latent_issues(spark, medium_data).collect()
    assert purity_gain([(row.cluster, row.label) for row in rows]) >= 1.5
    profiles = discovery.latent_issue_profiles(spark, medium_data).collect()
    assert {p.cluster_id: p.cluster_size for p in profiles} == Counter(
        row.cluster for row in rows
    )
    [max_entropy_profile] = [profile for profile in profiles if profile.is_widest]
    assert max_entropy_profile.entropy == max(profile.entropy for profile in profiles)


def test_comparison_flags_best_k_per_embedding_space(spark, medium_data):
    rows = discovery.embedding_space_comparison(spark, medium_data).collect()
    assert sorted(row.k for row in rows) == [5, 10, 15, 20, 25, 30]
    for space in ("word", "sentence"):
        [best] = [row for row in rows if row[f"best_for_{space}s"]]
        assert all(
            0 < row[f"{space}_silhouette"] <= best[f"{space}_silhouette"]
            for row in rows
        )


def test_new_tickets_are_assigned_to_clusters_of_matching_tickets(spark, medium_data):
    issues_df = discovery.discover_latent_issues(spark, medium_data)
    cluster_by_key = dict(issues_df.select("unique_key", "cluster").collect())
    historic_path = f"{medium_data}/tickets_historic.parquet"
    historic_rows = discovery.place_feed_in_issues(
        spark, medium_data, table=historic_path
    ).collect()
    assert all(
        row.cluster == cluster_by_key.get(row.unique_key) for row in historic_rows
    )

    rows = discovery.place_feed_in_issues(spark, medium_data).collect()
    assert len(rows) == len(read(medium_data, "ticket_feed"))
    assert all(
        (row.cluster is None) == (row[-1] is None) == (row.n_tokens < 2) for row in rows
    )
    assert (
        purity_gain([(row.cluster, row.label) for row in rows if row.n_tokens >= 2])
        >= 1.25
    )
