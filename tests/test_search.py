"""Tests for semantic search, validated against brute-force nearest-neighbour search."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.support import assert_same_rows, read, to_row_tuples, run_sql
from ticketloom.functions.vectors import to_matrix, normalize_rows
from ticketloom.operators import matching, neighbours
from ticketloom.operators.neighbours import INITIAL_NPROBE, MAX_NPROBE, TicketIndex
from ticketloom.plans import search, search_sql


def make_tickets_df(spark, keys, embeddings):
    rows = [(key, "text", vector) for key, vector in zip(keys, embeddings.tolist())]
    schema = "unique_key string, problem_detail string, embedding array<float>"
    return spark.createDataFrame(rows, schema).checkpoint()


def assert_neighbour_quality(result_df, keys, embeddings):
    """Assert that ranks are complete, similarities are correct and at least 90% are near-optimal."""
    entries = sorted(
        {(key, tuple(vector)) for key, vector in zip(keys, embeddings.tolist())}
    )
    vector_keys = np.array([key for key, _ in entries])
    vectors = normalize_rows(np.array([vector for _, vector in entries]))
    cosines = vectors @ vectors.T
    matches_by_key = defaultdict(list)
    for key, rank, neighbour, similarity in to_row_tuples(result_df):
        assert neighbour != key
        assert (
            np.abs(
                cosines[vector_keys == key][:, vector_keys == neighbour] - similarity
            ).min()
            < 1e-9
        )
        matches_by_key[key].append((rank, similarity))

    hits = 0
    for key in set(vector_keys):
        exact_top_k = np.sort(cosines[vector_keys == key][:, vector_keys != key])[
            :, -3:
        ]
        rank_counts = Counter(rank for rank, _ in matches_by_key[key])
        assert rank_counts == dict.fromkeys(
            range(1, exact_top_k.shape[1] + 1), len(exact_top_k)
        )
        hits += sum(
            similarity >= exact_top_k.min() - 0.02
            for _, similarity in matches_by_key[key]
        )
    assert hits >= 0.9 * sum(map(len, matches_by_key.values()))


def test_similar_tickets(spark, odd_data):
    ticket_vectors = read(odd_data, "ticket_vectors")
    result_df = search.similar_tickets(spark, odd_data)
    assert_neighbour_quality(
        result_df,
        ticket_vectors["unique_key"].to_pylist(),
        to_matrix(ticket_vectors["embedding"]),
    )


def test_approximate_search_meets_recall_target(spark, odd_data):
    exact_scores = {
        row[:2]: row[-1]
        for row in to_row_tuples(run_sql(odd_data, search_sql.PROBE_MATCHES))
    }
    rows = to_row_tuples(search.probe_retrieval_approx(spark, odd_data))
    assert sorted(row[:2] for row in rows) == sorted(exact_scores)
    assert all(row[-1] <= exact_scores[row[:2]] + 1e-9 for row in rows)
    assert np.mean([row[-1] >= exact_scores[row[0], 3] - 0.02 for row in rows]) >= 0.9
    tickets = read(odd_data, "ticket_vectors").select(["unique_key", "problem_detail"])
    source_counts = Counter(to_row_tuples(tickets))
    result_counts = Counter((probe_id, key, text) for probe_id, _, key, text, _ in rows)
    assert all(
        count <= source_counts[key, text]
        for (_, key, text), count in result_counts.items()
    )


def test_exact_search_in_shuffled_blocks(spark, odd_data, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_ROWS", 20)
    expected = run_sql(odd_data, search_sql.PROBE_MATCHES)
    assert_same_rows(search.probe_retrieval(spark, odd_data), expected)


def test_oversized_cells_are_split_recursively(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 24))
    clustered_vectors = centroids[rng.integers(30, size=1_000)] + 0.4 * rng.normal(
        size=(1_000, 24)
    )
    near_duplicates = centroids[0] + rng.uniform(0, 0.01, (500, 1)) * rng.normal(
        size=(500, 24)
    )
    embeddings = np.vstack([clustered_vectors, near_duplicates]).astype(np.float32)
    keys = [str(i) for i in range(len(embeddings))]
    tickets_df = make_tickets_df(spark, keys, embeddings)

    index = TicketIndex.build(tickets_df, max_cell_rows=30)
    assert index.tree.levels > 1
    assert (
        max(size for _, size in index.members.groupBy("cell").count().collect()) <= 30
    )
    monkeypatch.setattr(matching, "BLOCK_ROWS", 100)
    assert_neighbour_quality(index.neighbours(tickets_df), keys, embeddings)


@pytest.fixture
def pairs(monkeypatch):
    """Record the number of vector pairs that each search compares."""
    pair_counts = []
    original_within_cells = matching.Matcher.within_cells

    def spy_within_cells(matcher, queries, targets):
        query_counts, target_counts = (
            dict(df.groupBy("cell").count().collect()) for df in (queries, targets)
        )
        pair_counts.append(
            sum(
                count * target_counts.get(cell, 0)
                for cell, count in query_counts.items()
            )
        )
        return original_within_cells(matcher, queries, targets)

    monkeypatch.setattr(matching.Matcher, "within_cells", spy_within_cells)
    return pair_counts


def test_nprobe_increases_for_unclustered_vectors_without_brute_force(spark, pairs):
    embeddings = np.random.default_rng(3).normal(size=(3_000, 48)).astype(np.float32)
    keys = [str(i) for i in range(len(embeddings))]
    tickets_df = make_tickets_df(spark, keys, embeddings)
    uncalibrated_index = TicketIndex.build(tickets_df)
    with pytest.raises(ValueError, match="Raise max_reach"):
        replace(uncalibrated_index, max_reach=INITIAL_NPROBE).calibrated()
    index = uncalibrated_index.calibrated()
    assert index.reach > INITIAL_NPROBE
    pairs.clear()
    assert_neighbour_quality(index.neighbours(tickets_df), keys, embeddings)
    assert sum(pairs) < len(embeddings) ** 2 / 2


@pytest.mark.parametrize(
    "others", [["a", "b"], []], ids=["two other keys", "no other key"]
)
def test_neighbour_search_handles_key_skew(spark, others, pairs):
    embeddings = np.random.default_rng(4).normal(size=(400, 8)).astype(np.float32)
    keys = others + ["hot"] * (len(embeddings) - len(others))
    tickets_df = make_tickets_df(spark, keys, embeddings)
    index = replace(TicketIndex.build(tickets_df), reach=2, max_reach=4)
    assert_neighbour_quality(index.neighbours(tickets_df), keys, embeddings)
    assert sum(pairs) < len(embeddings) ** 2 / 4


@pytest.mark.parametrize(
    "max_reach, tolerance, least_share",
    [(MAX_NPROBE, 0.02, 0.9), (INITIAL_NPROBE, 1e-6, 1)],
    ids=["reach grows", "exact beyond max_reach"],
)
def test_search_meets_recall_target_with_many_cells(
    spark, max_reach, tolerance, least_share
):
    vectors = np.random.default_rng(5).normal(size=(12_250, 48)).astype(np.float32)
    queries, embeddings = np.split(vectors, [250])
    index = TicketIndex.build(
        make_tickets_df(spark, map(str, range(len(embeddings))), embeddings)
    )
    assert (
        index.tree.pivots.count() > MAX_NPROBE
        and len(queries) > neighbours.CALIBRATION_QUERIES
    )
    schema = "probe_id long, embedding array<float>"
    queries_df = spark.createDataFrame(list(enumerate(queries.tolist())), schema)

    rows = replace(index, max_reach=max_reach).search(queries_df).collect()
    expected_ranks = [
        (probe_id, rank) for probe_id in range(len(queries)) for rank in (1, 2, 3)
    ]
    assert sorted((row.probe_id, row.rank) for row in rows) == expected_ranks
    thresholds = (
        np.sort(normalize_rows(queries) @ normalize_rows(embeddings).T)[:, -3]
        - tolerance
    )
    hits = sum(row.similarity >= thresholds[row.probe_id] for row in rows)
    assert hits >= least_share * len(expected_ranks)


def test_hot_keys_filling_all_probed_cells_get_exact_neighbours(spark):
    # Two singleton keys are inside cluster "a", "b" is next to "a", and "c" is next to the rest.
    keys = [
        "stray 1",
        "stray 2",
        *"a" * 400,
        *"b" * 400,
        *"c" * 400,
        *map(str, range(3_000)),
    ]
    axes = np.eye(16)
    centroids = [axes[0], axes[0] + axes[1], axes[2], axes[2] + axes[3]]
    noise = 0.05 * np.random.default_rng(6).normal(size=(len(keys), 16))
    embeddings = (np.repeat(centroids, [402, 400, 400, 3_000], axis=0) + noise).astype(
        np.float32
    )
    tickets_df = make_tickets_df(spark, keys, embeddings)
    rows = to_row_tuples(
        replace(TicketIndex.build(tickets_df), reach=2, max_reach=4).neighbours(
            tickets_df
        )
    )

    vector_keys = np.array(keys)
    vectors = normalize_rows(embeddings.astype(float))
    mismatches = 0
    for key in "abc":
        exact_scores = -np.sort(
            -vectors[vector_keys == key] @ vectors[vector_keys != key].T
        )
        for rank in (1, 2, 3):
            actual_scores = sorted(row[-1] for row in rows if row[:2] == (key, rank))
            mismatches += np.sum(
                np.abs(actual_scores - np.sort(exact_scores[:, rank - 1])) > 1e-6
            )
    singleton_matches = sum(
        row[0] == "a" and row[2].startswith("stray") for row in rows
    )
    assert (singleton_matches, mismatches) == (800, 0)
