"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    document,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import read
from ticketloom.llm import queries
from ticketloom.llm.components import connected_components
from ticketloom.llm.pigeonring import filter_by_chains, find_spanning_edges
from ticketloom.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash


def reference_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.uint64([xxh64_intdigest(shingle.encode(), 42) for shingle in shingles])
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    for left, a in fingerprints.items():
        for right, b in fingerprints.items():
            if ((a ^ b) % 2**64).bit_count() <= max_distance:
                yield left, right


def test_simhash_is_bitwise_majority_of_shingle_hashes():
    for text in [row["text"] or "" for row in make_edge_case_rows()] + [
        "a b",
        "a b c d",
        "a a a a a b",
    ]:
        assert simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_chain_filter_prunes_candidates_without_false_negatives():
    segment_masks = [0xFFFF << 16 * i for i in range(4)]
    for counts in np.ndindex(5, 5, 5, 5):
        diff_bits = np.uint64([sum((2**n - 1) << 16 * i for i, n in enumerate(counts))])
        any_passed = False
        for start in np.flatnonzero(np.array(counts) == 0):
            chains = np.bitwise_or.accumulate(
                np.roll(np.uint64(segment_masks), -start)
            )[:, None]
            passed = len(filter_by_chains(diff_bits, chains, np.array([0]))) == 1
            _, second, third, _ = np.roll(counts, -start)
            assert passed == (second <= 1 and second + third <= 2)
            any_passed |= passed
        assert any_passed or sum(counts) > 3


@pytest.mark.parametrize(
    "distance, max_bucket", [(3, 2_048), (3, 60), (0, 10), (6, 300)]
)
def test_spanning_edges_preserve_connected_components(
    spark, many_tasks, distance, max_bucket
):
    rng, values = random.Random(distance), set()
    for size, num_variable_bits in [(400, 24), *[(6, 8)] * 30]:
        center, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randrange(7))
            )
            values.add((center ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [*values, *values]})
    )
    edges = find_spanning_edges(fingerprints_df, distance, max_bucket).collect()
    expected = reference_connected_components(
        values, find_near_duplicate_pairs({value: value for value in values}, distance)
    )
    assert reference_connected_components(values, edges) == expected


def test_connected_components_on_long_paths_and_large_star(spark):
    rng = random.Random(2)
    path = rng.sample(range(1_000, 2_000), 150)
    edges = [*zip(path, path[1:]), *zip(range(60), range(1, 61)), (7, 7)]
    edges += [(5_000, leaf) for leaf in range(3_000, 4_000)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df, links_per_task=100).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_simhash_groups_query_matches_brute_force(spark, medium_data):
    rows = read(medium_data, "documents").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    ]
    assert sorted(queries.simhash_groups(spark, medium_data).collect()) == sorted(
        expected
    )


def test_find_near_duplicates_handles_edge_cases(odd, empty):
    groups = (
        find_near_duplicates(odd)
        .select("doc_id", "component_id", "group_size", "kept")
        .collect()
    )
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (6, 7, 8, -9, 10, None, 2**62)
    ]
    no_words = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    one_word = [(4, 4, 3, True), (5, 4, 3, False), (None, 4, 3, False)]
    assert Counter(groups) == Counter(
        [*singletons, *no_words, *one_word, *[(10, 10, 2, True)] * 2]
    )
    assert find_near_duplicates(empty).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents_df = make_documents_df(
        spark,
        [*make_edge_case_rows(), document(20, generate_text(8, 60_000) + " more")],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([1, 4, 6, 7, 8, -9, 10, 10, None, 2**62])
