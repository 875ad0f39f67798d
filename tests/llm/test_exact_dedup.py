"""Tests for exact deduplication, covering bucket splits, hash collisions and incremental inserts."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    document,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows
from ticketloom.llm import exact_dedup, queries, queries_sql
from ticketloom.llm.exact_dedup import (
    KEY_BITS,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def reference_dedup_results(rows, existing_rows=()):
    ids_by_text = defaultdict(list)
    for row in [*existing_rows, *rows]:
        ids_by_text[lower_ascii(row["text"])].append(row["doc_id"])
    results = Counter()
    for row in rows:
        text = lower_ascii(row["text"])
        canonical_id = max(
            (doc_id for doc_id in ids_by_text[text] if doc_id is not None), default=None
        )
        digest = sha256(text.encode()).hexdigest()
        results[
            row["doc_id"],
            canonical_id,
            len(ids_by_text[text]),
            row["doc_id"] == canonical_id,
            digest,
        ] += 1
    return results


def collect_dedup_results(result_df):
    return Counter(result_df.drop("identity").collect())


def corpus(ids):
    return [
        document(doc_id, "Hot" if doc_id % 3 == 0 else generate_text(doc_id // 2, 8))
        for doc_id in ids
    ]


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, queries_sql.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(queries.exact_copy_groups(spark, medium_data), expected)


def test_insert_splits_buckets_and_rewrites_only_affected_ones(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return HashIndex(spark, str(tmp_path), bucket_bytes=2_500)

    inserted, depths = [], []
    for batch in (corpus(range(200)), corpus(range(150, 900)), [document(999, "HOT")]):
        assert collect_dedup_results(
            open_index().insert(make_documents_df(spark, batch))
        ) == reference_dedup_results(batch, inserted)
        inserted += batch
        buckets = {row.bucket: row for row in open_index().buckets().collect()}
        assert sum(2.0**-bucket.depth for bucket in buckets.values()) == 1
        depths.append(max(bucket.depth for bucket in buckets.values()))
    assert 0 < depths[0] < depths[1] == depths[2]
    assert min(Counter(bucket.generation for bucket in buckets.values()).values()) == 1

    monkeypatch.setattr(exact_dedup, "_owned_entries", lambda rows: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        open_index().insert(make_documents_df(spark, corpus(range(5))))
    entries = open_index().entries().collect()
    bucket_sizes = Counter()
    for entry in entries:
        assert entry.key >> KEY_BITS - buckets[entry.bucket].depth == entry.bucket
        bucket_sizes[entry.bucket] += entry.size + 1
    assert max(bucket_sizes.values()) <= 2_500
    assert sum(entry.group_size for entry in entries) == len(inserted)


def test_hash_collisions_are_resolved_by_chaining(spark):
    rows = corpus(range(400))
    index = HashIndex(spark, hash_text=lambda text: F.xxhash64(F.length(text) % 40))
    assert collect_dedup_results(
        index.insert(make_documents_df(spark, rows))
    ) == reference_dedup_results(rows)
    assert index.entries().agg(F.max("link")).first()[0] > 5


def test_find_exact_duplicates_handles_edge_cases(odd, empty):
    assert collect_dedup_results(find_exact_duplicates(odd)) == reference_dedup_results(
        make_edge_case_rows()
    )
    assert find_exact_duplicates(empty).collect() == []


def test_drop_exact_duplicates_keeps_one_row_per_group(odd):
    deduplicated_df = drop_exact_duplicates(odd)
    assert deduplicated_df.dtypes == odd.dtypes
    ids = Counter(row.doc_id for row in deduplicated_df.collect())
    assert ids == Counter([2, 3, 5, 6, 7, 8, -9, 10, 10, None, 2**62])
