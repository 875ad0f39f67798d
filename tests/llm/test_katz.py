"""Tests that the partitioned Katz backoff model matches a normalized, recursive reference model."""

import json
import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    document,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import read
from ticketloom.llm import ngrams, parcels, queries
from ticketloom.llm.discounts import (
    MIN_DISCOUNT,
    FIXED_POINT_SCALE,
    good_turing_discounts,
)
from ticketloom.llm.katz import KatzModel, fit_and_score, fit_katz
from ticketloom.llm.ngrams import assign_ngram_shards

BEGIN, END = "<begin> ", "<end> "


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = [good_turing_discounts(counts) for counts in counts_of_counts]
        self.total = {context: counts.total() for context, counts in self.after.items()}
        self.weight = cache(self.weight)

    def steps(self, text):
        tokens = [BEGIN, *split_words(text), END]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i]

    def probability(self, context, word):
        if count := self.after[context][word]:
            return (
                count - self.discounts[len(context)][min(count, 6)] / FIXED_POINT_SCALE
            ) / self.total[context]
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        return self.weight(context) * backoff_prob

    def weight(self, context):
        seen = self.after[context]
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen)
            if context
            else 0
        )
        return (1 - math.fsum(self.probability(context, word) for word in seen)) / (
            1 - lower_order_mass
        )

    def row(self, text):
        text_ngrams = list(self.steps(text))
        unigram_counts = self.after[()]
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        return {
            "n_tokens": len(text_ngrams),
            "n_known": sum(word in unigram_counts for _, word in text_ngrams),
            "base_score": sum(
                math.log10((unigram_counts[word] + 0.5) / smoothed_total)
                for _, word in text_ngrams
            ),
            "score": sum(math.log10(self.probability(*ngram)) for ngram in text_ngrams),
            "train_tokens": unigram_counts.total(),
        }


def assert_scores(result_df, reference, rows):
    def sort_by_id_and_score(pairs):
        return sorted(pairs, key=lambda pair: (str(pair[0]), pair[1]["score"]))

    expected = sort_by_id_and_score(
        (row["doc_id"], reference.row(row["text"])) for row in rows
    )
    actual = sort_by_id_and_score(
        (row.doc_id, row.asDict()) for row in result_df.collect()
    )
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    for (_, actual_row), (_, expected_row) in zip(actual, expected):
        assert {name: actual_row[name] for name in expected_row} == pytest.approx(
            expected_row, rel=1e-6
        )


def test_discounts_match_good_turing_and_reserve_singleton_mass():
    n = [0, 10_000, 3_000, 1_400, 800, 520, 370]
    discounts = good_turing_discounts(n)
    cutoff_correction = 6 * n[6] / n[1]
    for r in range(1, 6):
        ratio = ((r + 1) * n[r + 1] / n[r] / r - cutoff_correction) / (
            1 - cutoff_correction
        )
        assert 1 - discounts[r] / FIXED_POINT_SCALE / r == pytest.approx(
            ratio, abs=1e-4
        )
    assert sum(
        n[r] * discounts[r] / FIXED_POINT_SCALE for r in range(6)
    ) == pytest.approx(n[1], rel=1e-4)
    assert good_turing_discounts([0, 3, 0, 0, 0, 0, 9]) == [0] + [MIN_DISCOUNT] * 6


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_model_matches_reference(spark, tmp_path, order):
    rows = [
        document(seed, generate_text(seed % 170, seed % 50, vocabulary=300))
        for seed in range(200)
    ]
    is_training = F.col("doc_id") % 4 > 0
    result_df = fit_and_score(
        make_documents_df(spark, rows),
        is_training,
        f"{tmp_path}/m",
        order=order,
        block_tokens=500,
    )
    reference = ReferenceKatzModel(
        [row["text"] for row in rows if row["doc_id"] % 4], order
    )
    assert_scores(result_df, reference, rows)


def test_shuffle_count_is_independent_of_shard_count(spark, tmp_path, monkeypatch):
    rows = [
        document(seed, generate_text(seed, 400, vocabulary=3)) for seed in range(10)
    ]
    reference = ReferenceKatzModel([row["text"] for row in rows], 2)
    original_shuffle = parcels.in_all_tasks
    shuffle_keys = []

    def record_shuffle(df, key):
        shuffle_keys.append(key)
        return original_shuffle(df, key)

    def count_shards_and_shuffles(block_tokens):
        shuffle_keys.clear()
        model_dir = tmp_path / str(block_tokens)
        result_df = fit_and_score(
            make_documents_df(spark, rows),
            F.lit(True),
            str(model_dir),
            order=2,
            block_tokens=block_tokens,
        )
        assert_scores(result_df, reference, rows)
        return json.loads((model_dir / "model.json").read_text())["count"], len(
            shuffle_keys
        )

    monkeypatch.setattr(parcels, "in_all_tasks", record_shuffle)
    (baseline_shards, baseline_shuffles), (scaled_shards, scaled_shuffles) = map(
        count_shards_and_shuffles, (10_000, 1)
    )
    assert baseline_shards < 5_000 < scaled_shards
    assert scaled_shuffles == baseline_shuffles


@pytest.mark.parametrize("bits", [3, 20, 40])
@pytest.mark.parametrize("order", [1, 2, 4])
def test_ngrams_of_any_id_width_are_counted_without_argsort_and_looked_up(
    monkeypatch, bits, order
):
    rng = np.random.default_rng(bits)
    ids = np.append(rng.integers(2**bits, size=6), [0, 1, 2**bits - 2, 2**bits - 1])
    ngram_columns, lookup_columns = (
        list(rng.choice(ids, (order, size))) for size in (3_000, 500)
    )
    rows = list(zip(*ngram_columns))
    expected = sorted(Counter(rows).items())
    with monkeypatch.context() as patch:
        patch.delattr(np, "argsort")
        distinct_ngrams, inverse_indices = ngrams.distinct(ngram_columns)
        assert list(zip(*ngrams.counted(ngram_columns))) == [
            (*row, count) for row, count in expected
        ]
    assert list(zip(*distinct_ngrams)) == [row for row, _ in expected]
    assert [expected[i][0] for i in inverse_indices] == rows
    for size in (0, 5, len(expected)):
        sample_indices = rng.permutation(len(expected))[:size]
        index_by_ngram = {
            expected[row_index][0]: i for i, row_index in enumerate(sample_indices)
        }
        actual = ngrams.find_rows(
            [column[sample_indices] for column in distinct_ngrams], lookup_columns
        )
        assert actual.tolist() == [
            index_by_ngram.get(row, -1) for row in zip(*lookup_columns)
        ]


@pytest.mark.parametrize("size", [1, 7, 1_000])
def test_serialized_blocks_preserve_words_and_flush_when_full(size):
    # Synthetic input with unusual whitespace and invalid UTF-8 bytes.
    texts = [
        b"",
        b" \t",
        b" A\x0bb\x0c\r\nc ",
        b"\xff\x00 \x1c\x85\xc2\xa0 \xc3\x84",
        b"a",
    ] * 3
    block_iter = ngrams.iter_token_blocks(
        [(i, text, True) for i, text in enumerate(texts)], size
    )
    serialized = parcels.serialize_messages(0, enumerate(block_iter))
    blocks = [
        ngrams.TokenBlock(*columns)
        for _, columns in parcels.deserialize_messages(serialized)
    ]
    words = [
        word for block in blocks for word in block.words.take(block.tokens).tolist()
    ]
    assert words == [word for text in texts for word in (*text.lower().split(), b"")]
    assert all(block.lengths[:-1].sum() < size for block in blocks)
    assert all(block.lengths.sum() >= size for block in blocks[:-1])


def test_ngrams_with_hot_bigram_suffix_are_spread_across_shards():
    first_words = np.arange(1, 50_001)
    hot_suffix_shards, rare_suffix_shards = (
        assign_ngram_shards(
            [
                np.full_like(first_words, word),
                np.full_like(first_words, 2),
                first_words,
            ],
            50,
        )
        for word in (1, 9_999)
    )
    assert (
        np.bincount(hot_suffix_shards).max() < 1_200
        and len(set(rare_suffix_shards)) == 1
    )


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        [generate_text(seed, 30, vocabulary=40) for seed in range(60)], 3
    )
    words = list(reference.after[()])
    for context in [*list(reference.after)[:200], ("new", "words"), ("new", "lo")]:
        oov_mass = reference.probability(context, "new") * (len(words) + 1)
        assert sum(
            reference.probability(context, w) for w in words
        ) + oov_mass == pytest.approx(1)


def test_reloaded_model_scores_edge_cases(spark, odd, empty, tmp_path):
    fit_katz(
        odd.filter("doc_id IS NULL OR doc_id != 7"),
        f"{tmp_path}/m",
        block_tokens=20_000,
    )
    reference = ReferenceKatzModel(
        [row["text"] for row in make_edge_case_rows() if row["doc_id"] != 7], 3
    )
    loaded_model = KatzModel(spark, f"{tmp_path}/m")
    assert_scores(loaded_model.score(odd), reference, make_edge_case_rows())
    assert loaded_model.score(empty).collect() == []


def test_model_trained_on_empty_corpus_scores_zero(odd, empty, tmp_path):
    rows = fit_katz(empty, f"{tmp_path}/m").score(odd).collect()
    assert [(row.score, row.n_known) for row in rows] == [(0, 0)] * len(
        make_edge_case_rows()
    )


def test_query_excludes_holdout_documents_from_training(spark, small_data):
    rows = read(small_data, "documents").to_pylist()
    holdout_ids = {
        row["doc_id"] for row in rows if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1
    }
    result_df = queries.katz_scores(spark, small_data)
    reference = ReferenceKatzModel(
        [row["text"] for row in rows if row["doc_id"] not in holdout_ids], 3
    )
    assert_scores(result_df, reference, rows)
    assert {row.doc_id for row in result_df.filter("held_out").collect()} == holdout_ids
