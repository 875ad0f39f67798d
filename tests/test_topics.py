"""Tests for topic models."""

import json
import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    collected_bytes,
    newest,
    purity_gain,
    to_row_tuples,
    run_sql,
    versions,
)
from ticketloom.functions.mixtures import digamma, infer_topic_mixtures
from ticketloom.functions.vectors import SparseRows
from ticketloom.operators import topics
from ticketloom.operators.batch_sums import sum_over_batches
from ticketloom.plans.common_sql import CORPUS, FEED, query
from ticketloom.plans.topics import model_topics, tag_feed_topics, ticket_topics
from ticketloom.plans.topics_sql import TOPIC_VOCABULARY


def test_digamma_matches_log_gamma_derivative():
    points = np.array([0.04, 0.5, 1.0, 7.0, 5_000.0])
    expected = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 2e-5)
        for x in points
    ]
    assert digamma(points) == pytest.approx(expected, abs=1e-5)


def make_documents_df(spark, texts):
    return spark.createDataFrame(pa.table({"tokens": texts}))


def test_recovers_synthetic_topics_and_shares(spark):
    rng = random.Random(1)
    texts = [
        rng.choices(vocab, k=6) for vocab in ("abcde", "vwxyz") for _ in range(500)
    ]
    texts += [list("aabcde")] * 1_000 + [[], ["typo"]]
    documents_df = make_documents_df(spark, texts)
    fit = topics.fit_topics(documents_df, topics=2, vocabulary_size=100)

    terms = defaultdict(str)
    for topic, _, term, _ in sorted(
        to_row_tuples(fit.model.top_terms(5)), key=lambda row: row[2]
    ):
        terms[topic] += term
    # With a prior of 1/2, a six-token document assigns a weight of 6.5 / 7 to its true topic.
    major_share = 0.75 * 6.5 / 7 + 0.25 * 0.5 / 7
    shares = {terms[topic]: share for topic, share in enumerate(fit.shares)}
    assert shares == pytest.approx(
        {"abcde": major_share, "vwxyz": 1 - major_share}, abs=0.001
    )
    untagged = [
        row for row in to_row_tuples(fit.model.tag(documents_df)) if row[2] is None
    ]
    assert sorted(untagged) == [
        ((), 0, None, None, None),
        (("typo",), 0, None, None, None),
    ]


def test_every_iteration_sums_all_tokens(spark, monkeypatch):
    rng, sums = random.Random(2), []

    def spy_sum_over_batches(*args):
        sums.append(sum_over_batches(*args))
        return sums[-1]

    monkeypatch.setattr(topics, "sum_over_batches", spy_sum_over_batches)
    texts = [sorted(rng.sample(string.ascii_letters, 4)) for _ in range(6_000)] + [
        ["a"]
    ] * 500
    assert len(set(map(tuple, texts))) > 5_000
    topics.fit_topics(
        make_documents_df(spark, texts), topics=3, vocabulary_size=100, iterations=4
    )
    assert [counts.sum() for counts in sums[:4]] == pytest.approx([24_500] * 4)


def test_iteration_collects_one_count_matrix_regardless_of_task_count(spark):
    rng = random.Random(4)
    documents_df = make_documents_df(
        spark, [rng.sample(string.ascii_letters, 4) for _ in range(6_000)]
    )
    with collected_bytes(documents_df) as sizes:
        fit = topics.fit_topics(
            documents_df, topics=3, vocabulary_size=100, iterations=2
        )
    assert sizes == [fit.model.term_counts.nbytes] * 2 + [fit.shares.nbytes]


def test_partial_sums_are_added_in_partition_order(spark):
    values = np.random.default_rng(5).normal(size=(12, 100)) ** 9
    ids_df = spark.range(12, numPartitions=12)
    total = sum_over_batches(ids_df, 12, lambda batch: values[batch["id"][0].as_py()])
    assert total.tolist() == sum(values).tolist()


def test_mixture_converges_and_is_independent_of_batch():
    rng = np.random.default_rng(3)
    term_weights = rng.random((30, 5)) ** 4
    columns = rng.integers(30, size=(8, 6))
    counts = rng.integers(1, 40, size=(8, 6)).astype(float)
    batch_mixtures, _ = infer_topic_mixtures(
        SparseRows(np.arange(48) // 6, columns.ravel(), counts.ravel(), 8),
        term_weights,
        0.2,
    )
    for mixture, term_ids, term_counts in zip(batch_mixtures, columns, counts):
        assert infer_topic_mixtures(
            SparseRows(np.zeros(6, int), term_ids, term_counts, 1), term_weights, 0.2
        )[0][0] == pytest.approx(mixture)
        topic_scores = (
            np.exp(digamma(mixture * (term_counts.sum() + 1))) * term_weights[term_ids]
        )
        updated = 0.2 + (term_counts / topic_scores.sum(axis=1)) @ topic_scores
        assert updated / updated.sum() == pytest.approx(mixture, abs=1e-4)


def test_topic_table_and_summary(spark, medium_data, workspace):
    rows = sorted(model_topics(spark, medium_data, workspace).collect())
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(15) for rank in range(10)
    ]
    weights = np.array([row.weight for row in rows]).reshape(15, 10)
    assert (
        weights.min() > 0
        and (np.diff(weights) <= 0).all()
        and weights.sum(axis=1).max() <= 1
    )
    assert sum(row.share for row in rows[::10]) == pytest.approx(1)
    terms = {row.term for row in rows}
    assert len(terms) >= 30
    assert terms <= {
        row[0] for row in to_row_tuples(run_sql(medium_data, TOPIC_VOCABULARY))
    }

    summary = json.loads((newest(workspace, "topics") / "summary.json").read_text())
    shares = [topic["share"] for topic in summary["topics"]]
    assert shares == sorted((row.share for row in rows[::10]), reverse=True)


def test_missing_preprocessed_table_raises_descriptive_error(
    spark, small_data, tmp_path
):
    with pytest.raises(FileNotFoundError, match="preprocess_tickets"):
        model_topics(spark, small_data, table=f"{tmp_path}/absent.parquet")


def test_dominant_topics_align_with_withheld_labels(spark, medium_data, workspace):
    corpus = to_row_tuples(
        run_sql(medium_data, query(CORPUS, " SELECT unique_key, tokens FROM corpus"))
    )
    doc_freq = Counter(token for _, tokens in corpus for token in set(tokens))
    expected = Counter(
        (key, sum(doc_freq[token] >= 10 for token in tokens)) for key, tokens in corpus
    )

    rows = ticket_topics(spark, medium_data, workspace).collect()
    tagged = [row for row in rows if row.topic_id is not None]
    assert Counter((row.unique_key, row.known_tokens) for row in rows) == expected
    assert tagged == [row for row in rows if row.known_tokens]
    assert all(
        0 <= row.topic_id < 25 and 0.04 <= row.topic_weight <= 1 for row in tagged
    )
    assert purity_gain([(row.topic_id, row.label) for row in tagged]) >= 2

    feed = dict(
        to_row_tuples(
            run_sql(medium_data, query(FEED, " SELECT unique_key, tokens FROM feed"))
        )
    )
    feed_rows = (
        tag_feed_topics(spark, medium_data, workspace)
        .dropna(subset="unique_key")
        .collect()
    )
    assert versions(workspace) == {"topic_model": 1}
    assert all(
        row.known_tokens == sum(doc_freq[t] >= 10 for t in feed[row.unique_key])
        for row in feed_rows
    )
    assert all(
        row[3:] == (None, None, None) for row in feed_rows if not row.known_tokens
    )
    feed_rows = [row for row in feed_rows if row.known_tokens]
    assert all(
        np.argmax(row.mixture) == row.topic_id and len(row.topic_terms) == 10
        for row in feed_rows
    )
    assert np.sum([row.mixture for row in feed_rows], axis=1) == pytest.approx(1)
    assert (
        np.mean(
            [bool({*row.topic_terms} & {*feed[row.unique_key]}) for row in feed_rows]
        )
        >= 0.5
    )
    assert purity_gain([(row.topic_id, row.label) for row in feed_rows]) >= 1.5
