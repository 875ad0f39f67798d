"""Tests for the quality classifier: training, full-text scoring and holdout label leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_edge_case_rows, get_physical_plan, generate_text
from tests.support import read
from ticketloom.llm import quality, queries
from ticketloom.llm.byte_network import ByteNetwork, NetworkSettings
from ticketloom.llm.quality import QualityClassifier, fit_quality_classifier


@pytest.fixture(scope="module")
def network():
    # Negative examples are synthetic: the positive texts with symbols inserted between words.
    positives = [generate_text(seed).encode() for seed in range(30)]
    network = ByteNetwork(NetworkSettings(steps=80))
    network.fit(
        positives, [text.replace(b" ", b"$$$ ") for text in positives], prior_odds=1
    )
    return network


@pytest.fixture
def training_sets(monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        quality.ByteNetwork,
        "fit",
        lambda _, *texts, prior_odds: fit_calls.append(texts),
    )
    return fit_calls


def test_gradients_match_finite_differences():
    network = ByteNetwork(NetworkSettings(chunk_bytes=24, filters=4))
    rng = np.random.default_rng(1)
    network.weights = {
        k: rng.normal(0, 0.3, v.shape) for k, v in network.weights.items()
    }
    chunks = rng.integers(0, 20, (6, 24))
    labels = np.array([1.0, 0.0, 1.0])
    loss, gradients = network.gradients(chunks, labels)
    for name, weights in network.weights.items():
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        loss_delta = network.gradients(chunks, labels)[0] - loss
        weights -= perturbation
        assert loss_delta == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        )


def test_corruption_at_any_offset_lowers_score(network):
    text = generate_text(99, 400).encode()
    corrupted_texts = [
        text[:i] + b"$$$ " + text[i + 4 :] for i in (0, 110, 126, 1_000, len(text) - 4)
    ]
    clean_score, *corrupted_scores = network.probabilities([text, *corrupted_texts])
    assert all(score < clean_score for score in corrupted_scores)


def test_scores_are_independent_of_batching(network):
    texts = [b"", b"a", generate_text(1, 3_000).encode(), b"ka$$$ lo$$$"]
    unbatched_scores = [network.probabilities([text])[0] for text in texts]
    assert network.probabilities(texts) == pytest.approx(unbatched_scores, abs=1e-6)


def test_holdout_recall_meets_per_class_thresholds(spark, medium_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read(medium_data, "labels").to_pylist()
    }
    rows = queries.quality_scores(spark, medium_data).collect()
    assert len(rows) == len(read(medium_data, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        holdout_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in holdout_rows]) >= min_recall


def test_holdout_labels_are_excluded_from_training(spark, small_data, training_sets):
    documents_df = spark.read.parquet(f"{small_data}/documents.parquet")
    documents_df = documents_df.withColumn(
        "text", F.format_string("%d %d", queries.holdout_fold(), "doc_id")
    )
    queries.train_quality_classifier(documents_df, small_data)
    assert {text[:1] for class_texts in training_sets[0] for text in class_texts} == {
        b"1",
        b"2",
        b"3",
        b"4",
    }


def test_training_sample_respects_per_class_limits(spark, small_data, training_sets):
    tables = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    fit_quality_classifier(*tables, texts_per_class=5, bytes_per_class=6_000)
    for class_texts in training_sets[0]:
        assert (
            0 < len(set(class_texts)) == len(class_texts) <= 5
            and sum(map(len, class_texts)) <= 6_000
        )


def test_edge_cases_are_scored_in_single_pass(network, odd):
    classifier = QualityClassifier(network)
    scores = [row.score for row in classifier.score(odd).collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    accepted_df = classifier.accepted(odd)
    assert accepted_df.dtypes == odd.dtypes
    assert accepted_df.count() == sum(score >= 0.3 for score in scores)
    assert get_physical_plan(accepted_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(accepted_df)


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, odd, empty):
    labels_df = spark.sql(
        "SELECT * FROM VALUES (1, 1), (4, 1), (5, NULL), (NULL, 0) t(doc_id, quality)"
    )
    scored_rows = fit_quality_classifier(odd, labels_df).score(odd).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [0.75] * len(make_edge_case_rows())
    )
    assert fit_quality_classifier(empty, labels_df).score(empty).collect() == []
