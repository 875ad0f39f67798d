"""Tests for word vectors and the ticket vectors derived from them."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.sql import functions as F

from tests.support import to_row_tuples, run_sql, setting, versions
from ticketloom.functions.vectors import normalize_rows
from ticketloom.operators.joins import BROADCAST_SETTING
from ticketloom.operators.word_vectors import (
    SkipGramSettings,
    WordVectors,
    repartition_sentences,
    deduplicate_texts,
    fit_word_vectors,
)
from ticketloom.plans import words
from ticketloom.plans.common_sql import CORPUS, query


@pytest.fixture(scope="module")
def sentences(medium_data):
    sql = " SELECT unique_key, problem, tokens FROM corpus WHERE len(tokens) >= 2"
    return to_row_tuples(run_sql(medium_data, query(CORPUS, sql)))


@pytest.fixture(scope="module")
def learned(spark, medium_data):
    return {row.word: row for row in words.word_vectors(spark, medium_data).collect()}


def make_tokens_df(spark, documents):
    return spark.createDataFrame(
        [(list(tokens),) for tokens in documents], "tokens array<string>"
    )


def test_words_in_same_category_have_higher_cosine_similarity(sentences, learned):
    problem_counts = defaultdict(Counter)
    for _, problem, tokens in sentences:
        for token in tokens:
            problem_counts[token][problem] += 1
    counts = {
        word: freq.total() for word, freq in problem_counts.items() if freq.total() >= 5
    }
    assert {word: row.occurrences for word, row in learned.items()} == counts

    vectors = normalize_rows(np.array([row.vector for row in learned.values()]))
    labels = np.array(
        [str(problem_counts[word].most_common(1)[0][0]) for word in learned]
    )
    cosines = vectors @ vectors.T
    same_label = labels[:, None] == labels
    assert vectors.shape[1] == 100
    assert (
        cosines[same_label & ~np.eye(len(labels), dtype=bool)].mean()
        > cosines[~same_label].mean()
    )


def test_ticket_vectors_are_mean_of_word_vectors(
    spark, medium_data, sentences, learned
):
    expected = {}
    for key, _, tokens in sentences:
        known = [learned[token].vector for token in tokens if token in learned]
        expected[key] = (
            len(tokens),
            len(known),
            np.sum(known or [[0] * 100], axis=0) / len(tokens),
        )
    rows = to_row_tuples(words.ticket_word_vectors(spark, medium_data))
    assert len(rows) == len(sentences)
    for key, token_count, known, vector in rows:
        assert (token_count, known) == expected[key][:2]
        assert np.allclose(vector, expected[key][2])


def test_synonyms_are_nearest_neighbors(spark, medium_data, learned):
    vectors = dict(
        zip(learned, normalize_rows(np.array([row.vector for row in learned.values()])))
    )
    expected = []
    for probe in words.PROBE_WORDS:
        if probe not in vectors:
            expected.append((probe, 0, False, None))
            continue
        neighbors = sorted(
            set(vectors) - {probe}, key=lambda word: -vectors[word] @ vectors[probe]
        )
        expected += [
            (probe, rank, True, word) for rank, word in enumerate(neighbors[:5], 1)
        ]
    actual = to_row_tuples(words.word_synonyms(spark, medium_data))
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert ("zeppelin", 0, False, None, None) in actual


@pytest.mark.parametrize("limit", [10**6, 0], ids=["broadcast", "joined"])
def test_out_of_vocabulary_tokens_count_as_zero_vectors(spark, limit):
    vectors_df = spark.createDataFrame(
        [("a", [4.0, 0.0]), ("b", [0.0, 8.0])], ["word", "vector"]
    )
    with setting(spark, BROADCAST_SETTING, limit):
        embedded_df = WordVectors(vectors_df, size=2).embed(
            make_tokens_df(spark, ["aab?", "aab?", "?", ""])
        )
    expected = [(0, (0.0, 0.0))] * 2 + [(3, (2.0, 2.0))] * 2
    assert sorted(row[1:] for row in to_row_tuples(embedded_df)) == expected


def test_fit_applies_min_occurrences_and_rejects_oversized_model(spark, monkeypatch):
    tokens_df = make_tokens_df(
        spark, ["ab"] * 30 + ["cd"] * 20 + ["ax"] * 6 + ["yz"] * 5 + ["qr"] * 4
    )
    texts_df = deduplicate_texts(tokens_df).checkpoint()
    original_fit = Word2Vec.fit
    models = []
    monkeypatch.setattr(
        Word2Vec, "fit", lambda *args: models.append(original_fit(*args)) or models[0]
    )
    vectors = fit_word_vectors(texts_df, SkipGramSettings(vector_size=8)).collect()
    trained = {word: list(vector) for word, vector in models[0].getVectors().collect()}
    assert {row.word: row.vector for row in vectors} == trained and set(trained) == set(
        "abcdxyz"
    )
    with pytest.raises(ValueError, match="7 words need .* raise min_occurrences"):
        fit_word_vectors(texts_df, SkipGramSettings(vector_size=10**9))


def test_vectors_are_joined_to_counts_without_broadcast(spark):
    texts_df = deduplicate_texts(
        make_tokens_df(spark, ["ab"] * 7 + ["ac"] * 5)
    ).checkpoint()
    vectors_df = fit_word_vectors(texts_df, SkipGramSettings(vector_size=4))
    assert {row.word: row.occurrences for row in vectors_df.collect()} == {
        "a": 12,
        "b": 7,
        "c": 5,
    }
    assert "Broadcast" not in vectors_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("value", "bits"), [(float(np.float32(0.1)), 32), (0.1, 64), (1e300, 64)]
)
def test_vectors_are_collected_in_narrowest_lossless_type(
    spark, monkeypatch, value, bits
):
    vectors_df = spark.createDataFrame(
        [("a", [value, 1.0]), ("b", [0.5, 2.0])], ["word", "vector"]
    )
    to_arrow, tables = type(vectors_df).toArrow, []
    monkeypatch.setattr(
        type(vectors_df),
        "toArrow",
        lambda df: tables.append(to_arrow(df)) or tables[-1],
    )
    embedded_df = WordVectors(vectors_df, size=2).embed(make_tokens_df(spark, ["a"]))
    assert [table["vector"].type.value_type.bit_width for table in tables] == [bits]
    assert embedded_df.first().vector == [value, 1.0]


def test_changed_settings_are_applied_and_trigger_refit(spark, small_data, workspace):
    for size, expected_versions in ((4, 1), (4, 1), (6, 2)):
        settings = SkipGramSettings(vector_size=size, window=2, min_occurrences=30)
        rows = words.word_vectors(
            spark, small_data, workspace, settings=settings
        ).collect()
        assert {len(row.vector) for row in rows} == {size}
        assert min(row.occurrences for row in rows) >= 30
        assert versions(workspace)["word_vectors"] == expected_versions


def test_repartition_preserves_counts_and_is_balanced_and_deterministic(spark):
    copies = {("a", "b"): 3_001, ("c", "d"): 6, ("e", "f"): 1}
    rows = [(list(tokens), count) for tokens, count in copies.items()]
    texts_df = spark.createDataFrame(rows, "tokens array<string>, copies long")
    assignments, shuffled_assignments = (
        to_row_tuples(
            repartition_sentences(df, 4).select("tokens", F.spark_partition_id())
        )
        for df in (texts_df, texts_df.orderBy("copies").repartition(2))
    )
    assert assignments == shuffled_assignments
    assert Counter(tokens for tokens, _ in assignments) == copies
    hot_key_counts = Counter(
        partition for tokens, partition in assignments if tokens == ("a", "b")
    )
    assert sorted(hot_key_counts.values()) == [750, 750, 750, 751]
