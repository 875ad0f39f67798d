"""Tests for labels, tokenization and term statistics. The malformed texts are synthetic."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF

from tests.support import to_row_tuples, setting
from ticketloom.operators.joins import BROADCAST_SETTING
from ticketloom.operators.labels import with_label
from ticketloom.operators.lift import top_terms_by_lift
from ticketloom.operators.tfidf import bucket_counts, term_counts, with_tfidf
from ticketloom.operators.tokens import (
    Tokenizer,
    english_lexicon,
    find_missing_lemmas,
    audit_tokenization,
)
from ticketloom.sources.tables import SCHEMAS


def texts(spark, *values):
    return spark.createDataFrame(
        [(value,) for value in values], "problem_detail string"
    )


@pytest.fixture
def lexicon(spark):
    entries = [
        ("the", True, None),
        ("street", True, None),
        ("was", True, "be"),
        ("streets", False, "street"),
        ("ads", False, "ad"),
        ("mice", False, "mouse"),
        ("mouse", False, "rodent"),
        ("wall", False, None),
    ]
    return spark.createDataFrame(entries, SCHEMAS["lexicon"])


@pytest.mark.parametrize(
    ("max_inline_words", "limit"),
    [(100, 0), (0, 10**6), (0, 0)],
    ids=["inline", "broadcast", "joined"],
)
def test_tokenizer_filters_and_lemmatizes_tokens(
    spark, lexicon, max_inline_words, limit
):
    expected = {
        None: (),
        "": (),
        "?! 12 to THE street was": (),
        "Streets, ads & wall wall": ("street", "ad", "wall", "wall"),
        "MICE🐭mouse": ("mouse", "rodent"),
        "doesn't façade abc1de": ("doesn", "ade", "abc"),
        "leak " * 5_000 + "end": ("leak",) * 5_000 + ("end",),
    }
    with setting(spark, BROADCAST_SETTING, limit):
        tokenizer = Tokenizer(lexicon, max_inline_words=max_inline_words)
    rows = to_row_tuples(tokenizer.transform(texts(spark, *expected, *expected)))
    assert dict(rows) == expected
    assert len(rows) == 2 * len(expected)


def test_tokenizer_works_in_pipeline_with_default_lexicon(spark):
    stages = [
        Tokenizer(english_lexicon(spark, ["avenue"])),
        HashingTF(inputCol="tokens"),
    ]
    df = texts(spark, "There is noise on the avenue")
    assert Pipeline(stages=stages).fit(df).transform(df).first().tokens == ["noise"]


def test_with_label_maps_known_problems_and_trims_unmatched(spark):
    expected = {
        "\xa0NO warmth\t\n": "Cold",
        " Odd  One ": "Odd  One",
        "ODD": "ODD",
        " ": "",
    }
    problems_df = spark.createDataFrame(
        [(p,) for p in [*expected, None]], "problem string"
    )
    label_map_df = spark.createDataFrame([("no warmth", "Cold")], SCHEMAS["label_map"])
    assert dict(to_row_tuples(with_label(problems_df, label_map_df))) == expected | {
        None: None
    }


def test_suggests_missing_lemmas_for_plurals(spark, lexicon):
    df = texts(spark, "box box boxes alley alley alleys glass glas glas news streets")
    suggestions = to_row_tuples(
        find_missing_lemmas(audit_tokenization(df, lexicon), min_occurrences=2)
    )
    assert sorted(suggestions) == [("alleys", "alley", 1, 2), ("boxes", "box", 1, 2)]


def test_buckets_are_standard_murmur_hashes(spark):
    df = spark.createDataFrame([(["noise", "noise"],)], "tokens array<string>")
    assert to_row_tuples(bucket_counts(df, 16_384)) == [(0, 7582, 2)]
    assert to_row_tuples(bucket_counts(df, 4_096)) == [(0, 3486, 2)]


def test_tfidf_counts_duplicate_keys_separately_and_zeroes_rare_terms(spark):
    documents = [("k", ["b", "a", "b"]), ("k", ["b"]), ("m", ["c"]), ("n", [])]
    tickets_df = spark.createDataFrame(documents, "key string, tokens array<string>")
    counts_df = term_counts(tickets_df, "key")
    idf = math.log(4 / 3)
    assert sorted(to_row_tuples(with_tfidf(counts_df, "term", min_documents=2))) == [
        ("k", "a", 1, 1, 0.0),
        ("k", "b", 1, 2, pytest.approx(idf)),
        ("k", "b", 2, 2, pytest.approx(2 * idf)),
        ("m", "c", 1, 1, 0.0),
    ]


def test_lift_counts_null_group_tokens_and_treats_equal_ratios_as_ties(spark):
    rows = [
        ("north", ["b"] * 3 + ["a"] * 6 + ["own"] * 2 + ["rare"]),
        (None, ["b"] * 4 + ["a"] * 8),
    ]
    tickets_df = spark.createDataFrame(rows, "area string, tokens array<string>")
    assert sorted(
        to_row_tuples(top_terms_by_lift(tickets_df, "area", min_occurrences=2, limit=5))
    ) == [
        ("north", 1, "own", 2, 2.0),
        ("north", 2, "a", 6, pytest.approx(6 / 7)),
        ("north", 3, "b", 3, pytest.approx(6 / 7)),
    ]
