"""Tests that sampling is unbiased, even with duplicates, and ignores row order and partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import newest, to_row_tuples, run_sql
from ticketloom.operators import sampling
from ticketloom.operators.sampling import sample_exactly, sample_fraction
from ticketloom.plans.common_sql import CORPUS, query
from ticketloom.plans.samples import encoder_sample, stratified_sample, uniform_sample


@pytest.fixture
def rows(spark):
    """Return rows split equally between one hot key, keys repeated 20 times and unique keys."""
    row_id = F.col("id")
    key = (
        F.when(row_id < 3_000, 0)
        .when(row_id < 6_000, F.floor(row_id / 20))
        .otherwise(row_id)
    )
    kind = F.when(row_id < 3_000, "hot").when(row_id < 6_000, "repeated")
    return spark.range(9_000).select(key.alias("key"), kind.alias("kind"))


def assert_unbiased_sample(sample, population, fraction, *key_funcs):
    assert not Counter(sample) - Counter(population)
    for key_func in (lambda row: "all", *key_funcs):
        sample_counts = Counter(map(key_func, sample))
        for group, size in Counter(map(key_func, population)).items():
            assert (
                abs(sample_counts[group] - size * fraction)
                <= 5 * math.sqrt(size * fraction) + 3
            )


def query_corpus(data_dir, columns, condition):
    return to_row_tuples(
        run_sql(
            data_dir, query(CORPUS, f" SELECT {columns} FROM corpus WHERE {condition}")
        )
    )


@pytest.mark.parametrize(
    "draw",
    [lambda df: sample_fraction(df, 0.2, "key"), lambda df: sample_exactly(df, 1_800)],
    ids=["fraction", "exact"],
)
def test_sample_is_unbiased_and_independent_of_partitioning(rows, draw):
    sample = to_row_tuples(draw(rows))
    assert_unbiased_sample(sample, to_row_tuples(rows), 0.2, lambda row: row[1])
    assert Counter(
        to_row_tuples(draw(rows.orderBy(F.desc("key")).repartition(7)))
    ) == Counter(sample)


def test_shuffles_only_heavy_hitter_rows(rows, monkeypatch, capsys):
    monkeypatch.setattr(sampling, "HEAVY_SHARE", 0.05)
    assert sampling._find_heavy_hitters(
        rows.select(F.col("key").alias("_hash"))
    ).collect() == [(0,)]
    assert sample_fraction(rows, 0.2, "key").filter("key = 0").count() == 600
    sample_fraction(rows.filter("key > 0"), 0.2, "key").explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("size", "drawn"), [(0, 0), (1, 1), (4_321, 4_321), (10**6, 9_000)]
)
def test_exact_sample_has_expected_row_count(rows, size, drawn):
    assert sample_exactly(rows, size).count() == drawn


def test_strata_are_sampled_proportionally(rows):
    sample = to_row_tuples(sample_exactly(rows, 900, ["kind"]))
    assert Counter(kind for _, kind in sample) == {
        "hot": 300,
        "repeated": 300,
        None: 300,
    }


def test_rows_differing_only_in_null_position_are_distinct(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert set(to_row_tuples(sample_exactly(df, 1))) < set(to_row_tuples(df))


def test_stratified_sample(spark, odd_data, workspace):
    columns = (
        "unique_key, created_date, problem, problem_detail, borough, year(created_date)"
    )
    population = query_corpus(odd_data, columns, "problem IS NOT NULL")
    sample = to_row_tuples(stratified_sample(spark, odd_data, workspace))
    assert_unbiased_sample(
        sample,
        population,
        0.2,
        lambda row: row[2],
        lambda row: row[4],
        lambda row: row[5],
    )
    partition_path = (
        newest(workspace, "ticket_sample") / "ticket_sample.parquet" / "year=2021"
    )
    assert "resolution_description" in spark.read.parquet(str(partition_path)).columns


def test_uniform_sample(spark, odd_data):
    population = query_corpus(
        odd_data, "unique_key, created_date, label, tokens", "len(tokens) >= 2"
    )
    sample = to_row_tuples(uniform_sample(spark, odd_data))
    assert len(sample) == len(population) // 10
    assert_unbiased_sample(
        sample, population, 0.1, lambda row: row[2], lambda row: row[1] and row[1].year
    )


def test_encoder_sample(spark, odd_data):
    condition = "length(problem_detail) >= 3 AND label IS NOT NULL"
    population = query_corpus(odd_data, "unique_key, label, problem_detail", condition)
    label_counts = Counter(label for _, label, _ in population)
    top_labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))[
        :20
    ]
    sample = to_row_tuples(encoder_sample(spark, odd_data))
    sample_counts = Counter(label for _, label, _ in sample)
    assert not Counter(sample) - Counter(population)
    assert set(sample_counts) == set(top_labels)
    assert all(
        abs(10 * sample_counts[label] - label_counts[label]) <= 5
        for label in top_labels
    )
