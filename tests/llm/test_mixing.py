"""Tests that source mixing is deterministic and meets its targets via exponential tilting."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    document,
    make_documents_df,
    make_edge_case_rows,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows
from ticketloom.llm import queries, queries_sql
from ticketloom.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights

SOURCES = ["hot", "hot", "hot", "grows", None, "hot", "hot", "unlisted"]


def get_source(doc_id):
    return "tiny" if doc_id < 5 else SOURCES[doc_id % len(SOURCES)]


@pytest.fixture(scope="module")
def inputs(spark):
    rng = random.Random(4)
    rows = [
        document(doc_id, "x", get_source(doc_id))
        | {"n_chars": int(rng.lognormvariate(4, 1.2))}
        for doc_id in range(3_000)
    ]
    weights = {
        "source": ["hot", "grows", None, "tiny", "absent"],
        "weight": [2, 3, 2, 5, 9],
    }
    return make_documents_df(spark, rows), spark.createDataFrame(pa.table(weights))


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(inputs, many_tasks):
    rows_by_source = defaultdict(list)
    for row in plan_mix(*inputs, size=F.col("n_chars"), share=0.7).collect():
        rows_by_source[get_source(row.doc_id)].append(row)
    targets = {source: rows[0].target for source, rows in rows_by_source.items()}
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(0.7 * sum(source_sizes.values()))
    assert (targets["tiny"], targets["unlisted"]) == (3 * source_sizes["tiny"], 0)
    assert targets["hot"] == targets[None] == pytest.approx(targets["grows"] * 2 / 3)

    for source, rows in rows_by_source.items():
        expected_size, sampled_size = (
            sum(row.size * row[name] for row in rows) for name in ("rate", "copies")
        )
        assert expected_size == pytest.approx(targets[source], abs=0.5)
        assert (
            abs(sampled_size - targets[source]) <= max(row.size for row in rows) / 2 + 1
        )
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in rows)
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_plan_is_independent_of_partitioning(inputs):
    documents_df, weights_df = inputs
    partitionings = (documents_df, documents_df.repartition(5, "n_chars"))
    original_plan, repartitioned_plan = (
        plan_mix(df, weights_df, size=F.col("n_chars")).collect()
        for df in partitionings
    )
    assert sorted(original_plan) == sorted(repartitioned_plan)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark, many_tasks):
    sources = ["B", "a", "a10", "a2", "é", "￿", "😀", None]
    documents_df = make_documents_df(
        spark, [document(1, "x", source) for source in sources[::-1] * 2]
    )
    weights = dict(assign_cyclic_weights(documents_df, [5, 2, 1]).collect())
    assert [weights[source] for source in sources] == [5, 2, 1, 5, 2, 1, 5, 2]


def test_query_targets_match_reference_sql(spark, small_data):
    mix = queries.mixed_sources(spark, small_data).toArrow()
    targets = mix.select(["doc_id", "size", "source_size", "target"])
    assert_same_rows(targets, run_sql(small_data, queries_sql.MIX_TARGETS))
    source_stats = mix.group_by(["source_size", "target"]).aggregate(
        [("taken", "sum"), ("size", "max")]
    )
    for stats in source_stats.to_pylist():
        assert abs(stats["taken_sum"] - stats["target"]) <= stats["size_max"] / 2 + 1


def test_edge_cases_are_resampled_according_to_plan(odd, empty):
    plan_df = queries.plan_source_mix(odd)
    rows = plan_df.collect()
    expected_sizes = [
        (row["doc_id"], len(split_words(row["text"]))) for row in make_edge_case_rows()
    ]
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(expected_sizes)
    assert all(row.copies == 1 for row in rows if row.size == 0)
    mixed_df = apply_mix(odd, plan_df)
    assert mixed_df.dtypes == odd.dtypes
    planned_counts = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts
    assert apply_mix(empty, queries.plan_source_mix(empty)).collect() == []
