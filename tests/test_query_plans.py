"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from ticketloom.plans import (
    audit,
    clusters,
    discovery,
    features,
    geography,
    labels,
    preprocess,
    resolution,
)
from ticketloom.project import Project


@pytest.fixture
def plan_of(spark, small_data, workspace, capsys):
    def explain_job(job):
        job(spark, small_data, workspace).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        audit.score_tickets,
        clusters.assign_clusters,
        features.tfidf_hashed,
        features.tfidf_terms,
        geography.assign_districts,
        resolution.resolution_hours,
    ],
    ids=lambda job: job.__name__,
)
def test_per_ticket_jobs_avoid_shuffles_and_row_wise_python_udfs(plan_of, job):
    assert not re.search(
        r"\bExchange|Cartesian|NestedLoop|BatchEvalPython", plan_of(job)
    )


def test_reports_prune_unused_columns(plan_of):
    columns = set(
        re.findall(r"ReadSchema: struct<(.*)>", plan_of(labels.top_raw_labels))
    )
    assert columns == {"problem:string", "complaint_type:string"}


def test_tokenisation_runs_once_in_the_jvm(plan_of):
    plan = plan_of(preprocess.top_tokens)
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(clusters.cluster_top_terms)
    )


def test_issue_discovery_aggregates_once_and_avoids_per_ticket_vector_transfer(
    plan_of, monkeypatch
):
    original_corpus, corpus_reads = Project.corpus, []
    monkeypatch.setattr(
        Project,
        "corpus",
        lambda *a, **k: corpus_reads.append(1) or original_corpus(*a, **k),
    )
    plan = plan_of(discovery.discover_latent_issues)
    # The corpus is read once to aggregate it and once to assign each ticket its text's cluster.
    assert len(corpus_reads) == 2 and not re.search(r"Python|\bExchange", plan)
    plan = plan_of(discovery.place_feed_in_issues)
    assert len(corpus_reads) == 2 and len(re.findall(r"\) ArrowEvalPython", plan)) == 1
