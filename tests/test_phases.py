"""End-to-end tests for the batch pipeline: interruption, restart and recovery of lost outputs."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    get_manifest_path,
    newest,
    to_row_tuples,
    run_sql,
    versions,
)
from ticketloom.plans import regression
from ticketloom.plans.phases import run_all_phases
from ticketloom.plans.phases_sql import ROWS_PER_PHASE

SUMMARY_FIELDS = {
    "preprocess_report/summary": {
        "rows",
        "rows_without_tokens",
        "distinct_labels",
        "mean_tokens",
    },
    "classifier_report/summary": {"train_rows", "test_rows", "classes", "models"},
    "regressor_report/summary": {"train_rows", "test_rows", "models"},
    "latent_issues/summary": {"sweep", "best_k", "clusters", "widest_cluster"},
    "borough_profiles/summary": {"rows", "tickets_per_borough"},
    "borough_profiles/volumes": {"Corvale"},
    "borough_profiles/fingerprints": {"Corvale"},
    "sentence_clusters/summary": {"sweep", "best_k", "clusters"},
}


@pytest.fixture(scope="module")
def resumed(spark, small_data, tmp_path_factory):
    """Interrupt a run in phase 4, restart it and return its workspace, report and version counts."""

    def interrupt(*_):
        raise InterruptedError

    workspace = str(tmp_path_factory.mktemp("phases"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(regression, "_errors_by_label", interrupt)
        run_all_phases(spark, small_data, workspace)
    return workspace, run_all_phases(spark, small_data, workspace), versions(workspace)


def test_restart_rebuilds_only_incomplete_output(small_data, resumed):
    _, report_df, version_counts = resumed
    assert_same_rows(report_df, run_sql(small_data, ROWS_PER_PHASE))
    assert {name for name, count in version_counts.items() if count > 1} == {
        "regressor_report"
    }


@pytest.mark.parametrize("document", SUMMARY_FIELDS)
def test_summaries_are_published(resumed, document):
    output, name = document.split("/")
    content = json.loads((newest(resumed[0], output) / f"{name}.json").read_text())
    assert SUMMARY_FIELDS[document] <= set(content)


def test_rerun_rebuilds_only_missing_and_downstream_outputs(spark, small_data, resumed):
    workspace, report_df, _ = resumed
    versions_before = versions(workspace)
    assert_same_rows(run_all_phases(spark, small_data, workspace), report_df)
    assert versions(workspace) == versions_before

    for output in ("regressor_v1", "word_sweep"):
        get_manifest_path(newest(workspace, output)).unlink()
    assert_same_rows(run_all_phases(spark, small_data, workspace), report_df)
    rebuilt = set(versions(workspace) - versions_before)
    sweep_and_downstream = {"word_sweep", "text_clusters", "latent_issues"}
    assert rebuilt == {"regressor_v1", "regressor_report", *sweep_and_downstream}


def test_single_phase(spark, small_data, workspace):
    [row] = to_row_tuples(
        run_all_phases(spark, small_data, workspace, only="borough_profiles")
    )
    assert row[:2] == ("borough_profiles", 6)
    assert set(versions(workspace)) == {"borough_profiles"}
    with pytest.raises(ValueError, match="ingest_tickets"):
        run_all_phases(spark, small_data, workspace, only="lunch")
