"""End-to-end batch pipeline, from raw sources to published summaries."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans.classification import ensure_classifier
from ticketloom.plans.discovery import ensure_latent_issues, ensure_sentence_clusters
from ticketloom.plans.geography import ensure_borough_profiles
from ticketloom.plans.ingest import ensure_tickets
from ticketloom.plans.preprocess import ensure_preprocessed
from ticketloom.plans.regression import ensure_regressor
from ticketloom.project import Project

PHASES = {
    "ingest_tickets": ensure_tickets,
    "preprocess_tickets": ensure_preprocessed,
    "train_category_classifier": ensure_classifier,
    "train_resolution_regressor": ensure_regressor,
    "discover_latent_issues": ensure_latent_issues,
    "borough_profiles": ensure_borough_profiles,
    "cluster_sentence_vectors": ensure_sentence_clusters,
}

_REPORT_SCHEMA = pa.schema(
    {
        "phase": pa.string(),
        "position": pa.int32(),
        "rows_used": pa.int64(),
        "test_rows": pa.int64(),
    }
)


def run_all_phases(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    only: str | None = None,
) -> DataFrame:
    """Run all batch phases in order, or the one named by `only`, and report row counts per phase.

    Each phase reads the upstream outputs and rebuilds only those of its own outputs that are
    missing, corrupt or stale, so rerunning the pipeline resumes an interrupted run.
    """
    if only is not None and only not in PHASES:
        raise ValueError(
            f"There is no phase {only}. The phases are {', '.join(PHASES)}."
        )
    project = Project(spark, data_dir, workspace)
    report = []
    for position, (phase, run_phase) in enumerate(PHASES.items(), start=1):
        if only in (None, phase):
            metadata = run_phase(project).facts
            values = (phase, position, metadata["rows"], metadata.get("test_rows"))
            report.append(dict(zip(_REPORT_SCHEMA.names, values)))
    return spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))
