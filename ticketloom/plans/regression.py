"""Resolution time regression models, evaluated against a per-category median baseline.

Both models predict ln(1 + hours) from text, agency, borough and creation time. v2 adds category.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.times import hours_from_log
from ticketloom.operators import metrics
from ticketloom.operators.durations import (
    MAX_PLAUSIBLE_HOURS,
    median_hours,
    with_median_hours,
)
from ticketloom.operators.examples import (
    held_out,
    regression_examples,
    timed_examples,
    get_train_split,
)
from ticketloom.operators.labels import get_top_labels
from ticketloom.operators.regressor import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    RegressionData,
    predict,
    predict_from_tables,
    regressor_to_tables,
)
from ticketloom.project import CORPUS_INPUTS, TEXT_INPUTS, Project
from ticketloom.session import run_concurrently
from ticketloom.sources.files import digest
from ticketloom.sources.models import CachedPipelineModel
from ticketloom.sources.workspace import Output

MODEL_CATEGORICAL_FEATURES = {
    "v1": CATEGORICAL_FEATURES,
    "v2": (*CATEGORICAL_FEATURES, "label"),
}

# Target reduction in MAE relative to the baseline, in percent.
TARGET_IMPROVEMENT_PCT = 10

_BASE_OUTPUT_COLUMNS = ("unique_key", "label", "resolution_hours")


class ResolutionModels:
    """A project's regression examples, medians and models, built on demand and cached."""

    def __init__(self, project: Project):
        self._project = project
        self._stamp = project.stamp(*CORPUS_INPUTS)
        self._folding = Lock()
        self.examples = self._table("regression_examples", lambda: _examples(project))

    def medians(self) -> DataFrame:
        """Return the training medians per label, with the overall median under a null label."""
        build_table = partial(
            median_hours, get_train_split(self.examples), "label", overall=True
        )
        return self._table("regression_medians", build_table)

    def model(self, version: str) -> CachedPipelineModel:
        """Return the cached model for `version` ('v1' or 'v2')."""

        def fit() -> PipelineModel:
            with self._folding:
                data = self._training_data
            return data.fit(MODEL_CATEGORICAL_FEATURES[version])

        return CachedPipelineModel(
            self._project.workspace, f"regressor_{version}", self._stamp, fit
        )

    def export(self, model: CachedPipelineModel) -> Output:
        """Export the model weights and training medians as tables."""

        def build(output: Output) -> None:
            tables = regressor_to_tables(self._project.spark, model.pipeline)
            medians = self.medians().select("label", "rows_used", "median_hours")
            output.write_tables({**tables, "medians": medians})

        return self._project.workspace.ensure(
            "regressor_export", digest(model.path), build
        )

    @cached_property
    def _training_data(self) -> RegressionData:
        train = get_train_split(self.examples)
        return RegressionData(
            train, "log_resolution_hours", MODEL_CATEGORICAL_FEATURES["v2"]
        )

    def _table(self, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        return self._project.workspace.ensure_table(name, self._stamp, rows).table(name)


def regression_split(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the resolution time dataset with an approximately 80/20 train/test split."""
    return _examples(Project(spark, data_dir, workspace)).drop(
        "tokens", *CATEGORICAL_FEATURES
    )


def train_resolution_regressor(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train, save and evaluate both models, export v2, and return the test set predictions."""
    return ensure_regressor(Project(spark, data_dir, workspace)).table("predictions")


def regression_comparison(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare both models with the median baseline and flag those reducing MAE by at least 10%."""
    return ensure_regressor(Project(spark, data_dir, workspace)).table("comparison")


def error_by_category(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare the MAE of v2 and the median baseline for each category."""
    return ensure_regressor(Project(spark, data_dir, workspace)).table(
        "errors_by_label"
    )


def regress_on_predicted_category(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict hours from both the predicted category (as at serving time) and the true category."""
    project = Project(spark, data_dir, workspace)
    artifacts = ResolutionModels(project)
    model = artifacts.model("v2").pipeline
    classified = project.served_classifier(model_dir).predict(
        held_out(artifacts.examples)
    )
    scored = _with_predicted_hours(model, classified, "hours_from_label")
    relabelled = scored.withColumns(
        {"filed": F.col("label"), "label": F.col("predicted_category")}
    )
    return _with_predicted_hours(model, relabelled, "hours_from_prediction").select(
        "unique_key",
        F.col("filed").alias("label"),
        "predicted_category",
        "resolution_hours",
        "hours_from_label",
        "hours_from_prediction",
    )


def export_regressor(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Export v2 and the medians as tables, and score the test set with the model and its export."""
    artifacts = ResolutionModels(Project(spark, data_dir, workspace))
    model = artifacts.model("v2")
    read_table = artifacts.export(model).table
    test = _with_predicted_hours(
        model.pipeline, held_out(artifacts.examples), "model_hours"
    )
    test = predict_from_tables(
        read_table("text_weights"), read_table("feature_weights"), test, "log_hours"
    )
    return with_median_hours(
        test, read_table("medians"), "label", "exported_median_hours"
    ).select(
        *_BASE_OUTPUT_COLUMNS,
        "model_hours",
        hours_from_log(F.col("log_hours")).alias("exported_hours"),
        "exported_median_hours",
    )


def regress_raw_hours(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Predict untransformed hours across all categories and write metrics to a JSON summary."""
    project = Project(spark, data_dir, workspace)
    examples = timed_examples(project.corpus(labels=False), MAX_PLAUSIBLE_HOURS)
    model = CachedPipelineModel(
        project.workspace,
        "raw_hours_model",
        project.stamp(*TEXT_INPUTS),
        lambda: RegressionData(get_train_split(examples), "resolution_hours").fit(),
    )

    def build(output: Output) -> None:
        predictions = predict(model.pipeline, held_out(examples), "predicted_hours")
        predictions = predictions.select(
            "unique_key", "resolution_hours", "predicted_hours"
        )
        errors = output.write_table("predictions", predictions).agg(
            F.count("*").alias("test_rows"),
            *metrics.regression_errors("predicted_hours"),
        )
        output.facts.update(errors.first().asDict())
        output.write_json("summary", output.facts)

    report = project.workspace.ensure("raw_hours_report", digest(model.path), build)
    return report.table("predictions")


def ensure_regressor(project: Project) -> Output:
    """Build both models, the v2 export and the evaluation report if needed. Return the report."""
    artifacts = ResolutionModels(project)
    v1, v2, medians = run_concurrently(
        project.spark,
        lambda: artifacts.model("v1"),
        lambda: artifacts.model("v2"),
        artifacts.medians,
    )

    def write_report(output: Output) -> None:
        test = with_median_hours(
            held_out(artifacts.examples), medians, "label", "baseline_hours"
        )
        test = _with_predicted_hours(
            v2.pipeline,
            _with_predicted_hours(v1.pipeline, test, "v1_hours"),
            "v2_hours",
        )
        test = test.select(
            *_BASE_OUTPUT_COLUMNS, "baseline_hours", "v1_hours", "v2_hours"
        )
        predictions = output.write_table("predictions", test)
        comparison, _, total_rows = run_concurrently(
            project.spark,
            lambda: output.write_table(
                "comparison", _compare_models(predictions)
            ).collect(),
            lambda: output.write_table(
                "errors_by_label", _errors_by_label(predictions)
            ),
            artifacts.examples.count,
        )
        test_rows = comparison[0].test_rows
        output.facts.update(
            rows=total_rows, train_rows=total_rows - test_rows, test_rows=test_rows
        )
        scores = {row.model: row.asDict() for row in comparison}
        output.write_json("summary", {**output.facts, "models": scores})

    cache_key = digest(v1.path, v2.path)
    report, _ = run_concurrently(
        project.spark,
        lambda: project.workspace.ensure("regressor_report", cache_key, write_report),
        lambda: artifacts.export(v2),
    )
    return report


def _examples(project: Project) -> DataFrame:
    examples = regression_examples(
        project.corpus(), get_top_labels(project.corpus(tokens=False))
    )
    return examples.select(
        *_BASE_OUTPUT_COLUMNS,
        "log_resolution_hours",
        *NUMERIC_FEATURES,
        "split",
        "tokens",
        *CATEGORICAL_FEATURES,
    )


def _with_predicted_hours(
    model: PipelineModel, tickets: DataFrame, output_col: str
) -> DataFrame:
    return predict(model, tickets, output_col).withColumn(
        output_col, hours_from_log(F.col(output_col))
    )


def _compare_models(predictions: DataFrame) -> DataFrame:
    models = ["baseline", *MODEL_CATEGORICAL_FEATURES]
    renamed = predictions.withColumnsRenamed(
        {f"{model}_hours": model for model in models}
    )
    errors = (
        renamed.unpivot("resolution_hours", models, "model", "hours")
        .groupBy("model")
        .agg(F.count("*").alias("test_rows"), *metrics.regression_errors("hours"))
    )
    improvement = metrics.percent_below(
        metrics.get_model_metric("baseline", "mae"), F.col("mae")
    )
    comparison = metrics.fill_missing_models(errors, models).withColumn(
        "improvement_pct", improvement
    )
    meets_target = F.col("improvement_pct") >= TARGET_IMPROVEMENT_PCT
    return comparison.withColumn("target_met", F.coalesce(meets_target, F.lit(False)))


def _errors_by_label(predictions: DataFrame) -> DataFrame:
    interpolated_median = (F.col("median_hours") + F.col("upper_median_hours")) / 2
    actual_medians = median_hours(predictions, "label").select(
        "label",
        F.col("rows_used").alias("support"),
        interpolated_median.alias("actual_median_hrs"),
    )
    errors = predictions.groupBy("label").agg(
        metrics.mean_absolute_error("v2_hours").alias("mae_model_hrs"),
        metrics.mean_absolute_error("baseline_hours").alias("mae_baseline_hrs"),
    )
    lift = metrics.percent_below(F.col("mae_baseline_hrs"), F.col("mae_model_hrs"))
    return actual_medians.join(errors, "label").withColumn("lift_pct", lift)
