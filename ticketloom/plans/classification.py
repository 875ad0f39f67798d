"""Category classifier training and evaluation against two baselines."""

from __future__ import annotations

from dataclasses import asdict, replace
from functools import cache, partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators import metrics
from ticketloom.operators.baselines import (
    extract_label_keywords,
    predict_by_keywords,
    predict_majority,
)
from ticketloom.operators.classifier import (
    PENALTY,
    ClassifierSettings,
    get_classifier_labels,
    export_classifier_tables,
    classify,
    fit_classifier,
    fit_embedding_classifier,
    with_embedding_features,
)
from ticketloom.operators.examples import (
    build_classification_examples,
    held_out,
    get_train_split,
    with_split,
)
from ticketloom.operators.labels import filter_top_labels, get_top_labels
from ticketloom.operators.tfidf import bucket_counts
from ticketloom.project import CORPUS_INPUTS, Project
from ticketloom.session import run_concurrently
from ticketloom.sources.files import digest
from ticketloom.sources.models import CachedPipelineModel
from ticketloom.sources.workspace import Output

_RUN_SCHEMA = pa.schema(
    {
        "run": pa.string(),
        **dict.fromkeys(("buckets", "min_docs"), pa.int32()),
        **dict.fromkeys(("penalty", "test_fraction"), pa.float64()),
        **dict.fromkeys(("train_rows", "test_rows"), pa.int64()),
        "active_buckets": pa.int32(),
        **dict.fromkeys(("accuracy", "macro_f1", "mean_confidence"), pa.float64()),
    }
)


def classifier_split(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Split the tickets eligible for classification roughly 80/20 into train and test sets."""
    return _examples(Project(spark, data_dir, workspace)).drop("tokens")


def majority_baseline(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Evaluate a baseline that always predicts the most frequent category."""
    examples = _examples(Project(spark, data_dir, workspace))
    majority_label = next(iter(get_top_labels(examples, 1)), None)
    counts = metrics.confusion_counts(
        predict_majority(held_out(examples), majority_label)
    )
    return metrics.overall_metrics(counts).select(
        F.lit(majority_label).cast("string").alias("majority_label"),
        F.col("tickets").alias("test_rows"),
        "accuracy",
        "macro_f1",
    )


def class_keywords(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each category's three most frequent training tokens, used by the keyword baseline."""
    return extract_label_keywords(
        get_train_split(_examples(Project(spark, data_dir, workspace)))
    )


def keyword_baseline(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Classify the held-out tickets by how many of each category's keywords they contain."""
    return _predict_keyword_baseline(
        _examples(Project(spark, data_dir, workspace))
    ).drop("tokens", "split")


def train_category_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Train, save, export and evaluate the classifier. Returns its held-out predictions."""
    return ensure_classifier(Project(spark, data_dir, workspace), settings).table(
        "predictions"
    )


def baseline_comparison(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Compare the trained classifier with both baselines on the same test set and metrics."""
    report = ensure_classifier(Project(spark, data_dir, workspace), settings)
    return report.table("comparison").drop("weighted_f1")


def trained_class_metrics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return the newly trained classifier's held-out precision, recall and F1 per category."""
    return ensure_classifier(Project(spark, data_dir, workspace), settings).table(
        "class_metrics"
    )


def export_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Export the classifier as tables and score the test set with both the model and its export."""
    project = Project(spark, data_dir, workspace)
    examples, model = _ensure_model(project, settings)
    exported = project.served_classifier(_ensure_export(project, model).path)

    def prefix_columns(predictions: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "predicted_category": f"{prefix}_category",
            "confidence": f"{prefix}_confidence",
        }
        return predictions.withColumnsRenamed(renames)

    model_predictions = prefix_columns(
        classify(model.pipeline, held_out(examples)), "model"
    )
    return prefix_columns(exported.predict(model_predictions), "exported").drop(
        "tokens", "split"
    )


def compare_classifier_settings(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    buckets: int = 4_096,
    min_docs: int = 50,
    penalty: float = 0.1,
    test_fraction: float = 0.3,
) -> DataFrame:
    """Train and evaluate with the default settings, and with one setting overridden at a time."""
    project = Project(spark, data_dir, workspace)
    default = ClassifierSettings()
    overrides = asdict(ClassifierSettings(buckets, min_docs, penalty, test_fraction))
    runs = {"default": default} | {
        name: replace(default, **{name: overrides[name]}) for name in overrides
    }
    _ensure_examples(project)
    unique_settings = list(set(runs.values()))
    results = run_concurrently(
        spark, *(partial(_evaluate, project, s) for s in unique_settings)
    )
    rows = [
        {"run": run, **asdict(s), **results[unique_settings.index(s)]}
        for run, s in runs.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RUN_SCHEMA))


def train_embedding_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    penalty: float = PENALTY,
) -> DataFrame:
    """Train a category classifier on sentence embeddings. Returns its held-out predictions."""
    project = Project(spark, data_dir, workspace)

    @cache
    def get_examples() -> DataFrame:
        return with_split(
            filter_top_labels(project.add_label(project.table("ticket_vectors")))
        )

    model = CachedPipelineModel(
        project.workspace,
        "embedding_classifier_model",
        project.stamp("ticket_vectors", "label_map"),
        lambda: fit_embedding_classifier(get_train_split(get_examples()), penalty),
        {"penalty": penalty},
    )

    def write_report(output: Output) -> None:
        classified = classify(
            model.pipeline, with_embedding_features(held_out(get_examples()))
        )
        columns = ("unique_key", "label", "predicted_category", "confidence")
        predictions = output.write_table("predictions", classified.select(*columns))
        counts = metrics.confusion_counts(predictions)
        class_metrics_df = output.write_table(
            "class_metrics", metrics.class_metrics(counts).drop("correct")
        )
        output.facts.update(metrics.overall_metrics(counts).first().asDict())
        f1 = dict(sorted(class_metrics_df.select("label", "f1").collect()))
        output.write_json("summary", {**output.facts, "f1": f1})

    report = project.workspace.ensure(
        "embedding_classifier_report", digest(model.path), write_report
    )
    return report.table("predictions")


def ensure_classifier(
    project: Project, settings: ClassifierSettings = ClassifierSettings()
) -> Output:
    """Build or reuse the saved model, its export and its report, and return the report."""
    examples, model = _ensure_model(project, settings)
    write_report = partial(_write_report, examples, model)
    report, _ = run_concurrently(
        project.spark,
        lambda: project.workspace.ensure(
            "classifier_report", digest(model.path), write_report
        ),
        lambda: _ensure_export(project, model),
    )
    return report


def _examples(project: Project) -> DataFrame:
    examples = build_classification_examples(project.corpus())
    return examples.select("unique_key", "label", "tokens", "split")


def _predict_keyword_baseline(examples: DataFrame) -> DataFrame:
    return predict_by_keywords(
        held_out(examples), extract_label_keywords(get_train_split(examples))
    )


def _ensure_examples(project: Project) -> DataFrame:
    name = "classifier_examples"
    fingerprint = project.stamp(*CORPUS_INPUTS)
    return project.workspace.ensure_table(
        name, fingerprint, lambda: _examples(project)
    ).table(name)


def _ensure_model(
    project: Project, settings: ClassifierSettings
) -> tuple[DataFrame, CachedPipelineModel]:
    """Return the examples and cached model for `settings`.

    Each configuration is cached under its own name, so models never overwrite each other.
    """
    examples = _ensure_examples(project)
    name = "classifier_model"
    if settings != ClassifierSettings():
        examples = with_split(examples, settings.test_fraction)
        name += f"_{digest(asdict(settings))}"
    fit = partial(
        fit_classifier,
        get_train_split(examples),
        settings.buckets,
        settings.penalty,
        min_documents=settings.min_docs,
    )
    fingerprint = project.stamp(*CORPUS_INPUTS)
    return examples, CachedPipelineModel(
        project.workspace, name, fingerprint, fit, asdict(settings)
    )


def _evaluate(project: Project, settings: ClassifierSettings) -> dict:
    examples, model = _ensure_model(project, settings)
    train = get_train_split(examples)
    doc_freqs = bucket_counts(train, settings.buckets).groupBy("bucket").count()
    label_cols = {
        "true_label": F.col("label"),
        "predicted_label": F.col("predicted_category"),
    }
    grouped = (
        classify(model.pipeline, held_out(examples))
        .withColumns(label_cols)
        .groupBy(*label_cols)
    )
    counts = grouped.agg(
        F.count("*").alias("tickets"), F.sum("confidence").alias("sum")
    ).checkpoint()
    metrics_df = metrics.overall_metrics(counts).withColumnRenamed(
        "tickets", "test_rows"
    )
    return {
        **metrics_df.first().asDict(),
        "train_rows": train.count(),
        "active_buckets": doc_freqs.filter(F.col("count") >= settings.min_docs).count(),
        "mean_confidence": counts.agg(F.sum("sum") / F.sum("tickets")).first()[0],
    }


def _ensure_export(project: Project, model: CachedPipelineModel) -> Output:
    def write_export(output: Output) -> None:
        output.write_tables(export_classifier_tables(project.spark, model.pipeline))

    return project.workspace.ensure(
        "classifier_export", digest(model.path), write_export
    )


def _write_report(
    examples: DataFrame, model: CachedPipelineModel, output: Output
) -> None:
    test = held_out(examples)
    labels = get_classifier_labels(model.pipeline)
    predictions = classify(model.pipeline, test).drop("tokens", "split")
    majority_df, keyword_df, classifier_df, total_rows = run_concurrently(
        examples.sparkSession,
        lambda: predict_majority(test, get_top_labels(examples, 1)[0]),
        lambda: _predict_keyword_baseline(examples),
        lambda: output.write_table("predictions", predictions),
        examples.count,
    )
    predictions_by_model = {
        "majority": majority_df,
        "keyword": keyword_df,
        "classifier": classifier_df,
    }
    prediction_dfs = [
        df.select(F.lit(name).alias("model"), "label", "predicted_category")
        for name, df in predictions_by_model.items()
    ]
    counts = metrics.confusion_counts(
        reduce(DataFrame.union, prediction_dfs), ["model"]
    ).checkpoint()
    classifier_counts = counts.filter(F.col("model") == "classifier").drop("model")
    confusion = metrics.complete_confusion(classifier_counts, labels)
    output.write_tables(
        {
            "confusion": confusion,
            "class_metrics": metrics.class_metrics(confusion).drop("correct"),
            "comparison": _compare_models(counts, list(predictions_by_model)),
        }
    )

    scores = {row.model: row.asDict() for row in output.table("comparison").collect()}
    test_rows = scores["classifier"]["test_rows"]
    output.facts.update(
        rows=total_rows, train_rows=total_rows - test_rows, test_rows=test_rows
    )
    output.write_json("summary", {**output.facts, "classes": labels, "models": scores})


def _compare_models(counts: DataFrame, model_names: list[str]) -> DataFrame:
    metrics_df = metrics.overall_metrics(counts, ["model"]).withColumnRenamed(
        "tickets", "test_rows"
    )
    lifts = {
        f"lift_over_{baseline}": F.col("macro_f1")
        - metrics.get_model_metric(baseline, "macro_f1")
        for baseline in ("majority", "keyword")
    }
    return metrics.fill_missing_models(metrics_df, model_names).withColumns(lifts)
