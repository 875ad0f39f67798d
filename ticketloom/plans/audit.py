"""Evaluation of the deployed classifier on the stored tickets.

Every job accepts `model_dir` to evaluate an exported model instead, before it is deployed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once, ratio_or_zero, total
from ticketloom.functions.text import match_canonical_name
from ticketloom.operators import metrics
from ticketloom.operators.sampling import sample_exactly
from ticketloom.operators.scoring import TableClassifier
from ticketloom.operators.tokens import filter_by_token_count
from ticketloom.project import BOROUGHS, Project

UNKNOWN_BOROUGH = "Unknown"


def score_tickets(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
    top: int = 3,
) -> DataFrame:
    """Return the `top` categories for each ticket, ranked by predicted probability."""
    project = Project(spark, data_dir, workspace)
    ranked = project.served_classifier(model_dir).rank(
        project.corpus(labels=False), top
    )
    exploded = ranked.select(
        "unique_key", F.posexplode("ranking").alias("place", "entry")
    )
    return exploded.select("unique_key", (F.col("place") + 1).alias("rank"), "entry.*")


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the confusion matrix, with a row for every pair of the model's categories."""
    project = Project(spark, data_dir, workspace)
    model = project.served_classifier(model_dir)
    counts = metrics.confusion_counts(
        _predict_for_known_labels(model, filter_by_token_count(project.corpus()))
    )
    return metrics.complete_confusion(counts, model.labels)


def per_class_metrics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute precision, recall and F1 per category, and flag weak and strong categories."""
    confusion = confusion_matrix(spark, data_dir, workspace, model_dir=model_dir)
    return metrics.class_metrics(confusion).drop("correct")


def headline_metrics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute accuracy, macro-F1 and weighted F1, and flag whether macro-F1 meets its target."""
    confusion = confusion_matrix(spark, data_dir, workspace, model_dir=model_dir)
    overall = metrics.overall_metrics(confusion).withColumnRenamed(
        "tickets", "rows_judged"
    )
    return overall.withColumn(
        "target_met", F.col("macro_f1") >= metrics.TARGET_MACRO_F1
    )


def accuracy_by_borough_year(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
    boroughs: Sequence[str] = BOROUGHS,
) -> DataFrame:
    """Compute accuracy and macro-F1 by borough and year to reveal regional gaps and drift."""
    project = Project(spark, data_dir, workspace)
    tickets = filter_by_token_count(project.corpus()).select(
        F.coalesce(
            match_canonical_name("borough", boroughs), F.lit(UNKNOWN_BOROUGH)
        ).alias("borough"),
        evaluate_once(F.year("created_date")).alias("year"),
        "label",
        "tokens",
    )
    predictions = _predict_for_known_labels(
        project.served_classifier(model_dir), tickets.dropna(subset="year")
    )
    group_cols = ["borough", "year"]
    counts = metrics.confusion_counts(predictions, group_cols)
    return metrics.overall_metrics(counts, group_cols).drop("weighted_f1")


def serve_batch_report(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
    table: str | None = None,
    sample_size: int | None = None,
    limit: int = 5,
) -> DataFrame:
    """Report accuracy and the top misclassifications on the tickets or another `table`."""
    project = Project(spark, data_dir, workspace)
    model = project.served_classifier(model_dir)
    tickets = project.corpus_at(table) if table else project.corpus()
    if sample_size is not None:
        known_label_df = tickets.filter(F.col("label").isin(model.labels))
        tickets = sample_exactly(known_label_df.select("label", "tokens"), sample_size)

    # There is at most one row per pair of model labels, so the misclassifications fit in one array.
    is_correct = F.col("true_label") == F.col("predicted_label")
    error = F.struct(
        (-F.col("tickets")).alias("negated"), "true_label", "predicted_label"
    )
    totals = metrics.confusion_counts(_predict_for_known_labels(model, tickets)).agg(
        total("tickets").alias("rows_scored"),
        total(F.when(is_correct, F.col("tickets"))).alias("correct"),
        F.slice(
            F.sort_array(F.collect_list(F.when(~is_correct, error))), 1, limit
        ).alias("worst"),
    )
    return totals.select(
        "*", F.posexplode_outer("worst").alias("place", "mistake")
    ).select(
        F.coalesce(F.col("place") + 1, F.lit(1)).alias("rank"),
        "mistake.true_label",
        "mistake.predicted_label",
        F.coalesce(-F.col("mistake.negated"), F.lit(0)).alias("mistakes"),
        "rows_scored",
        "correct",
        ratio_or_zero("correct", "rows_scored").alias("accuracy"),
    )


def _predict_for_known_labels(model: TableClassifier, tickets: DataFrame) -> DataFrame:
    """Return predictions for tickets whose true label is one of the model's labels."""
    return model.predict(tickets.filter(F.col("label").isin(model.labels)))
