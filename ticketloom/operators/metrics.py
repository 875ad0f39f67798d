"""Classification and regression metrics, computed as aggregates over predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal, ratio_or_zero, total
from ticketloom.operators.ranking import global_window
from ticketloom.operators.small_tables import table_from_names

# F1 thresholds for flagging a category as weak or strong, and the macro-F1 a model should reach.
WEAK_F1 = 0.5
STRONG_F1 = 0.85
TARGET_MACRO_F1 = 0.75


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (group_cols, true_label, predicted_label, tickets), the input to all class metrics."""
    label_cols = {
        "true_label": F.col("label"),
        "predicted_label": F.col("predicted_category"),
    }
    return (
        predictions.withColumns(label_cols)
        .groupBy(*group_cols, *label_cols)
        .agg(F.count("*").alias("tickets"))
    )


def complete_confusion(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Zero-fill missing pairs of `labels` and add `fraction`, the count normalized by true label."""
    zeros = table_from_names(counts.sparkSession, "true_label", labels).select(
        "true_label",
        F.explode(complex_literal(list(labels), "array<string>")).alias(
            "predicted_label"
        ),
        F.lit(0).alias("tickets"),
    )
    cells = counts.unionByName(zeros).groupBy("true_label", "predicted_label")
    true_label_total = F.sum("tickets").over(Window.partitionBy("true_label"))
    return cells.agg(F.sum("tickets").alias("tickets")).withColumn(
        "fraction", F.try_divide("tickets", true_label_total)
    )


def class_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each label's support, precision, recall, F1 and `flag` from confusion counts."""
    exploded_labels = F.posexplode(F.array("true_label", "predicted_label")).alias(
        "side", "label"
    )
    is_true_label = F.col("side") == 0
    is_correct = is_true_label & (F.col("true_label") == F.col("predicted_label"))
    label_counts = (
        counts.select("*", exploded_labels)
        .groupBy(*group_cols, "label")
        .agg(
            total(F.when(is_true_label, F.col("tickets"))).alias("support"),
            total(F.when(~is_true_label, F.col("tickets"))).alias("predicted"),
            total(F.when(is_correct, F.col("tickets"))).alias("correct"),
        )
    )
    f1 = ratio_or_zero(2 * F.col("correct"), F.col("support") + F.col("predicted"))
    rounded_f1 = F.round(f1, 3)
    flag = (
        F.when(rounded_f1 < WEAK_F1, "WEAK")
        .when(rounded_f1 >= STRONG_F1, "STRONG")
        .otherwise("")
    )
    return label_counts.withColumns(
        {
            "precision": ratio_or_zero("correct", "predicted"),
            "recall": ratio_or_zero("correct", "support"),
            "f1": f1,
            "flag": flag,
        }
    )


def overall_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute (group_cols, tickets, accuracy, macro_f1, weighted_f1) from confusion counts.

    Macro-F1 is the unweighted mean over the observed labels. MLlib's "f1" metric is the weighted
    mean, which hides poor performance on small classes.
    """
    per_class = class_metrics(counts, group_cols).filter(
        F.col("support") + F.col("predicted") > 0
    )
    return per_class.groupBy(*group_cols).agg(
        total("support").alias("tickets"),
        F.try_divide(F.sum("correct"), F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias(
            "weighted_f1"
        ),
    )


def mean_absolute_error(prediction_col: str) -> Column:
    """Return the mean absolute error aggregate for predictions of `resolution_hours`."""
    return F.avg(F.abs(F.col("resolution_hours") - F.col(prediction_col)))


def regression_errors(prediction_col: str) -> list[Column]:
    """Return the `mae`, `rmse` and `r2` aggregates for predictions of `resolution_hours`."""
    error = F.col("resolution_hours") - F.col(prediction_col)
    mse = F.avg(error * error)
    r2 = F.coalesce(1 - F.try_divide(mse, F.var_pop("resolution_hours")), F.lit(0.0))
    return [
        mean_absolute_error(prediction_col).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(mse.isNotNull(), r2).alias("r2"),
    ]


def percent_below(baseline: Column, value: Column) -> Column:
    """Return the percentage decrease from `baseline` to `value`, or null if the baseline is 0."""
    return 100 * F.try_divide(baseline - value, baseline)


def get_model_metric(model: str, metric_col: str) -> Column:
    """Return the given model's metric on every row of a table with one row per `model`."""
    value = F.max(F.when(F.col("model") == model, F.col(metric_col)))
    return value.over(global_window())


def fill_missing_models(metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add a row to (model, test_rows, ...) for each of `models` that had no test rows."""
    all_models = table_from_names(metrics.sparkSession, "model", models)
    return all_models.join(metrics, "model", "left").fillna(0, ["test_rows"])
