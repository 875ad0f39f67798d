"""Ticket resolution time statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.times import (
    HOURS_PER_DAY,
    creation_time_features,
    speed_bucket,
)
from ticketloom.operators.durations import (
    MAX_PLAUSIBLE_HOURS,
    median_hours,
    overall_median,
    resolved,
    with_median_hours,
)
from ticketloom.operators.examples import held_out, timed_examples, get_train_split
from ticketloom.operators.metrics import regression_errors
from ticketloom.project import Project


def resolution_hours(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    below_hours: float = MAX_PLAUSIBLE_HOURS,
) -> DataFrame:
    """Return resolution hours, creation hour and weekday for tickets with a plausible duration."""
    tickets = resolved(Project(spark, data_dir, workspace).tickets(), below_hours)
    return tickets.withColumns(creation_time_features("created_date")).select(
        "unique_key", "problem", "resolution_hours", "hour_of_day", "day_of_week"
    )


def category_median_hours(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each category's exact median resolution time and speed bucket."""
    tickets = resolved(Project(spark, data_dir, workspace).corpus(tokens=False))
    hours = F.col("median_hours")
    return median_hours(tickets, "label").select(
        "label",
        "rows_used",
        hours,
        (hours / HOURS_PER_DAY).alias("median_days"),
        speed_bucket(hours).alias("speed"),
    )


def category_median_approx(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate per-category and overall medians in one pass (relative rank error 1/`accuracy`)."""
    tickets = resolved(Project(spark, data_dir, workspace).corpus(tokens=False))
    medians = (
        tickets.filter(F.col("label").isNotNull())
        .rollup("label")
        .agg(
            F.count("*").alias("rows_used"),
            F.percentile_approx("resolution_hours", 0.5, accuracy).alias(
                "median_hours"
            ),
        )
    )
    medians = medians.checkpoint()
    _, global_median = overall_median(medians, "label")
    return medians.filter(F.col("label").isNotNull()).withColumn(
        "overall_median_hours", global_median
    )


def median_baseline_error(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Evaluate a baseline of median hours per raw category, falling back to the overall median."""
    examples = timed_examples(
        Project(spark, data_dir, workspace).tickets(), MAX_PLAUSIBLE_HOURS
    )
    medians = median_hours(
        get_train_split(examples), "problem", overall=True
    ).checkpoint()
    train_rows, global_median = overall_median(medians, "problem")
    return with_median_hours(
        held_out(examples), medians, "problem", "baseline_hours"
    ).agg(
        train_rows.alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.count_if("is_fallback").alias("fallback_rows"),
        global_median.alias("global_median"),
        *regression_errors("baseline_hours"),
    )
