"""Compute ticket resolution times and their exact medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once
from ticketloom.functions.times import HOURS_PER_YEAR, hours_between
from ticketloom.operators.joins import join_lookup

# Durations above this threshold are treated as data errors.
MAX_PLAUSIBLE_HOURS = 2 * HOURS_PER_YEAR


def with_resolution_hours(tickets: DataFrame, below: float | None = None) -> DataFrame:
    """Add `resolution_hours`, which is null unless positive and less than the optional `below`."""
    hours = F.col("resolution_hours")
    is_valid = hours > 0 if below is None else (hours > 0) & (hours < below)
    with_hours = tickets.withColumn(
        "resolution_hours", evaluate_once(hours_between("created_date", "closed_date"))
    )
    return with_hours.withColumn("resolution_hours", F.when(is_valid, hours))


def resolved(tickets: DataFrame, below: float | None = None) -> DataFrame:
    """Add `resolution_hours` and keep only the tickets where it is valid."""
    return with_resolution_hours(tickets, below).filter(
        F.col("resolution_hours").isNotNull()
    )


def hour_histogram(tickets: DataFrame, *group_cols: str) -> DataFrame:
    """Count `tickets` by group and `whole_hours`, the resolution time rounded down."""
    whole_hours = F.floor("resolution_hours").alias("whole_hours")
    return tickets.groupBy(*group_cols, whole_hours).agg(F.count("*").alias("tickets"))


def median_hours(
    tickets: DataFrame,
    group: str,
    *,
    overall: bool = False,
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median of `resolution_hours` per group.

    Returns (group, rows_used, median_hours, upper_median_hours), where `median_hours` is the lower
    of the two middle values. Null group keys do not form a group; with `overall`, a row with a null
    group holds the medians across all tickets.

    Spark's `percentile` collects an entire group in one task, so this uses two passes instead. The
    first counts tickets per hourly bucket to locate the median, and the second counts the at most
    3,600 distinct values in that bucket. Both shuffle only counts. Pass a precomputed
    `hour_histogram` to skip the first pass.
    """
    histogram = hour_histogram(tickets, group) if histogram is None else histogram
    lower_rank = F.expr("(rows_used + 1) div 2")
    upper_rank = F.expr("rows_used div 2 + 1")

    hourly_counts = (
        _explode_scopes(
            histogram.filter(F.col("whole_hours").isNotNull()), group, overall
        )
        .groupBy("scope", "whole_hours")
        .agg(F.sum("tickets").alias("in_hour"))
    )
    scope_window = Window.partitionBy("scope")
    median_buckets = (
        hourly_counts.withColumn("rows_used", F.sum("in_hour").over(scope_window))
        .withColumn(
            "through", F.sum("in_hour").over(scope_window.orderBy("whole_hours"))
        )
        .withColumn("before", F.col("through") - F.col("in_hour"))
        .filter(
            (F.col("before") < upper_rank)
            & (F.col("before") + F.col("in_hour") >= lower_rank)
        )
        .checkpoint()
    )

    durations = _explode_scopes(
        tickets.select(group, "resolution_hours"), group, overall
    )
    durations = durations.withColumn("whole_hours", F.floor("resolution_hours"))
    bucket_window = Window.partitionBy("scope", "before").orderBy("resolution_hours")
    cumulative_counts = (
        join_lookup(durations, median_buckets, ["scope", "whole_hours"], "inner")
        .groupBy("scope", "rows_used", "before", "resolution_hours")
        .count()
        .repartition("scope")
        .withColumn("reached", F.col("before") + F.sum("count").over(bucket_window))
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("reached") >= rank, F.col("resolution_hours")))

    medians = cumulative_counts.groupBy("scope", "rows_used").agg(
        get_value_at(lower_rank).alias("median_hours"),
        get_value_at(upper_rank).alias("upper_median_hours"),
    )
    return medians.select(F.col("scope.name").alias(group), *medians.columns[1:])


def overall_median(medians: DataFrame, group: str) -> tuple[Column, Column]:
    """Return `rows_used` and `median_hours` of the overall (null group) row as literal columns."""
    overall = (
        medians.filter(F.col(group).isNull())
        .select("rows_used", "median_hours")
        .collect()
    )
    row_count, hours = overall[0] if overall else (0, None)
    return F.lit(row_count).cast("long"), F.lit(hours).cast("double")


def with_median_hours(
    tickets: DataFrame, medians: DataFrame, group: str, output_col: str
) -> DataFrame:
    """Add the median hours of each row's group as `output_col`, falling back to the overall median.

    `medians` is a materialised result of `median_hours(..., overall=True)`. The `is_fallback`
    column flags rows that have no group median.
    """
    _, fallback = overall_median(medians, group)
    joined = join_lookup(
        tickets, medians.select(group, F.col("median_hours").alias(output_col)), [group]
    )
    return joined.withColumns(
        {
            "is_fallback": F.isnull(output_col),
            output_col: F.coalesce(output_col, fallback),
        }
    )


def _explode_scopes(df: DataFrame, group: str, overall: bool) -> DataFrame:
    """Emit each row once per aggregation `scope`: its own group and, optionally, the overall one.

    `scope` is a struct so that it works as a join key even when its name is null.
    """
    group_scope = F.when(F.col(group).isNotNull(), F.struct(F.col(group).alias("name")))
    overall_scope = F.struct(F.lit(None).cast(df.schema[group].dataType).alias("name"))
    scope = F.explode(F.array(group_scope, overall_scope)) if overall else group_scope
    return df.withColumn("scope", scope).filter(F.col("scope").isNotNull())
