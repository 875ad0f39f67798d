"""Spike detection on daily ticket counts using a rolling z-score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VolumeRule:
    """The lookback window and thresholds for spike detection."""

    history_days: int = 30
    min_tickets: int = 50
    min_z: float = 3.0


def daily_counts(tickets: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Return daily ticket counts as (kind, name, day, tickets).

    `dimensions` maps each `kind` to the expression that gives a ticket's `name`. Tickets are
    aggregated once by all dimensions, and each kind is rolled up from that result.
    """
    day = F.to_date("created_date").alias("day")
    group_cols = [column.alias(kind) for kind, column in dimensions.items()]
    counts = (
        tickets.filter(F.col("created_date").isNotNull())
        .groupBy(day, *group_cols)
        .count()
    )
    unpivoted = counts.unpivot(
        ["day", "count"], list(dimensions), "kind", "name"
    ).dropna(subset="name")
    return unpivoted.groupBy("kind", "name", "day").agg(F.sum("count").alias("tickets"))


def with_anomalies(counts: DataFrame, rule: VolumeRule) -> DataFrame:
    """Add `hist_mean`, `hist_sd`, `z_score` and `is_spike` to materialized `daily_counts` output.

    Days with no tickets count as 0. The statistics are null when the lookback window starts before
    the earliest day in the dataset.
    """
    day = F.unix_date("day")
    window_days = rule.history_days
    has_history = day - window_days >= counts.agg(F.min(day)).first()[0]
    window = (
        Window.partitionBy("kind", "name").orderBy(day).rangeBetween(-window_days, -1)
    )
    # Use exact integer sums so that the variance of a constant series is exactly 0.
    tickets = F.col("tickets").cast("decimal(15,0)")
    total, sum_squares = (
        F.zeroifnull(F.sum(term).over(window)) for term in (tickets, tickets * tickets)
    )
    variance = F.try_divide(
        (window_days * sum_squares - total * total).cast("double"),
        F.lit(window_days * (window_days - 1)),
    )
    stats_df = counts.select(
        "*",
        F.when(has_history, total.cast("double") / window_days).alias("hist_mean"),
        F.when(has_history, F.sqrt(variance)).alias("hist_sd"),
    )
    z_score = F.try_divide(F.col("tickets") - F.col("hist_mean"), "hist_sd")
    is_spike = (F.col("tickets") >= rule.min_tickets) & (
        F.round(z_score, 6) > rule.min_z
    )
    return stats_df.withColumns(
        {"z_score": z_score, "is_spike": is_spike.eqNullSafe(True)}
    )
