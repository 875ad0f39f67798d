"""Spike detection for terms whose recent frequency is far above their historical baseline.

All timestamps are Unix epoch microseconds, which keeps them exact and independent of time zones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once
from ticketloom.operators.ranking import top_per_group
from ticketloom.operators.tokens import terms

MICROS_PER_DAY = 86_400 * 10**6


@dataclass(frozen=True)
class SpikeRule:
    """Spike detection settings. The recent window and each historical period last `window_days`."""

    window_days: int = 30
    min_recent: int = 50
    min_z: float = 3.0
    limit: int = 50

    @property
    def window(self) -> int:
        """The length of the recent window and of each period, in microseconds."""
        return self.window_days * MICROS_PER_DAY

    def period(self) -> Column:
        """Return the period index of `at`, using floor division to handle pre-epoch timestamps."""
        return F.expr(f"(`at` - pmod(`at`, {self.window})) div {self.window}").alias(
            "period"
        )


def get_time_span(tickets: DataFrame) -> tuple[int, int] | None:
    """Return the earliest and latest `created_date`, or None if no ticket has one."""
    created_micros = F.unix_micros("created_date")
    earliest, latest = (
        tickets.select(created_micros.alias("at")).agg(F.min("at"), F.max("at")).first()
    )
    return None if latest is None else (earliest, latest)


def explode_terms(tickets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one (group_cols, at, term) row per token, skipping tickets with no `created_date`."""
    timestamped_df = tickets.withColumn(
        "at", evaluate_once(F.unix_micros("created_date"))
    )
    return terms(timestamped_df.filter(F.col("at").isNotNull()), *group_cols, "at")


def count_terms_by_period(
    terms_df: DataFrame, since: int, rule: SpikeRule, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences per term and period: in total (`uses`) and from `since` on (`recent`)."""
    return terms_df.groupBy(*group_cols, "term", rule.period()).agg(
        F.count("*").alias("uses"), F.count_if(F.col("at") >= since).alias("recent")
    )


def aggregate_term_history(
    counts_df: DataFrame, group_cols: Sequence[str] = (), num_periods: int | None = None
) -> DataFrame:
    """Aggregate the output of `count_terms_by_period` into statistics for each term.

    Returns `recent_count`, the number of periods `n`, and the `sum` and sum of `squares` of the
    period counts. `n` is `num_periods` if given, otherwise the number in which the term occurs.
    """
    # Exact integer sums keep the variance of a constant count at exactly 0, at any volume.
    term_count = F.col("uses").cast("decimal(18,0)")
    return counts_df.groupBy(*group_cols, "term").agg(
        F.sum("recent").alias("recent_count"),
        (
            F.count("*") if num_periods is None else F.lit(num_periods).cast("long")
        ).alias("n"),
        F.sum(term_count).alias("sum"),
        F.sum(term_count * term_count).alias("squares"),
    )


def rank_spikes_from_history(
    history_df: DataFrame, rule: SpikeRule, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top spikes by z-score from the output of `aggregate_term_history`.

    The columns are (group_cols, term, recent_count, hist_mean, hist_sd, z_score).
    """
    n = F.col("n")
    variance = (n * F.col("squares") - F.col("sum") * F.col("sum")).cast("double") / (
        n * (n - 1)
    )
    scored_df = (
        history_df.filter(F.col("recent_count") >= rule.min_recent)
        .select(
            *group_cols,
            "term",
            "recent_count",
            (F.col("sum").cast("double") / n).alias("hist_mean"),
            F.when(n > 1, F.sqrt(variance)).otherwise(1.0).alias("hist_sd"),
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("recent_count") - F.col("hist_mean"), "hist_sd"),
        )
        .filter(F.col("z_score") > rule.min_z)
    )
    order_by = [F.round("z_score", 6).desc(), "term"]
    return top_per_group(scored_df, group_cols, order_by, rule.limit).drop("rank")


def rank_spikes(
    counts_df: DataFrame,
    rule: SpikeRule,
    group_cols: Sequence[str] = (),
    num_periods: int | None = None,
) -> DataFrame:
    """Return the top spikes by z-score from the output of `count_terms_by_period`."""
    return rank_spikes_from_history(
        aggregate_term_history(counts_df, group_cols, num_periods), rule, group_cols
    )


def find_spikes(
    tickets: DataFrame,
    time_span: tuple[int, int] | None,
    rule: SpikeRule,
    group_cols: Sequence[str] = (),
    zero_fill: bool = False,
) -> DataFrame:
    """Find spikes in the last window of `time_span`, as returned by `get_time_span`.

    With `zero_fill`, periods in which a term does not occur count as 0.
    """
    earliest, latest = time_span or (0, 0)
    num_periods = latest // rule.window - earliest // rule.window + 1
    counts_df = count_terms_by_period(
        explode_terms(tickets, group_cols), latest - rule.window, rule, group_cols
    )
    return rank_spikes(counts_df, rule, group_cols, num_periods if zero_fill else None)
