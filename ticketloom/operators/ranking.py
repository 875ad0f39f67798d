"""Top-k ranking with deterministic tie-breaking, so results do not depend on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def global_window() -> WindowSpec:
    """Return an unpartitioned window. It runs in one task, so use it only on bounded-size tables."""
    return Window.partitionBy()


def descending_order(metric_col: str, tie_breaker: str) -> Order:
    """Order by `metric_col` descending, then by `tie_breaker` in code point order with nulls last."""
    return [F.desc(metric_col), F.asc_nulls_last(tie_breaker)]


def top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `rank`. Each task emits only its local top rows."""
    rank = F.row_number().over(global_window().orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based `rank`.

    Spark applies the limit before the shuffle too, so a hot group sends only `limit` rows per task.
    """
    if not group_cols:
        return top_rows(df, order, limit)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= limit
    )


def most_frequent(
    df: DataFrame,
    column: str,
    limit: int,
    group_cols: Sequence[str] = (),
    count: str = "tickets",
    weight: str | None = None,
) -> DataFrame:
    """Return a column's most frequent values per group as (group_cols, rank, value, count)."""
    frequency = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(*group_cols, column).agg(frequency.alias(count))
    return top_per_group(counts, group_cols, descending_order(count, column), limit)


def ranked_list(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate the values of a top-k list into an array ordered by `rank`."""
    entry = F.struct(
        "rank", (F.col(value) if isinstance(value, str) else value).alias("value")
    )
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]
