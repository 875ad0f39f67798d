"""Lift scores for finding the most distinctive terms in each group of tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.expressions import total
from ticketloom.operators.ranking import descending_order, top_per_group
from ticketloom.operators.tokens import terms


def top_terms_by_lift(
    tickets: DataFrame, group_col: str, min_occurrences: int, limit: int
) -> DataFrame:
    """Return each group's highest-lift terms as (group_col, rank, term, occurrences, lift).

    Lift is a term's share of the group's tokens divided by its share of all tokens. Tickets with a
    null group count towards the totals but produce no rows. `min_occurrences` filters out typos,
    which have very high lift; it is applied after the totals are computed.
    """
    counts = (
        terms(tickets, group_col)
        .groupBy(group_col, "term")
        .agg(F.count("*").alias("occurrences"))
    )
    counts = counts.checkpoint()
    total_tokens = counts.agg(total("occurrences")).first()[0]
    group_totals = counts.groupBy(group_col).agg(
        F.sum("occurrences").alias("group_tokens")
    )

    # Within a group, lift is proportional to this share. It needs only one division, so
    # mathematically equal lifts tie exactly in floating point.
    term_share = F.col("occurrences") / F.sum("occurrences").over(
        Window.partitionBy("term")
    )
    candidates = counts.withColumn("share", term_share).filter(
        F.col(group_col).isNotNull() & (F.col("occurrences") >= min_occurrences)
    )
    top_terms = top_per_group(
        candidates, [group_col], descending_order("share", "term"), limit
    )
    lift = F.col("share") * (F.lit(total_tokens) / F.col("group_tokens"))
    return top_terms.join(group_totals, group_col).select(
        group_col, "rank", "term", "occurrences", lift.alias("lift")
    )
