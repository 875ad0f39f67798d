"""Profile clusters by their top terms and their distribution over the official categories.

Each function takes a DataFrame with a `cluster_id` column. The optional `weight` names a column
holding the number of tickets each row represents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.operators.ranking import (
    global_window,
    descending_order,
    most_frequent,
    ranked_list,
    top_per_group,
)
from ticketloom.operators.tokens import terms


def top_terms(
    members: DataFrame, limit: int = 10, weight: str | None = None
) -> DataFrame:
    """Return each cluster's most frequent tokens as (cluster_id, rank, term, occurrences)."""
    cluster_terms = terms(members, "cluster_id", *([weight] if weight else []))
    return most_frequent(
        cluster_terms, "term", limit, ["cluster_id"], "occurrences", weight
    )


def label_counts(members: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ticket counts as (cluster_id, label, tickets), the input to all functions below."""
    ticket_count = F.sum(weight) if weight else F.count("*")
    return (
        members.groupBy("cluster_id", "label")
        .agg(ticket_count.alias("tickets"))
        .checkpoint()
    )


def label_shares(counts: DataFrame) -> DataFrame:
    """Add each label's `fraction` of its cluster's labelled tickets."""
    labelled = counts.dropna(subset="label")
    fraction = F.col("tickets") / F.col("cluster_size")
    with_sizes = labelled.join(_cluster_sizes(labelled), "cluster_id")
    return with_sizes.select(*counts.columns, fraction.alias("fraction"))


def top_three_labels(counts: DataFrame) -> DataFrame:
    """Return each cluster's top three labels with percentages of the top three and the cluster."""
    top_three_total = F.sum("tickets").over(Window.partitionBy("cluster_id"))
    return (
        _top_labels(counts)
        .join(_cluster_sizes(counts), "cluster_id")
        .withColumns(
            {
                "pct_of_top3": 100 * F.col("tickets") / top_three_total,
                "pct_of_cluster": 100 * F.col("tickets") / F.col("cluster_size"),
            }
        )
    )


def summarize_clusters(counts: DataFrame) -> DataFrame:
    """Return one row per cluster with its size and three `top_labels` as struct(label, tickets)."""
    ranked_labels = ranked_list(F.struct("label", "tickets")).alias("top_labels")
    top_labels = _top_labels(counts).groupBy("cluster_id").agg(ranked_labels)
    return _cluster_sizes(counts).join(top_labels, "cluster_id", "left")


def label_entropy(counts: DataFrame) -> DataFrame:
    """Compute each cluster's label entropy in bits.

    `is_widest` flags the highest-entropy cluster, whose categories are the most mixed.
    """
    fraction = F.col("fraction")
    clusters = (
        label_shares(counts)
        .groupBy("cluster_id")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.count("*").alias("distinct_labels"),
            F.sum(fraction * F.log2(1 / fraction)).alias("entropy"),
        )
    )
    entropy_window = global_window().orderBy(F.round("entropy", 9).desc(), "cluster_id")
    return clusters.withColumn("is_widest", F.row_number().over(entropy_window) == 1)


def _cluster_sizes(counts: DataFrame) -> DataFrame:
    return counts.groupBy("cluster_id").agg(F.sum("tickets").alias("cluster_size"))


def _top_labels(counts: DataFrame) -> DataFrame:
    order = descending_order("tickets", "label")
    return top_per_group(counts.dropna(subset="label"), ["cluster_id"], order, 3)
