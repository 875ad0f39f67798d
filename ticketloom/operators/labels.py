"""Normalization of raw ticket categories to canonical labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.text import strip
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.ranking import most_frequent

# Number of most frequent labels the models are trained on. The long tail has too few examples.
MODELLED_LABELS = 20


def with_label(
    tickets: DataFrame, label_map: DataFrame, flag: str | None = None
) -> DataFrame:
    """Add `label` by case-insensitive lookup in `label_map`, defaulting to the stripped `problem`.

    If `flag` is given, add a boolean column of that name indicating whether a mapping was found.
    """
    lookup = label_map.select(
        F.col("raw_label").alias("_spelling"), F.col("label").alias("_name")
    )
    stripped = tickets.withColumn("label", strip("problem"))
    joined = join_lookup(
        stripped.withColumn("_spelling", F.lower("label")), lookup, ["_spelling"]
    )
    if flag:
        joined = joined.withColumn(flag, F.col("_name").isNotNull())
    return joined.withColumn("label", F.coalesce("_name", "label")).drop(
        "_spelling", "_name"
    )


def get_top_labels(tickets: DataFrame, limit: int = MODELLED_LABELS) -> list[str]:
    """Return the `limit` most frequent non-null labels, most frequent first."""
    ranked = most_frequent(tickets.filter(F.col("label").isNotNull()), "label", limit)
    return [row.label for row in sorted(ranked.collect())]


def filter_top_labels(tickets: DataFrame, limit: int = MODELLED_LABELS) -> DataFrame:
    """Keep only tickets with one of the `limit` most frequent labels."""
    return tickets.filter(F.col("label").isin(get_top_labels(tickets, limit)))
