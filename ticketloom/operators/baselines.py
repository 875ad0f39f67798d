"""Baseline classifiers for benchmarking trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal, evaluate_once
from ticketloom.operators.ranking import descending_order, ranked_list, top_per_group
from ticketloom.operators.small_tables import collect_bounded

KEYWORDS_PER_LABEL = 3
MAX_RULES = 1_000


def predict_majority(tickets: DataFrame, majority_label: str | None) -> DataFrame:
    """Add the most frequent label as every ticket's `predicted_category`."""
    return tickets.withColumn(
        "predicted_category", F.lit(majority_label).cast("string")
    )


def extract_label_keywords(
    train: DataFrame, limit: int = KEYWORDS_PER_LABEL
) -> DataFrame:
    """Return each label's most frequent tokens as (label, rank, keyword, occurrences, train_rows).

    Every training row must have at least one token.
    """
    exploded = train.select(
        "label", F.posexplode("tokens").alias("position", "keyword")
    )
    counts = exploded.groupBy("label", "keyword").agg(
        F.count("*").alias("occurrences"),
        F.count_if(F.col("position") == 0).alias("firsts"),
    )
    counts = counts.checkpoint()
    label_sizes = counts.groupBy("label").agg(F.sum("firsts").alias("train_rows"))
    order = descending_order("occurrences", "keyword")
    return top_per_group(counts.drop("firsts"), ["label"], order, limit).join(
        label_sizes, "label"
    )


def predict_by_keywords(tickets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add `predicted_category`, the label with the most keyword matches, and its `overlap` count.

    Ties go to the label with more training rows. The rules are compiled into a single expression,
    so tickets are neither exploded nor shuffled.
    """
    rules_df = keywords.groupBy("label", "train_rows").agg(
        ranked_list("keyword").alias("words")
    )
    rules = collect_bounded(rules_df, MAX_RULES, "labels with keywords")
    rules.sort(key=lambda rule: (-rule.train_rows, rule.label))
    inverted_index: dict[str, list[int]] = {}
    for label_index, rule in enumerate(rules):
        for word in rule.words:
            inverted_index.setdefault(word, []).append(label_index)

    # Each matched keyword votes for its label indices. With no matches, default to index 0.
    matches = F.array_distinct(
        F.filter("tokens", lambda token: token.isin(list(inverted_index)))
    )
    lookup = complex_literal(inverted_index, "map<string,array<int>>")
    with_votes = tickets.withColumn(
        "_votes", evaluate_once(F.flatten(F.transform(matches, lambda w: lookup[w])))
    )

    def build_sort_key(label_index: Column) -> Column:
        other_votes = F.size(F.array_remove("_votes", label_index))
        return F.struct(other_votes.alias("against"), label_index.alias("place"))

    best_match = F.array_min(F.transform(F.array_append("_votes", 0), build_sort_key))
    labels = complex_literal([rule.label for rule in rules], "array<string>")
    return with_votes.withColumn("_winner", evaluate_once(best_match)).select(
        *tickets.columns,
        F.get(labels, "_winner.place").alias("predicted_category"),
        (F.size("_votes") - F.col("_winner.against")).alias("overlap"),
    )
