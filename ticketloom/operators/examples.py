"""Select training examples and deduplicate them into weighted rows.

Most ticket texts are predefined menu options. Fitting on distinct examples weighted by frequency
produces the same model at a fraction of the cost, and reduces each hot key to a single row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticketloom.functions.hashing import TEST_FRACTION, assign_split
from ticketloom.functions.times import HOURS_PER_YEAR, creation_time_features
from ticketloom.operators.durations import resolved
from ticketloom.operators.labels import filter_top_labels
from ticketloom.operators.tokens import filter_by_token_count

# Below this many examples, task launch overhead exceeds the task's compute time per iteration.
_MIN_EXAMPLES_PER_TASK = 30_000


def with_split(tickets: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add a train/test `split` based on `unique_key`, so no ticket appears in both sets."""
    return tickets.withColumn("split", assign_split("unique_key", test_fraction))


def get_train_split(examples: DataFrame) -> DataFrame:
    """Return the examples in the training split."""
    return examples.filter(F.col("split") == "train")


def held_out(examples: DataFrame) -> DataFrame:
    """Return the examples in the test split."""
    return examples.filter(F.col("split") == "test")


def build_classification_examples(corpus: DataFrame) -> DataFrame:
    """Filter to tickets with at least one token, keep their top labels, and add `split`."""
    return with_split(filter_top_labels(filter_by_token_count(corpus)))


def timed_examples(tickets: DataFrame, below: float) -> DataFrame:
    """Return the tickets closed in under `below` hours, with time features and `split` added."""
    return with_split(resolved(tickets, below)).withColumns(
        creation_time_features("created_date")
    )


def regression_examples(corpus: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the tickets with the given labels that have tokens and were closed within a year."""
    eligible = filter_by_token_count(corpus).filter(F.col("label").isin(list(labels)))
    examples = timed_examples(eligible, HOURS_PER_YEAR)
    return examples.withColumn("log_resolution_hours", F.log1p("resolution_hours"))


@dataclass(frozen=True)
class DeduplicatedExamples:
    """Distinct examples weighted by `copies`, and the correction factor for MLlib's penalty."""

    rows: DataFrame
    penalty_factor: float


def deduplicate_examples(
    examples: DataFrame, key_cols: Sequence[str], target_col: str | None = None
) -> DeduplicatedExamples:
    """Deduplicate examples on `key_cols`, averaging the numeric `target_col` if one is given.

    MLlib scales its penalty by the feature variances and the target's standard deviation, and
    treats weights as reliability weights rather than frequency weights. `penalty_factor` corrects
    for both effects, so the fit has the same optimum as on the original rows.
    """
    target, mean_col = (
        (F.col(target_col), target_col) if target_col else (F.lit(0.0), "_mean")
    )
    deduplicated = examples.groupBy(*key_cols).agg(
        F.count("*").alias("copies"),
        F.avg(target).alias(mean_col),
        F.var_pop(target).alias("_variance"),
    )
    deduplicated = deduplicated.checkpoint()

    weight = F.col("copies").cast("double")
    mean = F.col(mean_col)
    stats = deduplicated.agg(
        F.count("*").alias("examples"),
        F.sum("copies").alias("tickets"),
        F.sum(weight * weight).alias("squared_copies"),
        F.sum(weight * F.col("_variance")).alias("within"),
        F.sum(weight * mean).alias("means"),
        F.sum(weight * mean * mean).alias("squared_means"),
    ).first()
    if not stats.examples:
        raise ValueError("There are no tickets to learn from.")

    num_partitions = math.ceil(stats.examples / _MIN_EXAMPLES_PER_TASK)
    return DeduplicatedExamples(
        deduplicated.drop("_mean", "_variance").coalesce(num_partitions),
        _penalty_factor(stats),
    )


def _penalty_factor(stats: Row) -> float:
    # Ratio of MLlib's variance denominator on the weighted rows to that on the original rows.
    denominator_ratio = (stats.tickets - stats.squared_copies / stats.tickets) / max(
        1, stats.tickets - 1
    )
    # MLlib sees only the target's between-group sum of squares; averaging removes the within-group.
    ss_between = stats.squared_means - stats.means**2 / stats.tickets
    if ss_between <= 0:
        return denominator_ratio
    return math.sqrt(denominator_ratio * ss_between / (ss_between + stats.within))
