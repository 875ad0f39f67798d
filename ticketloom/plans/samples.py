"""Deterministic ticket sampling: the same input always produces the same sample."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators.labels import filter_top_labels
from ticketloom.operators.sampling import sample_exactly, sample_fraction
from ticketloom.operators.tokens import filter_by_token_count
from ticketloom.project import Project
from ticketloom.sources.tables import RAW_SOURCES

ENCODER_SAMPLE_ROWS = 100_000
MIN_TEXT_LENGTH = 3


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    max_rows: int = 2_000_000,
) -> DataFrame:
    """Write a sample of about 20% of tickets, capped near `max_rows`, proportional by category."""
    project = Project(spark, data_dir, workspace)

    def build_table() -> DataFrame:
        tickets = project.tickets()
        fraction = min(1 / 5, max_rows / max(1, tickets.count()))
        return sample_fraction(
            tickets.filter(F.col("problem").isNotNull()), fraction, "unique_key"
        )

    cache_key = project.stamp(*RAW_SOURCES, max_rows=max_rows)
    output = project.workspace.ensure_table(
        "ticket_sample", cache_key, build_table, ["year"]
    )
    return output.table("ticket_sample").select(
        "unique_key", "created_date", "problem", "problem_detail", "borough", "year"
    )


def uniform_sample(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    max_rows: int = 200_000,
) -> DataFrame:
    """Sample exactly 10% of tickets with enough tokens for topic modelling, up to `max_rows`."""
    candidates = filter_by_token_count(Project(spark, data_dir, workspace).corpus(), 2)
    candidates = candidates.select("unique_key", "created_date", "label", "tokens")
    return sample_exactly(candidates, lambda row_count: min(max_rows, row_count // 10))


def encoder_sample(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    max_rows: int = ENCODER_SAMPLE_ROWS,
) -> DataFrame:
    """Sample 10% of the texts in each top category for encoding, up to `max_rows` in total."""
    tickets = Project(spark, data_dir, workspace).corpus(tokens=False)
    candidates = filter_top_labels(
        tickets.filter(F.length("problem_detail") >= MIN_TEXT_LENGTH)
    )
    candidates = candidates.select("unique_key", "label", "problem_detail")
    return sample_exactly(
        candidates, lambda row_count: min(max_rows, Fraction(row_count, 10)), ["label"]
    )
