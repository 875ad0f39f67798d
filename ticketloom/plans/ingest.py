"""Ingest the raw sources into a single typed ticket table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.project import TICKETS, Project
from ticketloom.session import run_concurrently
from ticketloom.sources.tables import RAW_SOURCES
from ticketloom.sources.tickets import union_sources, normalize
from ticketloom.sources.workspace import Output


def normalize_source(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    source: str = "tickets_historic",
) -> DataFrame:
    """Normalize one raw source to the common typed schema and write it to the workspace."""
    return _load_normalized_source(Project(spark, data_dir, workspace), source)


def ingest_tickets(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Normalize and union both raw sources, and write them as one table partitioned by year."""
    return ensure_tickets(Project(spark, data_dir, workspace)).table(TICKETS)


def tickets_per_year(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    years: Sequence[int] = (),
) -> DataFrame:
    """Summarize the ticket table by year. If `years` is given, only those partitions are read."""
    tickets = ingest_tickets(spark, data_dir, workspace)
    if years:
        tickets = tickets.filter(F.col("year").isin(list(years)))
    return tickets.groupBy("year").agg(
        F.count("*").alias("tickets"),
        F.count_distinct("unique_key").alias("distinct_keys"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
    )


def ensure_tickets(project: Project) -> Output:
    """Build the ticket table if needed, reusing sources normalized by an earlier run."""

    def build_table() -> DataFrame:
        loaders = [
            partial(_load_normalized_source, project, source) for source in RAW_SOURCES
        ]
        return union_sources(run_concurrently(project.spark, *loaders))

    # Extracts are ordered by creation time, so each task writes to few year partitions.
    # Repartitioning by year would add a full shuffle and send each year to a single task.
    return project.workspace.ensure_table(
        TICKETS, project.stamp(*RAW_SOURCES), build_table, ["year"]
    )


def _load_normalized_source(project: Project, source: str) -> DataFrame:
    name = f"normalized_{source}"
    output = project.workspace.ensure_table(
        name, project.stamp(source), lambda: normalize(project.table(source))
    )
    return output.table(name)
