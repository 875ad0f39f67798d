"""Reports on raw category labels and their mapping to canonical labels.

Tickets are aggregated by raw label first, so the map is applied per distinct label, not per ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import total
from ticketloom.operators.labels import with_label
from ticketloom.operators.ranking import descending_order, most_frequent, top_rows
from ticketloom.project import Project
from ticketloom.sources.tickets import normalize


def top_raw_labels(
    spark: SparkSession, data_dir: str, workspace: str | None = None, *, limit: int = 30
) -> DataFrame:
    """Return the most frequent raw labels, exactly as they appear in the sources."""
    return most_frequent(
        Project(spark, data_dir, workspace).tickets(), "problem", limit
    )


def top_canonical_labels(
    spark: SparkSession, data_dir: str, workspace: str | None = None, *, limit: int = 30
) -> DataFrame:
    """Return the most frequent labels after canonicalization."""
    raw_label_counts = _spellings(Project(spark, data_dir, workspace))
    return most_frequent(raw_label_counts, "label", limit, weight="count")


def label_rank_comparison(
    spark: SparkSession, data_dir: str, workspace: str | None = None, *, limit: int = 15
) -> DataFrame:
    """Compare the top raw labels with the top canonical labels, joined on rank."""
    raw_label_counts = _spellings(Project(spark, data_dir, workspace)).checkpoint()
    top_raw = top_rows(
        raw_label_counts.drop("label"), descending_order("count", "problem"), limit
    )
    top_canonical = most_frequent(raw_label_counts, "label", limit, weight="count")
    return top_raw.toDF("rank", "raw_label", "raw_count").join(
        top_canonical.toDF("rank", "canonical_label", "canonical_count"), "rank", "left"
    )


def label_merge_summary(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count distinct labels, including null, before and after canonicalization."""
    labels = _spellings(Project(spark, data_dir, workspace)).groupBy("label").count()
    counts = labels.agg(
        total("count").alias("raw_labels"), F.count("*").alias("canonical_labels")
    )
    return counts.withColumn(
        "collapsed", F.col("raw_labels") - F.col("canonical_labels")
    )


def label_spelling_audit(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List each raw label's canonical label and per-source counts to find missing mappings."""
    project = Project(spark, data_dir, workspace)

    def load_raw_labels(source: str, is_current: bool) -> DataFrame:
        tickets = normalize(project.table(source))
        return tickets.select("problem", F.lit(is_current).alias("is_current")).dropna()

    raw_labels = load_raw_labels("tickets_current", True).union(
        load_raw_labels("tickets_historic", False)
    )
    raw_label_counts = raw_labels.groupBy("problem").agg(
        F.count_if("is_current").alias("current_tickets"),
        F.count_if(~F.col("is_current")).alias("historic_tickets"),
    )
    return with_label(
        raw_label_counts, project.table("label_map"), flag="is_mapped"
    ).select("problem", "label", "is_mapped", "current_tickets", "historic_tickets")


def _spellings(project: Project) -> DataFrame:
    return project.add_label(project.tickets().groupBy("problem").count())
