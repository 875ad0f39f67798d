"""Emerging issue detection: spikes in term counts and ticket volume over historical baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once
from ticketloom.functions.text import match_canonical_name
from ticketloom.operators.spikes import SpikeRule, find_spikes, get_time_span
from ticketloom.operators.volumes import VolumeRule, daily_counts, with_anomalies
from ticketloom.project import BOROUGHS, Project


def term_spikes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    rule: SpikeRule = SpikeRule(),
) -> DataFrame:
    """Detect term spikes, using only the periods in which a term occurs as its baseline."""
    project = Project(spark, data_dir, workspace)
    return find_spikes(
        project.corpus(labels=False), get_time_span(project.tickets()), rule
    )


def term_spikes_zero_filled(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    rule: SpikeRule = SpikeRule(),
) -> DataFrame:
    """Detect term spikes, zero-filling missing periods so that new terms are also flagged."""
    project = Project(spark, data_dir, workspace)
    time_span = get_time_span(project.tickets())
    return find_spikes(project.corpus(labels=False), time_span, rule, zero_fill=True)


def borough_term_spikes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    rule: SpikeRule = SpikeRule(),
    boroughs: Sequence[str] = BOROUGHS,
) -> DataFrame:
    """Detect per-borough term spikes, which city-wide counts can mask."""
    project = Project(spark, data_dir, workspace)
    tickets = project.corpus(labels=False)
    tickets = tickets.withColumn(
        "borough", evaluate_once(match_canonical_name("borough", boroughs))
    )
    time_span = get_time_span(project.tickets())
    return find_spikes(
        tickets.dropna(subset="borough"), time_span, rule, ["borough"], zero_fill=True
    )


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    rule: VolumeRule = VolumeRule(),
    boroughs: Sequence[str] = BOROUGHS,
) -> DataFrame:
    """Count daily tickets city-wide, per borough and per category, and flag spikes."""
    tickets = Project(spark, data_dir, workspace).corpus(tokens=False)
    dimensions = {
        "city": F.lit("all"),
        "label": F.col("label"),
        "borough": match_canonical_name("borough", boroughs),
    }
    return with_anomalies(daily_counts(tickets, dimensions).checkpoint(), rule)
