"""Ticket volumes, top categories and distinctive terms by borough and district."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once, total
from ticketloom.functions.text import match_canonical_name
from ticketloom.operators.durations import (
    MAX_PLAUSIBLE_HOURS,
    hour_histogram,
    median_hours,
    with_resolution_hours,
)
from ticketloom.operators.lift import top_terms_by_lift
from ticketloom.operators.ranking import most_frequent
from ticketloom.operators.spatial import DistrictMap
from ticketloom.operators.tokens import filter_by_token_count
from ticketloom.project import BOROUGHS, CORPUS_INPUTS, Project
from ticketloom.session import run_concurrently
from ticketloom.sources.workspace import Output

# Number of labels and terms per borough profile, and a term's minimum count within the borough.
PROFILE_LABELS = 5
PROFILE_TERMS = 15
PROFILE_MIN_OCCURRENCES = 100


def borough_profiles(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    boroughs: Sequence[str] = BOROUGHS,
) -> DataFrame:
    """Return each borough's ticket volume, top categories and top terms by lift."""
    return ensure_borough_profiles(Project(spark, data_dir, workspace), boroughs).table(
        "profiles"
    )


def borough_headline(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    boroughs: Sequence[str] = BOROUGHS,
) -> DataFrame:
    """Return the citywide ticket volume and the boroughs with the highest and lowest volume."""
    corpus = Project(spark, data_dir, workspace).corpus(labels=False)
    volume = F.col("count")
    return (
        _filter_known_boroughs(corpus, boroughs)
        .groupBy("borough")
        .count()
        .agg(
            total(volume).alias("total_tickets"),
            F.min_by("borough", F.struct(-volume, "borough")).alias("highest_borough"),
            F.max(volume).alias("highest_tickets"),
            F.min_by("borough", F.struct(volume, "borough")).alias("lowest_borough"),
            F.min(volume).alias("lowest_tickets"),
        )
    )


def assign_districts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Spatially join each ticket to every district containing it. Boundaries are exclusive."""
    project = Project(spark, data_dir, workspace)
    points = project.tickets().select("unique_key", "latitude", "longitude")
    return DistrictMap(project.table("districts")).place(points)


def district_fingerprints(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    limit: int = 10,
    min_occurrences: int = 50,
) -> DataFrame:
    """Return each district's top terms by lift over their citywide frequency."""
    project = Project(spark, data_dir, workspace)
    tickets = DistrictMap(project.table("districts")).place(
        project.corpus(labels=False)
    )
    return top_terms_by_lift(tickets, "district", min_occurrences, limit)


def district_profiles(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each district's ticket volume, top category and median resolution time."""
    project = Project(spark, data_dir, workspace)
    districts = project.table("districts")
    tickets = (
        DistrictMap(districts)
        .place(project.corpus(tokens=False))
        .dropna(subset="district")
    )
    durations = with_resolution_hours(tickets, MAX_PLAUSIBLE_HOURS).select(
        "district", "label", "resolution_hours"
    )
    tickets = durations.checkpoint()

    # A single scan feeds the volumes, the label counts and the first stage of the medians.
    counts = hour_histogram(tickets, "district", "label").checkpoint()
    volumes = counts.groupBy("district").agg(F.sum("tickets").alias("tickets"))
    top_labels = most_frequent(
        counts.dropna(subset="label"),
        "label",
        1,
        ["district"],
        "top_label_tickets",
        "tickets",
    )
    return (
        districts.select(F.col("boro_cd").alias("district"))
        .join(volumes, "district", "left")
        .join(top_labels, "district", "left")
        .join(median_hours(tickets, "district", histogram=counts), "district", "left")
        .withColumnsRenamed({"label": "top_label", "rows_used": "resolved"})
        .select(
            "district",
            "tickets",
            "top_label",
            "top_label_tickets",
            "resolved",
            "median_hours",
        )
        .fillna(0, ["tickets", "top_label_tickets", "resolved"])
    )


def ensure_borough_profiles(
    project: Project, boroughs: Sequence[str] = BOROUGHS
) -> Output:
    """Build the `profiles` table and the `volumes`, `fingerprints` and `summary` JSON if needed."""

    def build(output: Output) -> None:
        tickets = _filter_known_boroughs(project.corpus(), boroughs)
        counts, terms = run_concurrently(
            project.spark,
            lambda: tickets.groupBy("borough", "label").count().checkpoint(),
            lambda: top_terms_by_lift(
                tickets, "borough", PROFILE_MIN_OCCURRENCES, PROFILE_TERMS
            ),
        )
        volumes = counts.groupBy("borough").agg(F.sum("count").alias("tickets"))
        labels = most_frequent(
            counts.dropna(), "label", PROFILE_LABELS, ["borough"], "n", "count"
        )
        entries = _entries(labels, "label").unionByName(
            _entries(terms.withColumnRenamed("occurrences", "n"), "term"),
            allowMissingColumns=True,
        )
        output.write_table("profiles", entries.join(volumes, "borough"))
        _write_profile_documents(dict(sorted(volumes.collect())), output)

    cache_key = project.stamp(*CORPUS_INPUTS, boroughs=boroughs)
    return project.workspace.ensure("borough_profiles", cache_key, build)


def _filter_known_boroughs(corpus: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    normalized = filter_by_token_count(corpus).withColumn(
        "borough", evaluate_once(match_canonical_name("borough", boroughs))
    )
    return normalized.filter(F.col("borough").isNotNull())


def _entries(ranked: DataFrame, kind: str) -> DataFrame:
    renamed = ranked.withColumnRenamed(kind, "name")
    return renamed.select(
        "borough", F.lit(kind).alias("kind"), *renamed.drop("borough").columns
    )


def _write_profile_documents(volumes: dict[str, int], output: Output) -> None:
    borough_stats = {
        name: {"tickets": count, "top_categories": []}
        for name, count in volumes.items()
    }
    fingerprints: dict[str, list] = {name: [] for name in volumes}
    for row in sorted(output.table("profiles").collect()):
        if row.kind == "label":
            borough_stats[row.borough]["top_categories"].append(
                {"label": row.name, "tickets": row.n}
            )
        else:
            fingerprints[row.borough].append(
                {"term": row.name, "lift": row.lift, "uses": row.n}
            )
    output.facts["rows"] = sum(volumes.values())
    output.write_json("volumes", borough_stats)
    output.write_json("fingerprints", fingerprints)
    output.write_json("summary", {**output.facts, "tickets_per_borough": volumes})
