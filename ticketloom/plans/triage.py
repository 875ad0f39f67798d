"""Triage jobs that predict the category and expected resolution time of new requests."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.functions.expressions import complex_literal
from ticketloom.functions.text import match_canonical_name
from ticketloom.functions.times import HOURS_PER_DAY, speed_bucket
from ticketloom.operators.durations import median_hours, resolved, with_median_hours
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.pulse import PULSE_SIZE, agreeing, get_latest_tickets
from ticketloom.operators.ranking import global_window, ranked_list
from ticketloom.operators.scoring import UNCLASSIFIED
from ticketloom.operators.small_tables import empty_table
from ticketloom.plans.geography import ensure_borough_profiles
from ticketloom.plans.regression import ResolutionModels
from ticketloom.project import BOROUGHS, Project
from ticketloom.session import run_concurrently
from ticketloom.sources.tables import RAW_SOURCES, read_table
from ticketloom.sources.tickets import normalize

log = logging.getLogger(__name__)

# Workspace outputs used to enrich a free-text request: output name -> (table, required schema).
_CONTEXT_TABLES = {
    "regression_medians": (
        "regression_medians",
        "label string, rows_used long, median_hours double",
    ),
    "borough_profiles": (
        "profiles",
        "borough string, kind string, rank int, name string, lift double, tickets long",
    ),
}


def serve_text_report(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
    text: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Predict the top three categories per text, with the median resolution time of the first.

    Reads the ticket feed unless a `table` or a single `text` is given.
    """
    project = Project(spark, data_dir, workspace)
    model = project.served_classifier(model_dir)
    prediction_cols = [
        F.get("ranking", i)[field].alias(f"{field}_{i + 1}")
        for i in range(3)
        for field in ("label", "probability")
    ]
    predictions = model.rank(_prepare_requests(project, text, table), 3).select(
        "unique_key", *prediction_cols
    )

    def compute_medians() -> DataFrame:
        history = resolved(
            project.corpus(tokens=False).filter(F.col("label").isin(model.labels))
        )
        return median_hours(history, "label").select(
            "label", "rows_used", "median_hours"
        )

    name = "served_medians"
    fingerprint = project.stamp(*RAW_SOURCES, "label_map", labels=model.labels)
    medians = project.workspace.ensure_table(name, fingerprint, compute_medians).table(
        name
    )
    enriched = join_lookup(
        predictions, medians.withColumnRenamed("label", "label_1"), ["label_1"]
    )
    enriched = enriched.fillna(0, ["rows_used"])
    return enriched.withColumn("median_days", F.col("median_hours") / HOURS_PER_DAY)


def triage_requests(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
    table: str | None = None,
    text: str | None = None,
    borough: str | None = None,
    boroughs: Sequence[str] = BOROUGHS,
) -> DataFrame:
    """Return each request's top two categories, expected resolution time and borough profile.

    Reads the ticket feed unless a `table`, or a single `text` with its `borough`, is given.
    """
    project = Project(spark, data_dir, workspace)
    ranked = project.served_classifier(model_dir).rank(
        _prepare_requests(project, text, table, borough), 2
    )
    ranking = F.when(F.size("tokens") > 0, F.col("ranking"))
    predictions = ranked.select(
        "unique_key",
        match_canonical_name("borough", boroughs).alias("borough"),
        ranking[0].label.alias("predicted_category"),
        ranking[0].probability.alias("confidence"),
        F.get(ranking, 1).label.alias("runner_up"),
    )
    enriched = _with_context(predictions, *_ensure_context(project, boroughs))
    return enriched.drop("borough", "borough_lifts")


def triage_typed_request(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
    text: str | None = None,
    borough: str | None = None,
    boroughs: Sequence[str] = BOROUGHS,
) -> DataFrame:
    """Return the top five categories, expected resolution time and borough profile for free text.

    With `text`, enrichment uses already published workspace outputs and no tickets are read.
    Unavailable outputs are listed in the `missing` column, and partial results are still returned.
    Without `text`, the outputs are published first and every search phrase is triaged.
    Without `borough`, each request yields one row per borough.
    """
    project = Project(spark, data_dir, workspace)
    if text is None:
        requests = project.table("probe_phrases").select("probe_id", "phrase")
        (medians, profiles), extra_cols = _ensure_context(project, boroughs), []
    else:
        requests = spark.range(1).select(F.lit(None).cast("long"), F.lit(text))
        medians, profiles, missing_outputs = _load_published_context(project)
        extra_cols = [
            complex_literal(missing_outputs, "array<string>").alias("missing")
        ]

    tokenised = project.add_tokens(requests.toDF("probe_id", "problem_detail"))
    ranking = F.when(F.size("tokens") > 0, F.col("ranking"))
    borough_cols = [
        match_canonical_name(F.lit(name), boroughs)
        for name in ([borough] if borough else boroughs)
    ]
    predictions = (
        project.served_classifier(model_dir)
        .rank(tokenised, 5)
        .select(
            "probe_id",
            F.explode(F.array(*borough_cols)).alias("borough"),
            "tokens",
            ranking["label"].alias("labels"),
            ranking["probability"].alias("probabilities"),
            ranking[0].label.alias("predicted_category"),
        )
    )
    enriched = _with_context(predictions, medians, profiles)
    return enriched.drop("predicted_category", "expected_days").select("*", *extra_cols)


def live_pulse(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    model_dir: str | None = None,
    size: int = PULSE_SIZE,
) -> DataFrame:
    """Classify the latest tickets and report the agreement rate between predictions and labels."""
    project = Project(spark, data_dir, workspace)
    latest_tickets = get_latest_tickets(project.table("ticket_feed"), size)
    latest_tickets = project.add_tokens(project.add_label(latest_tickets))
    window = global_window()
    return (
        project.served_classifier(model_dir)
        .predict(latest_tickets, UNCLASSIFIED)
        .select(
            "rank",
            "unique_key",
            "created_date",
            "borough",
            "problem_detail",
            F.col("label").alias("actual_category"),
            "predicted_category",
            (agreeing().over(window) / F.count("*").over(window)).alias("agreement"),
            F.max("created_date").over(window).alias("most_recent"),
        )
    )


def _prepare_requests(
    project: Project, text: str | None, table: str | None, borough: str | None = None
) -> DataFrame:
    if text is not None:
        literal_cols = {"problem_detail": F.lit(text), "borough": F.lit(borough)}
        requests = project.spark.range(1).withColumns(literal_cols)
    else:
        requests = (
            read_table(project.spark, table) if table else project.table("ticket_feed")
        )
    return project.add_tokens(normalize(requests))


def _ensure_context(project: Project, boroughs: Sequence[str]) -> list[DataFrame]:
    """Load the resolution medians and borough profiles, building them if missing or stale."""
    return run_concurrently(
        project.spark,
        lambda: ResolutionModels(project).medians(),
        lambda: ensure_borough_profiles(project, boroughs).table("profiles"),
    )


def _load_published_context(project: Project) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the last published medians and borough profiles, plus the names of missing outputs."""
    tables, missing_outputs = [], []
    for name, (table, schema) in _CONTEXT_TABLES.items():
        if output := project.workspace.latest(name):
            tables.append(output.table(table))
        else:
            log.warning("%s is not published yet; run_all_phases builds it", name)
            tables.append(empty_table(project.spark, StructType.fromDDL(schema)))
            missing_outputs.append(name)
    return *tables, missing_outputs


def _with_context(
    predictions: DataFrame, medians: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add the expected resolution time per `predicted_category` and the profile per `borough`."""
    hours = F.when(F.col("predicted_category").isNotNull(), F.col("expected_hours"))
    medians = medians.withColumnRenamed("label", "predicted_category")
    enriched = with_median_hours(
        predictions, medians, "predicted_category", "expected_hours"
    )
    enriched = enriched.drop("is_fallback").withColumns(
        {
            "expected_hours": hours,
            "expected_days": hours / HOURS_PER_DAY,
            "speed": speed_bucket(hours),
        }
    )

    is_top_label = (F.col("kind") == "label") & (F.col("rank") <= 3)
    is_top_term = (F.col("kind") == "term") & (F.col("rank") <= 10)
    borough_summary = profiles.groupBy("borough").agg(
        F.max("tickets").alias("borough_tickets"),
        ranked_list("name", is_top_label).alias("borough_labels"),
        ranked_list("name", is_top_term).alias("borough_terms"),
        ranked_list("lift", is_top_term).alias("borough_lifts"),
    )
    return join_lookup(enriched, borough_summary, ["borough"])
