"""Structured Streaming jobs over the ticket feed.

Each job either watches a directory of CSV files or replays the ticket_feed table, depending on
`watch`. When restarted on the same workspace, it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators.pulse import PULSE_SIZE
from ticketloom.operators.scoring import UNCLASSIFIED
from ticketloom.operators.spatial import DistrictMap
from ticketloom.operators.spikes import SpikeRule
from ticketloom.project import TEXT_INPUTS, Project
from ticketloom.streaming.feed_job import STATE_PARTITIONS, FeedStreamingJob, Watch
from ticketloom.streaming.monitors import (
    RecentTicketsView,
    daily_agreement,
    district_volume,
)
from ticketloom.streaming.spikes import TermSpikesView


def stream_classify_tickets(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    watch: Watch = Watch(),
    model_dir: str | None = None,
) -> DataFrame:
    """Classify incoming tickets with the served model and write each one exactly once."""
    project = Project(spark, data_dir, workspace)
    model = project.served_classifier(model_dir)
    fingerprint = project.stamp("lexicon", model=model.fingerprint)
    job = FeedStreamingJob(
        project, "classified_tickets", watch, fingerprint, file_by_file=True
    )
    predictions = model.predict(project.add_tokens(job.feed)).select(
        "unique_key",
        F.col("problem_detail").alias("original_text"),
        "predicted_category",
        "confidence",
        "created_date",
        F.current_timestamp().alias("processed_at"),
    )
    return job.append(predictions)


def stream_class_probabilities(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    watch: Watch = Watch(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming unlabelled tickets and write them with the probability of every category."""
    project = Project(spark, data_dir, workspace)
    model = project.served_classifier(model_dir)
    fingerprint = project.stamp("lexicon", model=model.fingerprint)
    job = FeedStreamingJob(
        project,
        "class_probabilities",
        watch,
        fingerprint,
        labelled=False,
        file_by_file=True,
    )
    return job.append(
        model.distribution(project.add_tokens(job.feed)).select(
            "unique_key",
            "created_date",
            "agency",
            "borough",
            "latitude",
            "longitude",
            "problem_detail",
            "prediction",
            "probability",
        )
    )


def stream_live_pulse(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    watch: Watch = Watch(),
    model_dir: str | None = None,
    size: int = PULSE_SIZE,
) -> DataFrame:
    """Track the agreement rate between predictions and labels over the latest `size` tickets."""
    project = Project(spark, data_dir, workspace)
    model = project.served_classifier(model_dir)

    def classify(tickets: DataFrame) -> DataFrame:
        return model.predict(
            project.add_tokens(project.add_label(tickets)), UNCLASSIFIED
        )

    fingerprint = project.stamp("lexicon", "label_map", model=model.fingerprint)
    job = FeedStreamingJob(project, "live_pulse", watch, fingerprint, settings=size)
    return job.maintain(job.feed, RecentTicketsView(classify, size))


def stream_daily_agreement(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    watch: Watch = Watch(),
    model_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Track volume, agreement and confidence per day and predicted category."""
    project = Project(spark, data_dir, workspace)
    model = project.served_classifier(model_dir)
    fingerprint = project.stamp("lexicon", "label_map", model=model.fingerprint)
    job = FeedStreamingJob(
        project,
        "daily_agreement",
        watch,
        fingerprint,
        state_partitions=state_partitions,
    )
    predictions = model.predict(
        project.add_tokens(project.add_label(job.feed)), UNCLASSIFIED
    )
    return job.upsert(daily_agreement(predictions), ["day", "predicted_category"])


def stream_district_volume(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    watch: Watch = Watch(),
    model_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain running ticket counts per district and predicted category."""
    project = Project(spark, data_dir, workspace)
    model = project.served_classifier(model_dir)
    fingerprint = project.stamp("lexicon", "districts", model=model.fingerprint)
    job = FeedStreamingJob(
        project,
        "district_volume",
        watch,
        fingerprint,
        state_partitions=state_partitions,
    )
    predictions = model.predict(project.add_tokens(job.feed), UNCLASSIFIED)
    with_district = DistrictMap(project.table("districts")).place(predictions)
    return job.upsert(
        district_volume(with_district), ["district", "predicted_category"]
    )


def stream_term_spikes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    watch: Watch = Watch(),
    rule: SpikeRule = SpikeRule(),
) -> DataFrame:
    """Incrementally update term spikes over the historical corpus plus incoming tickets."""
    project = Project(spark, data_dir, workspace)
    job = FeedStreamingJob(
        project, "live_spikes", watch, project.stamp(*TEXT_INPUTS), settings=repr(rule)
    )
    view = TermSpikesView(project.corpus(labels=False), rule, f"{job.home}/log")
    return job.maintain(project.add_tokens(job.feed), view)
