"""Topic modelling of ticket text, independent of the assigned category."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.ranking import ranked_list
from ticketloom.operators.sampling import sample_exactly
from ticketloom.operators.tfidf import MIN_DOCUMENTS, vocabulary
from ticketloom.operators.tokens import filter_by_token_count
from ticketloom.operators.topics import ITERATIONS, TopicModel, fit_topics
from ticketloom.project import TEXT_INPUTS, Project
from ticketloom.sources.workspace import Output

VOCABULARY_SIZE = 2_000


@dataclass(frozen=True)
class TaggingSettings:
    """Hyperparameters of the persisted topic model used to tag tickets."""

    topics: int = 25
    vocabulary_size: int = 10_000
    min_documents: int = MIN_DOCUMENTS
    iterations: int = ITERATIONS


def topic_vocabulary(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Build the topic modelling vocabulary, excluding rare terms such as typos."""
    documents = filter_by_token_count(
        Project(spark, data_dir, workspace).corpus(labels=False), 2
    )
    return vocabulary(documents, vocabulary_size, min_documents)


def model_topics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    table: str | None = None,
    topics: int = 15,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_documents: int = MIN_DOCUMENTS,
    iterations: int = ITERATIONS,
    top_terms: int = 10,
    sample_size: int | None = None,
) -> DataFrame:
    """Fit a topic model on the tickets or on `table`; write each topic's top terms and share."""
    project = Project(spark, data_dir, workspace)
    settings = {
        "topics": topics,
        "vocabulary_size": vocabulary_size,
        "min_documents": min_documents,
        "iterations": iterations,
        "top_terms": top_terms,
        "sample_size": sample_size,
    }

    def build(output: Output) -> None:
        tickets = project.corpus_at(table) if table else project.corpus(labels=False)
        documents = filter_by_token_count(tickets, 2).select("tokens")
        if sample_size is not None:
            documents = sample_exactly(documents, sample_size)
        fit_result = fit_topics(
            documents, topics, vocabulary_size, min_documents, iterations
        )
        terms = fit_result.model.top_terms(top_terms)
        terms_with_share = terms.append_column(
            "share", [fit_result.shares[terms["topic_id"].to_numpy()]]
        )
        topic_terms = output.write_table(
            "topic_terms", spark.createDataFrame(terms_with_share).coalesce(1)
        )

        by_topic = topic_terms.groupBy("topic_id", "share").agg(
            ranked_list("term").alias("terms")
        )
        sorted_topics = sorted(
            by_topic.collect(), key=lambda topic: (-topic.share, topic.topic_id)
        )
        output.facts.update(
            documents=fit_result.documents, terms=len(fit_result.model.terms)
        )
        summary = {
            **output.facts,
            "settings": settings,
            "topics": [row.asDict() for row in sorted_topics],
        }
        output.write_json("summary", summary)

    source_fingerprint = (
        project.files.fingerprint(table) if table else project.stamp(*TEXT_INPUTS)
    )
    fingerprint = project.stamp(source=source_fingerprint, **settings)
    return project.workspace.ensure("topics", fingerprint, build).table("topic_terms")


def ticket_topics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    settings: TaggingSettings = TaggingSettings(),
) -> DataFrame:
    """Fit and persist a topic model on all tickets, then tag each with its dominant topic."""
    project = Project(spark, data_dir, workspace)
    tagged = ensure_topic_model(project, settings).tag(project.corpus())
    return tagged.select(
        "unique_key", "label", "known_tokens", "topic_id", "topic_weight"
    )


def tag_feed_topics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    table: str | None = None,
    settings: TaggingSettings = TaggingSettings(),
) -> DataFrame:
    """Tag tickets from the feed, or from `table` if given, using the persisted topic model."""
    project = Project(spark, data_dir, workspace)
    tagged = ensure_topic_model(project, settings).tag(
        project.new_tickets(table), mixtures=True
    )
    return tagged.select(
        "unique_key", "label", "known_tokens", "topic_id", "mixture", "topic_terms"
    )


def ensure_topic_model(project: Project, settings: TaggingSettings) -> TopicModel:
    """Load the corpus topic model, fitting it first if it is missing, incomplete or stale."""

    def build(output: Output) -> None:
        fit_result = fit_topics(project.corpus(labels=False), **asdict(settings))
        output.write_table("terms", fit_result.model.to_table(project.spark))
        output.write_json("settings", asdict(settings))

    fingerprint = project.stamp(*TEXT_INPUTS, **asdict(settings))
    model_output = project.workspace.ensure("topic_model", fingerprint, build)
    return TopicModel.from_table(model_output.table("terms"), settings.topics)
