"""Word vector training on ticket text, with derived ticket embeddings and synonym lookup."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators.tokens import filter_by_token_count
from ticketloom.operators.word_vectors import (
    SkipGramSettings,
    WordVectors,
    deduplicate_texts,
    fit_word_vectors,
)
from ticketloom.project import TEXT_INPUTS, Project
from ticketloom.sources.workspace import Output

WORD_VECTORS = "word_vectors"
MIN_SENTENCE_TOKENS = 2

# Words from different categories, plus one out-of-vocabulary word.
PROBE_WORDS = ("mouse", "stereo", "crater", "dripping", "mural", "branch", "zeppelin")


def word_vectors(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Train skip-gram vectors for all frequent words and persist them as a table."""
    return ensure_word_vectors(Project(spark, data_dir, workspace), settings).table(
        WORD_VECTORS
    )


def ticket_word_vectors(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Embed each ticket with at least two tokens as the mean of its word vectors."""
    project = Project(spark, data_dir, workspace)
    vectors = ensure_word_vectors(project, settings).table(WORD_VECTORS)
    embedded = WordVectors(vectors, settings.vector_size).embed(load_sentences(project))
    return embedded.select(
        "unique_key", F.size("tokens").alias("n_tokens"), "known_tokens", "vector"
    )


def word_synonyms(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    probes: Sequence[str] = PROBE_WORDS,
    limit: int = 5,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """List the nearest neighbours of each probe word as a sanity check on the vectors."""
    vectors = word_vectors(spark, data_dir, workspace, settings=settings)
    return WordVectors(vectors, settings.vector_size).synonyms(probes, limit)


def load_sentences(project: Project, *, labels: bool = False) -> DataFrame:
    """Load the tickets with enough tokens to form a word-context pair."""
    return filter_by_token_count(project.corpus(labels=labels), MIN_SENTENCE_TOKENS)


def ensure_word_vectors(
    project: Project,
    settings: SkipGramSettings = SkipGramSettings(),
    texts: DataFrame | None = None,
) -> Output:
    """Return the word vector output, training the vectors first if they are missing or stale.

    Callers that have already deduplicated the result of `load_sentences` can pass it as `texts`.
    """

    def train() -> DataFrame:
        unique_texts = (
            deduplicate_texts(load_sentences(project)).checkpoint()
            if texts is None
            else texts
        )
        return fit_word_vectors(unique_texts, settings)

    fingerprint = project.stamp(*TEXT_INPUTS, **asdict(settings))
    return project.workspace.ensure_table(WORD_VECTORS, fingerprint, train)
