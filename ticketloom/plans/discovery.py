"""Jobs that cluster tickets from scratch using word vectors and sentence embeddings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators import cluster_profiles as profiles
from ticketloom.operators.kmeans import Centers, run_lloyd, initialize_centers
from ticketloom.operators.points import Points
from ticketloom.operators.ranking import ranked_list
from ticketloom.operators.silhouette import silhouette_sums
from ticketloom.operators.small_tables import table_from_columns
from ticketloom.operators.tokens import join_by_tokens
from ticketloom.operators.word_vectors import SkipGramSettings, WordVectors
from ticketloom.plans.words import (
    MIN_SENTENCE_TOKENS,
    WORD_VECTORS,
    ensure_word_vectors,
    load_sentences,
)
from ticketloom.project import CORPUS_INPUTS, Project
from ticketloom.session import run_concurrently
from ticketloom.sources.files import digest
from ticketloom.sources.workspace import Output

# Candidate values of k for the k-means sweep.
CLUSTER_COUNTS = (5, 10, 15, 20, 25, 30)


class KMeansSweep:
    """A persisted k-means sweep: tables `sweep` (k, silhouette) and `saved_centers` (best k)."""

    def __init__(
        self,
        project: Project,
        name: str,
        stamp: str,
        load_points: Callable[[], Points],
        ks: Sequence[int],
    ):
        ks = sorted(set(ks))

        def build(output: Output) -> None:
            points = load_points()
            fits = run_lloyd(points, initialize_centers(points, ks))
            row_count = int(fits[0].sizes.sum())
            scores = [
                float(sums.sum() / row_count) for sums in silhouette_sums(points, fits)
            ]
            best_idx = scores.index(max(scores))
            output.facts.update(
                rows=row_count, best_k=ks[best_idx], silhouette=scores[best_idx]
            )
            sweep = {"k": pa.array(ks, pa.int32()), "silhouette": scores}
            output.write_tables(
                {
                    "sweep": table_from_columns(project.spark, sweep),
                    "saved_centers": fits[best_idx].centers.to_table(project.spark),
                }
            )

        self.output = project.workspace.ensure(name, digest(stamp, ks), build)

    def centers(self) -> Centers:
        """Load the cluster centers for the best k."""
        return Centers.from_table(self.output.table("saved_centers"))

    def memberships(self, members: DataFrame) -> DataFrame:
        """Return cluster assignments as (unique_key, label, cluster, k, silhouette)."""
        return members.select(
            "unique_key",
            "label",
            F.col("cluster_id").cast("int").alias("cluster"),
            F.lit(self.output.facts["best_k"]).alias("k"),
            F.lit(self.output.facts["silhouette"]).alias("silhouette"),
        )

    def write_summary(
        self, clusters: DataFrame, output: Output, **metadata: object
    ) -> None:
        """Write the sweep results and cluster profiles to the `summary` JSON document."""
        output.facts.update(self.output.facts, **metadata)
        details = {
            "sweep": [
                row.asDict() for row in sorted(self.output.table("sweep").collect())
            ],
            "clusters": [
                row.asDict(recursive=True) for row in sorted(clusters.collect())
            ],
        }
        output.write_json("summary", {**output.facts, **details})


class _WordEmbeddingSpace:
    """Persisted word vectors and a k-means sweep over the tickets' mean word vectors.

    The corpus is aggregated once into `labelled` (tokens, label, copies), then rolled up to `texts`.
    """

    def __init__(self, project: Project, ks: Sequence[int], settings: SkipGramSettings):
        def build(output: Output) -> None:
            groups = load_sentences(project, labels=True).groupBy("tokens", "label")
            labelled = output.write_table(
                "labelled", groups.agg(F.count("*").alias("copies"))
            )
            output.write_table(
                "texts", labelled.groupBy("tokens").agg(F.sum("copies").alias("copies"))
            )

        counts = project.workspace.ensure(
            "folded_sentences", project.stamp(*CORPUS_INPUTS), build
        )
        self.labelled = counts.table("labelled")
        self._texts = counts.table("texts")
        vectors_output = ensure_word_vectors(project, settings, self._texts)
        self._vectors = WordVectors(
            vectors_output.table(WORD_VECTORS), settings.vector_size
        )
        self._workspace = project.workspace

        def load_points() -> Points:
            return Points(self._vectors.embed(self._texts), "vector", weight="copies")

        self.sweep = KMeansSweep(
            project, "word_sweep", vectors_output.path, load_points, ks
        )

    def place(self, tickets: DataFrame) -> DataFrame:
        """Add `known_tokens`, `cluster_id` and `squared_distance` to any rows with `tokens`."""
        assigned = self._vectors.embed(tickets, then=self.sweep.centers().closest)
        return assigned.select("*", "vector.*").drop("vector")

    def look_up(self, tickets: DataFrame) -> DataFrame:
        """Join `cluster_id` onto corpus rows from a lookup computed once per distinct text."""
        name = "text_clusters"
        stamp = digest(self.sweep.output.path)
        lookup_output = self._workspace.ensure_table(
            name, stamp, lambda: self.place(self._texts).select("tokens", "cluster_id")
        )
        return join_by_tokens(tickets, lookup_output.table(name))


def discover_latent_issues(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    ks: Sequence[int] = CLUSTER_COUNTS,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Cluster tickets by their word vectors to find issues that span categories."""
    project = Project(spark, data_dir, workspace)
    space = _WordEmbeddingSpace(project, ks, settings)
    _ensure_issue_report(project, space)
    return space.sweep.memberships(space.look_up(load_sentences(project, labels=True)))


def latent_issue_profiles(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    ks: Sequence[int] = CLUSTER_COUNTS,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Return the size, top terms, top labels and label entropy of each discovered issue."""
    report = ensure_latent_issues(Project(spark, data_dir, workspace), ks, settings)
    return report.table("clusters").withColumn("top_labels", F.col("top_labels.label"))


def place_feed_in_issues(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    table: str | None = None,
    ks: Sequence[int] = CLUSTER_COUNTS,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Assign tickets from the feed, or from another `table`, to the existing issue clusters."""
    project = Project(spark, data_dir, workspace)
    assigned = _WordEmbeddingSpace(project, ks, settings).place(
        project.new_tickets(table)
    )
    has_enough_tokens = F.size("tokens") >= MIN_SENTENCE_TOKENS
    return assigned.select(
        "unique_key",
        "label",
        F.size("tokens").alias("n_tokens"),
        "known_tokens",
        F.when(has_enough_tokens, F.col("cluster_id").cast("int")).alias("cluster"),
        F.when(has_enough_tokens, F.col("squared_distance")).alias("squared_distance"),
    )


def cluster_sentence_vectors(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    ks: Sequence[int] = CLUSTER_COUNTS,
) -> DataFrame:
    """Cluster tickets by their sentence embeddings and persist the assignments."""
    sweep, clustered = _ensure_sentence_space(Project(spark, data_dir, workspace), ks)
    return sweep.memberships(clustered.table("ticket_vectors"))


def embedding_space_comparison(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    ks: Sequence[int] = CLUSTER_COUNTS,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Compare the silhouette scores of word vectors and sentence embeddings for each k."""
    project = Project(spark, data_dir, workspace)
    word_output, sentence_output = run_concurrently(
        spark,
        lambda: _WordEmbeddingSpace(project, ks, settings).sweep.output,
        lambda: _ensure_sentence_sweep(project, ks).output,
    )
    word_scores = word_output.table("sweep").toDF("k", "word_silhouette")
    score_diff = F.col("sentence_silhouette") - F.col("word_silhouette")
    scores = word_scores.join(
        sentence_output.table("sweep").toDF("k", "sentence_silhouette"), "k"
    )
    return scores.withColumns(
        {
            "advantage": score_diff,
            "advantage_pct": 100 * F.try_divide(score_diff, "word_silhouette"),
            "best_for_words": F.col("k") == word_output.facts["best_k"],
            "best_for_sentences": F.col("k") == sentence_output.facts["best_k"],
        }
    )


def ensure_latent_issues(
    project: Project,
    ks: Sequence[int] = CLUSTER_COUNTS,
    settings: SkipGramSettings = SkipGramSettings(),
) -> Output:
    """Materialize the word vectors, sweep and issue report if needed, and return the report."""
    return _ensure_issue_report(project, _WordEmbeddingSpace(project, ks, settings))


def ensure_sentence_clusters(
    project: Project, ks: Sequence[int] = CLUSTER_COUNTS
) -> Output:
    """Materialize the embeddings, sweep and assignments if needed, and return the assignments."""
    return _ensure_sentence_space(project, ks)[1]


def _ensure_issue_report(project: Project, space: _WordEmbeddingSpace) -> Output:
    def build(output: Output) -> None:
        members = space.look_up(space.labelled).checkpoint()
        counts = profiles.label_counts(members, weight="copies")
        terms = profiles.top_terms(members, weight="copies").groupBy("cluster_id")
        entropy = profiles.label_entropy(counts).select(
            "cluster_id", "entropy", "is_widest"
        )
        summaries = (
            profiles.summarize_clusters(counts)
            .join(terms.agg(ranked_list("term").alias("top_terms")), "cluster_id")
            .join(entropy, "cluster_id", "left")
        )
        clusters = output.write_table(
            "clusters", summaries.fillna(False, ["is_widest"])
        )
        max_entropy_row = clusters.filter("is_widest").first()
        space.sweep.write_summary(
            clusters,
            output,
            widest_cluster=max_entropy_row and max_entropy_row.cluster_id,
        )

    stamp = project.stamp("label_map", sweep=space.sweep.output.path)
    return project.workspace.ensure("latent_issues", stamp, build)


def _ensure_sentence_sweep(project: Project, ks: Sequence[int]) -> KMeansSweep:
    def load_points() -> Points:
        return Points(project.table("ticket_vectors"), "embedding")

    return KMeansSweep(
        project, "sentence_sweep", project.stamp("ticket_vectors"), load_points, ks
    )


def _ensure_sentence_space(
    project: Project, ks: Sequence[int]
) -> tuple[KMeansSweep, Output]:
    def store_embeddings() -> Output:
        return project.workspace.ensure_table(
            "sentence_vectors",
            project.stamp("ticket_vectors", "label_map"),
            lambda: project.add_label(project.table("ticket_vectors")),
        )

    vectors_output, sweep = run_concurrently(
        project.spark, store_embeddings, lambda: _ensure_sentence_sweep(project, ks)
    )

    def build(output: Output) -> None:
        assigned = sweep.centers().assign(
            vectors_output.table("sentence_vectors"), "embedding"
        )
        members = output.write_table("ticket_vectors", assigned)
        sweep.write_summary(
            profiles.summarize_clusters(profiles.label_counts(members)), output
        )

    stamp = digest(vectors_output.path, sweep.output.path)
    return sweep, project.workspace.ensure("sentence_clusters", stamp, build)
