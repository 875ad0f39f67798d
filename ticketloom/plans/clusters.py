"""Jobs that apply, profile and refit a saved clustering of the sentence embeddings.

Every job accepts `centers_dir` to load cluster centers saved by another job instead of those in the
data directory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.operators import cluster_profiles as profiles
from ticketloom.operators.kmeans import (
    ITERATIONS,
    Centers,
    compute_cluster_stats,
    run_lloyd,
)
from ticketloom.operators.points import Points
from ticketloom.operators.silhouette import (
    estimate_euclidean_silhouette,
    has_silhouette,
    silhouette_sums,
)
from ticketloom.project import Project
from ticketloom.sources.workspace import Output


def assign_clusters(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    centers_dir: str | None = None,
) -> DataFrame:
    """Assign each embedded ticket to the nearest saved cluster center, without refitting."""
    project = Project(spark, data_dir, workspace)
    members = project.add_label(_assign_cluster_members(project, centers_dir))
    return members.select("unique_key", "label", "cluster_id", "squared_distance")


def refine_centers(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    centers_dir: str | None = None,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Refit the saved centers on the current embeddings and persist them with the same schema."""
    project = Project(spark, data_dir, workspace)
    initial = _load_centers(project, centers_dir)

    def build(output: Output) -> None:
        [fitted] = run_lloyd(_load_points(project), [initial], iterations)
        table = fitted.centers.to_table(spark, members=fitted.sizes)
        output.write_tables(
            {"saved_centers": table.drop("members"), "sizes": table.drop("center")}
        )

    stamp = project.stamp(
        "ticket_vectors",
        start=[initial.ids.tolist(), initial.matrix.tolist()],
        iterations=iterations,
    )
    stored = project.workspace.ensure("refined_centers", stamp, build)
    refined = stored.table("saved_centers").join(stored.table("sizes"), "cluster_id")
    coordinates = F.posexplode("center").alias("position", "value")
    return refined.select("cluster_id", coordinates, "members")


def cluster_top_terms(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    centers_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the most frequent terms in each cluster."""
    project = Project(spark, data_dir, workspace)
    return profiles.top_terms(
        project.add_tokens(_assign_cluster_members(project, centers_dir)), limit
    )


def cluster_label_crosstab(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    centers_dir: str | None = None,
) -> DataFrame:
    """Cross-tabulate clusters against the official categories, as fractions of each cluster."""
    return profiles.label_shares(
        _label_counts(Project(spark, data_dir, workspace), centers_dir)
    )


def cluster_top_labels(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    centers_dir: str | None = None,
) -> DataFrame:
    """Return each cluster's size and its three most frequent labels."""
    counts = _label_counts(Project(spark, data_dir, workspace), centers_dir)
    return profiles.top_three_labels(counts)


def cluster_entropy(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    centers_dir: str | None = None,
) -> DataFrame:
    """Compute the label entropy of each cluster and flag the highest."""
    return profiles.label_entropy(
        _label_counts(Project(spark, data_dir, workspace), centers_dir)
    )


def cluster_silhouette(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    centers_dir: str | None = None,
) -> DataFrame:
    """Compute exact per-cluster and overall silhouette scores using squared Euclidean distance."""
    project = Project(spark, data_dir, workspace)
    points = _load_points(project)
    [clustering] = compute_cluster_stats(points, [_load_centers(project, centers_dir)])
    [sums] = silhouette_sums(points, [clustering])
    overall_score = float(sums.sum() / np.maximum(clustering.sizes.sum(), 1))
    is_defined = F.lit(has_silhouette(clustering))
    clusters = clustering.centers.to_table(spark, members=clustering.sizes, sum=sums)
    return clusters.filter(F.col("members") > 0).select(
        "cluster_id",
        "members",
        F.when(is_defined, F.col("sum") / F.col("members")).alias("silhouette"),
        F.when(is_defined, overall_score).alias("overall_silhouette"),
    )


def cluster_silhouette_approx(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    centers_dir: str | None = None,
) -> DataFrame:
    """Estimate the Euclidean silhouette score, as the exact value needs all pairwise distances."""
    project = Project(spark, data_dir, workspace)
    points = _load_points(project)
    [clustering] = compute_cluster_stats(points, [_load_centers(project, centers_dir)])
    estimate = (
        estimate_euclidean_silhouette(points, clustering)
        if has_silhouette(clustering)
        else None
    )
    return clustering.centers.to_table(spark, members=clustering.sizes).agg(
        F.sum("members").alias("vectors"),
        F.count_if(F.col("members") > 0).alias("clusters"),
        F.lit(estimate).cast("double").alias("silhouette"),
    )


def _load_centers(project: Project, centers_dir: str | None) -> Centers:
    return Centers.from_table(project.table("saved_centers", centers_dir))


def _load_points(project: Project) -> Points:
    return Points(project.table("ticket_vectors"), "embedding")


def _assign_cluster_members(project: Project, centers_dir: str | None) -> DataFrame:
    return _load_centers(project, centers_dir).assign(
        project.table("ticket_vectors"), "embedding"
    )


def _label_counts(project: Project, centers_dir: str | None) -> DataFrame:
    return profiles.label_counts(
        project.add_label(_assign_cluster_members(project, centers_dir))
    )
