"""Semantic search over tickets, using embeddings from an external sentence encoder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.neighbours import (
    MAX_NPROBE,
    NEIGHBOURS,
    TicketIndex,
    find_exact_neighbours,
)
from ticketloom.operators.vector_index import CellTree
from ticketloom.project import Project
from ticketloom.sources.workspace import Output


def probe_retrieval(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    top: int = NEIGHBOURS,
) -> DataFrame:
    """Find the `top` most similar tickets per search phrase by exact nearest-neighbour search."""
    project = Project(spark, data_dir, workspace)
    tickets = project.add_label(project.table("ticket_vectors"))
    tickets = tickets.select("unique_key", "problem_detail", "label", "embedding")
    return find_exact_neighbours(project.table("probe_phrases"), tickets, top).select(
        "probe_id",
        "rank",
        "phrase",
        "unique_key",
        "label",
        "problem_detail",
        "similarity",
    )


def probe_retrieval_approx(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Find three approximate nearest neighbours per search phrase in the persisted ticket index."""
    project = Project(spark, data_dir, workspace)
    return ensure_ticket_index(project).search(project.table("probe_phrases"))


def similar_tickets(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    max_reach: int = MAX_NPROBE,
) -> DataFrame:
    """Find three approximate nearest neighbours per embedded ticket in the persisted index.

    The number of cells probed per ticket (nprobe) is chosen by a calibration run and capped at
    `max_reach`.
    """
    project = Project(spark, data_dir, workspace)
    index = replace(ensure_ticket_index(project), max_reach=max_reach)
    calibration = project.workspace.ensure(
        "ticket_index_reach",
        project.stamp("ticket_vectors", max_reach=max_reach),
        lambda output: output.facts.update(reach=index.calibrated().reach),
    )
    return replace(index, reach=calibration.facts["reach"]).neighbours(
        project.table("ticket_vectors")
    )


def ensure_ticket_index(project: Project) -> TicketIndex:
    """Load the ticket embedding index, building it first if it is missing or stale."""

    def build(output: Output) -> None:
        index = TicketIndex.build(project.table("ticket_vectors"))
        output.write_tables({"pivots": index.tree.pivots, "members": index.members})
        output.facts["levels"] = index.tree.levels

    index_output = project.workspace.ensure(
        "ticket_index", project.stamp("ticket_vectors"), build
    )
    tree = CellTree(index_output.table("pivots"), index_output.facts["levels"])
    return TicketIndex(tree, index_output.table("members"))
