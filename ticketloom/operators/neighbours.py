"""Nearest-neighbour search over ticket embeddings, for search phrases and for similar tickets."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once
from ticketloom.functions.hashing import fingerprint, uniform
from ticketloom.functions.vectors import pack_vector
from ticketloom.operators.joins import broadcast_if_small, join_lookup
from ticketloom.operators.matching import Matcher
from ticketloom.operators.ranking import ranked_list, top_per_group
from ticketloom.operators.vector_index import MAX_CELL_ROWS, CellTree, build_cell_tree

NEIGHBOURS = 3

# A match is a hit if its similarity is at most TOLERANCE below the worst exact match. nprobe (`reach`)
# is doubled until recall meets TARGET_RECALL on a sample of CALIBRATION_QUERIES tickets or phrases.
TOLERANCE = 0.02
TARGET_RECALL = 0.95
MIN_RECALL = 0.9
CALIBRATION_QUERIES = 200
INITIAL_NPROBE = 6

# Unless the caller raises it, this bounds the vectors scanned per query, regardless of index size.
MAX_NPROBE = 192

# Phrases are further from the tickets than tickets are from each other, and there are few of them.
INITIAL_PHRASE_NPROBE = 32

_TICKET_MATCHER = Matcher(
    NEIGHBOURS, ["query_key", "query_id"], apart=("query_key", "unique_key")
)
_PHRASE_MATCHER = Matcher(NEIGHBOURS, ["probe_id"])


@dataclass(frozen=True)
class TicketIndex:
    """An approximate nearest-neighbour index: a cell tree over the distinct ticket embeddings.

    `members` is (cell, vector, holders), where `holders` lists a vector's first few ticket keys,
    each with the texts of its first few rows. Top-k results never need more than that, so even an
    embedding shared by a third of all tickets is stored as a single small row.
    """

    tree: CellTree
    members: DataFrame
    reach: int = INITIAL_NPROBE
    max_reach: int = MAX_NPROBE

    @classmethod
    def build(
        cls, tickets: DataFrame, max_cell_rows: int = MAX_CELL_ROWS
    ) -> TicketIndex:
        """Build an index from a (unique_key, problem_detail, embedding) table."""
        ticket_vectors = _with_vector_id(tickets)
        texts = ticket_vectors.select("vector_id", "unique_key", "problem_detail")
        entries = (
            top_per_group(
                texts, ["vector_id", "unique_key"], ["problem_detail"], NEIGHBOURS
            )
            .groupBy("vector_id", "unique_key")
            .agg(ranked_list("problem_detail").alias("texts"))
        )
        entries_by_vector = (
            top_per_group(entries, ["vector_id"], ["unique_key"], NEIGHBOURS + 1)
            .groupBy("vector_id")
            .agg(ranked_list(F.struct("unique_key", "texts")).alias("holders"))
        )
        vectors = (
            ticket_vectors.select("vector")
            .distinct()
            .withColumn("vector_id", fingerprint("vector"))
        )
        members = (
            vectors.join(entries_by_vector, "vector_id").drop("vector_id").checkpoint()
        )
        return cls(*build_cell_tree(members, max_cell_rows))

    def calibrated(self) -> TicketIndex:
        """Return a copy with the smallest sufficient `reach`, tested against exact search on a sample.

        Raises ValueError if recall is below MIN_RECALL even at `max_reach`.
        """
        queries = self._own_queries()
        reach, recall = self._least_reach(
            _TICKET_MATCHER, queries, self._entries(), self.reach
        )
        if recall < MIN_RECALL:
            raise ValueError(
                f"At a reach of {reach}, only {recall:.0%} of the matches are good. "
                "Raise max_reach to search further."
            )
        return replace(self, reach=reach)

    def search(self, probes: DataFrame) -> DataFrame:
        """Return (probe_id, rank, unique_key, problem_detail, similarity) for (probe_id, embedding).

        `reach` is calibrated on a sample of `probes`. If recall is below TARGET_RECALL even at
        `max_reach`, all probes fall back to exact search.
        """
        queries = probes.select(
            "probe_id", pack_vector("embedding").alias("vector")
        ).checkpoint()
        entries = self.members.select("cell", "vector", F.inline("holders"))
        targets = entries.withColumn("problem_detail", F.explode("texts")).drop("texts")
        initial_reach = min(INITIAL_PHRASE_NPROBE, self.max_reach)
        reach, recall = self._least_reach(
            _PHRASE_MATCHER, queries, targets, initial_reach
        )
        if recall < TARGET_RECALL:
            return _PHRASE_MATCHER.everywhere(queries, targets)
        return self._complete_search(_PHRASE_MATCHER, queries, targets, reach)

    def neighbours(self, tickets: DataFrame) -> DataFrame:
        """Return (unique_key, rank, neighbour_key, similarity) for each indexed key and embedding.

        Tickets that share their embedding with enough other tickets skip the search.
        """
        shared_vectors = self.members.filter(F.size("holders") > NEIGHBOURS).select(
            fingerprint("vector").alias("vector_id"),
            F.col("holders.unique_key").alias("twins"),
        )
        entries = _with_vector_id(tickets).select("unique_key", "vector_id").distinct()
        neighbour_keys = F.slice(
            F.array_remove("twins", F.col("unique_key")), 1, NEIGHBOURS
        )
        duplicate_matches = (
            join_lookup(entries, shared_vectors.checkpoint(), ["vector_id"], "inner")
            .select(
                "unique_key",
                F.posexplode(neighbour_keys).alias("place", "neighbour_key"),
            )
            .select("unique_key", (F.col("place") + 1).alias("rank"), "neighbour_key")
            .withColumn("similarity", F.lit(1.0))
        )
        queries = self._own_queries()
        matches = self._complete_search(
            _TICKET_MATCHER, queries, self._entries(), self.reach
        )
        return duplicate_matches.union(
            matches.select("query_key", "rank", "unique_key", "similarity")
        )

    def _entries(self) -> DataFrame:
        key = F.explode("holders.unique_key").alias("unique_key")
        return self.members.select("cell", "vector", key)

    def _own_queries(self) -> DataFrame:
        """Return queries for entries with too few duplicate embeddings to fill their neighbour list."""
        return self.members.filter(F.size("holders") <= NEIGHBOURS).select(
            F.explode("holders.unique_key").alias("query_key"),
            F.xxhash64("vector").alias("query_id"),
            "vector",
        )

    def _least_reach(
        self, matcher: Matcher, queries: DataFrame, targets: DataFrame, reach: int
    ) -> tuple[int, float]:
        """Double `reach`, up to `max_reach`, until a sample of the queries meets TARGET_RECALL.

        Returns the final reach and the recall measured at that reach.
        """
        keys = list(matcher.query_keys)
        sample = queries.orderBy(uniform(*keys)).limit(CALIBRATION_QUERIES).checkpoint()
        query_key = F.struct(*keys).alias("query")
        ground_truth = (
            matcher.everywhere(sample, targets)
            .groupBy(keys)
            .agg(
                query_key,
                F.min("similarity").alias("worst"),
                F.count("*").alias("matches"),
            )
            .collect()
        )
        thresholds = {row.query: row.worst - TOLERANCE for row in ground_truth}
        expected_count = sum(row.matches for row in ground_truth)
        while True:
            matches = self._complete_search(matcher, sample, targets, reach)
            matches = matches.select(query_key, "similarity").collect()
            hit_count = sum(row.similarity >= thresholds[row.query] for row in matches)
            recall = hit_count / expected_count if expected_count else 1.0
            if recall >= TARGET_RECALL or reach >= self.max_reach:
                return reach, recall
            reach = min(2 * reach, self.max_reach)

    def _complete_search(
        self, matcher: Matcher, queries: DataFrame, targets: DataFrame, reach: int
    ) -> DataFrame:
        """Search, retrying queries with too few matches at `max_reach` and then by exact search."""
        keys = list(matcher.query_keys)
        matches = matcher.within_cells(
            self.tree.visits(queries, reach), targets
        ).checkpoint()
        complete_keys = matches.filter(F.col("rank") == matcher.top).select(keys)
        incomplete_keys = (
            queries.select(keys).join(complete_keys, keys, "anti").checkpoint()
        )
        if incomplete_keys.isEmpty():
            return matches
        retry_queries = queries.join(incomplete_keys, keys).checkpoint()
        if reach < self.max_reach:
            retry_matches = self._complete_search(
                matcher, retry_queries, targets, self.max_reach
            )
        else:
            retry_matches = _exact_search(matcher, retry_queries, targets)
        return matches.join(incomplete_keys, keys, "anti").unionByName(retry_matches)


def find_exact_neighbours(
    probes: DataFrame, tickets: DataFrame, top_k: int = NEIGHBOURS
) -> DataFrame:
    """Return each `probe_id`'s top tickets by cosine similarity of `embedding`, in a single scan.

    Ties are broken by the remaining ticket columns, from left to right.
    """
    queries, targets = (
        df.withColumnRenamed("embedding", "vector") for df in (probes, tickets)
    )
    matcher = Matcher(top_k, ["probe_id"], ties=targets.drop("vector").columns)
    return matcher.everywhere(queries, targets)


def _exact_search(
    matcher: Matcher, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Like `matcher.everywhere`, but skip comparisons between entries with the same key.

    Intended for queries whose probed cells contain only their own key. Such hot keys are few and
    large, so each gets a dedicated cell that its own queries skip. All other keys share one cell.
    """
    if not matcher.apart:
        return matcher.everywhere(queries, targets)
    query_col, target_col = matcher.apart
    hot_key_cells = queries.select(
        F.col(query_col).alias(target_col), F.xxhash64(query_col).alias("cell")
    )
    hot_key_cells = hot_key_cells.distinct().checkpoint()
    assigned_targets = join_lookup(
        targets.drop("cell"), hot_key_cells, [target_col]
    ).fillna({"cell": 0})
    cells = broadcast_if_small(assigned_targets.select("cell").distinct().checkpoint())
    return matcher.within_cells(
        queries.join(cells, F.col("cell") != F.xxhash64(query_col)), assigned_targets
    )


def _with_vector_id(tickets: DataFrame) -> DataFrame:
    vectors = tickets.withColumn("vector", evaluate_once(pack_vector("embedding")))
    return vectors.withColumn("vector_id", fingerprint("vector"))
