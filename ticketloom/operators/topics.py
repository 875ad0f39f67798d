"""Topic modeling of ticket texts with latent Dirichlet allocation (LDA).

MLlib's LDA does not support sample weights, so it would repeat inference for each of the millions
of duplicates of a predefined phrase. This implementation first deduplicates tickets into distinct
bags of words, then runs each iteration as a single weighted sum over them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import complex_literal, evaluate_once, total
from ticketloom.functions.hashing import SEED, uniform
from ticketloom.functions.mixtures import infer_topic_mixtures, compute_term_weights
from ticketloom.functions.vectors import (
    SparseRows,
    to_list_array,
    to_matrix,
    top_k_indices,
)
from ticketloom.operators.batch_sums import SLICE_ROWS, sum_over_batches
from ticketloom.operators.small_tables import table_from_columns
from ticketloom.operators.tfidf import MIN_DOCUMENTS, vocabulary
from ticketloom.operators.tokens import join_by_tokens

ITERATIONS = 20

# Below this many bags per task, task startup costs more than the task's work in an iteration.
_MIN_BAGS_PER_TASK = 1_000

_SEEDS_PER_TOPIC = 20
_SEED_WEIGHT = 10.0


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: the vocabulary and its smoothed term-topic count matrix."""

    terms: list[str]
    term_counts: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame, topics: int) -> TopicModel:
        """Load a model from a DataFrame produced by `to_table`."""
        rows = table.toArrow().sort_by("term_index")
        return cls(
            rows["term"].to_pylist(), to_matrix(rows["counts"]).reshape(-1, topics)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a (term_index, term, counts) DataFrame."""
        columns = {
            "term_index": np.arange(len(self.terms)),
            "term": pa.array(self.terms, pa.string()),
            "counts": to_list_array(self.term_counts),
        }
        return table_from_columns(spark, columns)

    def top_terms(self, count: int) -> pa.Table:
        """Return top terms as (topic_id, rank, term, weight), sorted by topic and 0-based rank."""
        weights = (self.term_counts / self.term_counts.sum(axis=0)).T
        top_indices = top_k_indices(weights, count)
        topic_ids, ranks = np.indices(top_indices.shape, np.int32)
        return pa.table(
            {
                "topic_id": topic_ids.ravel(),
                "rank": ranks.ravel(),
                "term": pa.array(self.terms, pa.string()).take(top_indices.ravel()),
                "weight": weights[topic_ids, top_indices].ravel(),
            }
        )

    def tag(
        self, documents: DataFrame, *, mixtures: bool = False, top_terms: int = 10
    ) -> DataFrame:
        """Assign topics from the `tokens` column, running inference once per distinct text.

        Every row gets `known_tokens`, its count of in-vocabulary tokens. Rows with at least one
        also get the dominant `topic_id` with its `topic_weight` and `topic_terms`, plus the full
        `mixture` if `mixtures` is set.
        """
        term_weights = compute_term_weights(self.term_counts) if self.terms else None
        prior = 1 / self.term_counts.shape[1]

        @F.arrow_udf("array<double>")
        def infer_mixture(bags: pa.Array) -> pa.Array:
            chunks = (
                bags.slice(start, SLICE_ROWS)
                for start in range(0, len(bags), SLICE_ROWS)
            )
            inferred = [
                infer_topic_mixtures(SparseRows.from_arrow(chunk), term_weights, prior)[
                    0
                ]
                for chunk in chunks
            ]
            return to_list_array(np.vstack(inferred))

        texts = _with_bag_of_words(documents.select("tokens").distinct(), self.terms)
        known_token_count = F.aggregate(
            "bag.values", F.lit(0.0), lambda acc, count: acc + count
        )
        max_weight = F.array_max("mixture")
        dominant_topics = texts.withColumn(
            "mixture", evaluate_once(infer_mixture("bag"))
        ).select(
            "tokens",
            known_token_count.cast("int").alias("known_tokens"),
            (F.array_position("mixture", max_weight) - 1).cast("int").alias("topic_id"),
            max_weight.alias("topic_weight"),
            *(["mixture"] if mixtures else []),
        )
        topic_terms = [
            [self.terms[i] for i in indices]
            for indices in top_k_indices(self.term_counts.T, top_terms)
        ]
        tagged = join_by_tokens(documents, dominant_topics).fillna(0, ["known_tokens"])
        return tagged.withColumn(
            "topic_terms",
            F.get(complex_literal(topic_terms, "array<array<string>>"), "topic_id"),
        )


class TopicFit(NamedTuple):
    """A fitted model, its document count, and each topic's share of the total mixture weight."""

    model: TopicModel
    documents: int
    shares: np.ndarray


def fit_topics(
    documents: DataFrame,
    topics: int,
    vocabulary_size: int,
    min_documents: int = MIN_DOCUMENTS,
    iterations: int = ITERATIONS,
) -> TopicFit:
    """Fit an LDA model on the `tokens` column of all documents.

    Each topic is seeded from a frequent text, and the document-topic prior is annealed from flat
    to 1 / topics. Otherwise short texts would get stuck in their initial topic assignment.
    """
    grouped = documents.groupBy(F.sort_array("tokens").alias("tokens"))
    texts = grouped.agg(F.count("*").alias("copies")).checkpoint()
    num_distinct, num_documents = texts.agg(F.count("*"), total("copies")).first()
    vocab_df = vocabulary(texts, vocabulary_size, min_documents, F.col("copies"))
    terms = [
        row.term for row in sorted(vocab_df.select("term_index", "term").collect())
    ]
    if not terms:
        return TopicFit(
            TopicModel([], np.empty((0, topics))), num_documents, np.zeros(topics)
        )

    bags = _with_bag_of_words(texts, terms).drop("tokens")
    num_partitions = texts.rdd.getNumPartitions()
    min_partitions = min(
        texts.sparkSession.sparkContext.defaultParallelism,
        num_distinct // _MIN_BAGS_PER_TASK,
    )
    if num_partitions < min_partitions:
        bags = bags.repartition(min_partitions)
        num_partitions = min_partitions
    bags = bags.checkpoint()

    counts = _initialize_topic_counts(bags, len(terms), topics)
    final_prior = 1 / topics
    for prior in np.linspace(final_prior, 1.0, iterations)[::-1]:
        batch_fn = partial(
            _expected_counts, odds=compute_term_weights(counts), prior=prior
        )
        counts = final_prior + sum_over_batches(bags, num_partitions, batch_fn).reshape(
            counts.shape
        )
    batch_fn = partial(
        _sum_topic_mixtures, odds=compute_term_weights(counts), prior=final_prior
    )
    topic_totals = sum_over_batches(bags, num_partitions, batch_fn)
    return TopicFit(
        TopicModel(terms, counts), num_documents, topic_totals / topic_totals.sum()
    )


def _with_bag_of_words(texts: DataFrame, terms: list[str]) -> DataFrame:
    """Add a sparse `bag` of term indices and counts, dropping texts with no vocabulary terms."""
    vectorizer = CountVectorizerModel.from_vocabulary(terms or [""], "tokens", "bag")
    vectorized = vectorizer.transform(texts).withColumn(
        "bag", evaluate_once(F.unwrap_udt("bag"))
    )
    return vectorized.filter(F.size("bag.indices") > 0)


def _initialize_topic_counts(bags: DataFrame, terms: int, topics: int) -> np.ndarray:
    """Return near-uniform counts with each topic biased towards its own seed bag.

    Seed bags are sampled with weights proportional to their frequency.
    """
    sampled = bags.orderBy(uniform("bag") / F.col("copies")).limit(
        _SEEDS_PER_TOPIC * topics
    )
    seeds: list[list[int]] = []
    used_indices: set[int] = set()
    for (term_indices,) in sampled.select("bag.indices").collect():
        if used_indices.isdisjoint(term_indices):
            seeds.append(term_indices)
            used_indices.update(term_indices)
    counts = np.random.default_rng(SEED).uniform(0.9, 1.1, (terms, topics))
    for topic, term_indices in enumerate(seeds[:topics]):
        counts[term_indices, topic] *= _SEED_WEIGHT
    return counts


def _expected_counts(
    batch: pa.RecordBatch, odds: np.ndarray, prior: float
) -> np.ndarray:
    bags = SparseRows.from_arrow(batch["bag"])
    weighted = (
        infer_topic_mixtures(bags, odds, prior)[1].T
        * batch["copies"].to_numpy()[bags.rows]
    )
    return np.column_stack(
        [np.bincount(bags.columns, counts, len(odds)) for counts in weighted]
    )


def _sum_topic_mixtures(
    batch: pa.RecordBatch, odds: np.ndarray, prior: float
) -> np.ndarray:
    return (
        batch["copies"].to_numpy()
        @ infer_topic_mixtures(SparseRows.from_arrow(batch["bag"]), odds, prior)[0]
    )
