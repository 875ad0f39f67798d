"""Word2Vec training on ticket texts, and ticket embeddings built from the word vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import total
from ticketloom.functions.hashing import SEED, fingerprint
from ticketloom.functions.vectors import SparseRows, to_list_array, to_matrix
from ticketloom.operators.joins import fits_broadcast, join_lookup
from ticketloom.operators.matching import Matcher
from ticketloom.operators.small_tables import table_from_names
from ticketloom.operators.tfidf import term_counts
from ticketloom.session import get_heap_bytes

VECTOR_SIZE = 100

# During training, MLlib holds two weights per value in each process, plus a few in-flight copies.
_BYTES_PER_VALUE = 32

# Partitions are trained independently and then averaged, which degrades the vectors if each has
# little data. The partition count therefore grows only with the square root of the corpus size,
# until a task would take too long.
_SINGLE_TASK_WORD_LIMIT = 50_000
_MAX_TASK_WORDS = 20_000_000


@dataclass(frozen=True)
class SkipGramSettings:
    """Word2Vec hyperparameters: vector size, context window per side, and minimum word count."""

    vector_size: int = VECTOR_SIZE
    window: int = 5
    min_occurrences: int = 5


def deduplicate_texts(sentences: DataFrame) -> DataFrame:
    """Return each distinct `tokens` value with its row count in `copies`."""
    return sentences.groupBy("tokens").agg(F.count("*").alias("copies"))


def fit_word_vectors(
    texts: DataFrame, settings: SkipGramSettings = SkipGramSettings()
) -> DataFrame:
    """Train Word2Vec on the materialized output of `deduplicate_texts`.

    Returns (word, occurrences, vector) for every word that meets `min_occurrences`.

    MLlib's tasks race on shared weights, so training is nondeterministic unless the corpus fits in
    one task. Persist the result before using it downstream.
    """
    counts = (
        texts.select("copies", F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.sum("copies").alias("occurrences"))
        .where(F.col("occurrences") >= settings.min_occurrences)
        .checkpoint()
    )
    vocab_size, num_tokens = counts.agg(F.count("*"), total("occurrences")).first()
    if not vocab_size:
        return counts.withColumn("vector", F.lit(None).cast("array<double>"))
    required_bytes = vocab_size * settings.vector_size * _BYTES_PER_VALUE
    if required_bytes > get_heap_bytes(texts.sparkSession):
        raise ValueError(
            f"Vectors for {vocab_size} words need {required_bytes // 2**20} MB in every Spark process. "
            "Give them more memory, or raise min_occurrences."
        )

    num_partitions = math.ceil(
        max(
            math.sqrt(num_tokens / _SINGLE_TASK_WORD_LIMIT),
            num_tokens / _MAX_TASK_WORDS,
        )
    )
    model = Word2Vec(
        inputCol="tokens",
        vectorSize=settings.vector_size,
        windowSize=settings.window,
        minCount=settings.min_occurrences,
        numPartitions=num_partitions,
        seed=SEED,
    ).fit(repartition_sentences(texts, num_partitions))
    vectors = model.getVectors().withColumn("vector", vector_to_array(F.col("vector")))
    # Force a sort-merge join: Spark badly underestimates the vectors' size and would broadcast them.
    return counts.join(vectors.hint("merge"), "word")


def repartition_sentences(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Expand each text to `copies` rows, spread evenly over partitions in pseudorandom order.

    The result is deterministic regardless of the input partitioning.
    """
    salt = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(num_partitions))))
    salted = texts.withColumn("hand", salt)
    partition_id = (
        F.pmod(F.xxhash64("tokens"), num_partitions) + F.col("hand")
    ) % num_partitions
    return (
        salted.repartitionById(num_partitions, partition_id.cast("int"))
        .withColumn(
            "copy", F.explode(F.sequence("hand", "copies", F.lit(num_partitions)))
        )
        .sortWithinPartitions(F.xxhash64("tokens", "copy"))
        .select("tokens")
    )


class WordVectors:
    """A materialized (word, vector) lookup table used to embed tickets."""

    def __init__(self, table: DataFrame, size: int = VECTOR_SIZE):
        self.size = size
        self._table = table.select("word", "vector")

    def embed(
        self,
        tickets: DataFrame,
        then: Callable[[Column], Column] = lambda vector: vector,
    ) -> DataFrame:
        """Add the in-vocabulary token count `known_tokens` and the embedding `vector`.

        The embedding is the sum of the known tokens' vectors divided by the total token count.
        `then` optionally transforms it. A Python UDF passed as `then` runs in the same worker, so
        the intermediate vector is never serialized to the JVM.

        A small lookup table is broadcast to avoid a shuffle; a larger one is joined.
        """
        if self._broadcast is None:
            return self._embed_by_join(tickets).withColumn(
                "vector", then(F.col("vector"))
            )
        broadcast_vectors = self._broadcast

        @F.arrow_udf("int")
        def count_known_tokens(tokens: pa.Array) -> pa.Array:
            rows = _normalized_word_weights(tokens, broadcast_vectors.value[0]).rows
            return pa.array(np.bincount(rows, minlength=len(tokens)), pa.int32())

        @F.arrow_udf("array<double>")
        def average_vectors(tokens: pa.Array) -> pa.Array:
            vocab, matrix = broadcast_vectors.value
            return to_list_array(_normalized_word_weights(tokens, vocab).times(matrix))

        new_columns = {
            "known_tokens": count_known_tokens("tokens"),
            "vector": then(average_vectors("tokens")),
        }
        return tickets.withColumns(new_columns)

    def synonyms(self, query_words: Sequence[str], top_k: int) -> DataFrame:
        """Return each query word's nearest words as (probe, rank, in_vocabulary, word, similarity).

        An out-of-vocabulary query word gets a single row with rank 0.
        """
        queries = self._table.where(F.col("word").isin(list(query_words))).toDF(
            "probe", "vector"
        )
        matcher = Matcher(top_k, ["probe"], ties=["word"], apart=("probe", "word"))
        return (
            table_from_names(queries.sparkSession, "probe", sorted(set(query_words)))
            .join(
                queries.select("probe", F.lit(True).alias("in_vocabulary")),
                "probe",
                "left",
            )
            .join(matcher.everywhere(queries, self._table), "probe", "left")
            .fillna({"rank": 0, "in_vocabulary": False})
            .select("probe", "rank", "in_vocabulary", "word", "similarity")
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        if not fits_broadcast(self._table):
            return None
        table = _downcast_vectors(self._table).toArrow()
        matrix = np.asfortranarray(to_matrix(table["vector"]).reshape(-1, self.size))
        sc = self._table.sparkSession.sparkContext
        return sc.broadcast((pd.Index(table["word"].to_numpy(), object), matrix))

    def _embed_by_join(self, tickets: DataFrame) -> DataFrame:
        text_id = fingerprint("tokens").alias("_text_id")
        length = F.size("tokens").alias("length")
        texts = tickets.select("tokens").distinct().select("tokens", text_id, length)
        word_counts = term_counts(texts, "_text_id", "length").withColumnRenamed(
            "term", "word"
        )
        embeddings = (
            join_lookup(word_counts, self._table, ["word"], "inner")
            .groupBy("_text_id")
            .agg(
                F.sum("tf").cast("int").alias("known_tokens"),
                _weighted_sum(F.col("tf") / F.col("length")).alias("vector"),
            )
            .checkpoint()
        )
        return join_lookup(
            tickets.select("*", text_id), embeddings, ["_text_id"]
        ).select(
            *tickets.columns,
            F.coalesce("known_tokens", F.lit(0)).alias("known_tokens"),
            F.coalesce("vector", F.array_repeat(F.lit(0.0), self.size)).alias("vector"),
        )


def _downcast_vectors(table: DataFrame) -> DataFrame:
    """Cast `vector` to single precision if the cast is lossless, as it is for Word2Vec output."""
    float_vector = F.col("vector").cast("array<float>")
    lossy_rows = table.where(float_vector.cast("array<double>") != F.col("vector"))
    return table.withColumn("vector", float_vector) if lossy_rows.isEmpty() else table


def _normalized_word_weights(tokens: pa.ListArray, vocab: pd.Index) -> SparseRows:
    """Return one sparse row per text, weighting each in-vocabulary token by 1 / total tokens."""
    encoded = tokens.flatten().dictionary_encode()
    word_indices = vocab.get_indexer(encoded.dictionary.to_pylist())[
        encoded.indices.to_numpy()
    ]
    rows = tokens.value_parent_indices().to_numpy()[word_indices >= 0]
    weights = 1 / tokens.value_lengths().to_numpy()[rows]
    return SparseRows(rows, word_indices[word_indices >= 0], weights, len(tokens))


def _weighted_sum(weight: Column) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(F.col("vector")), weight))
