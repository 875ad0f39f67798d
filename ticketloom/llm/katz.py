"""Text scoring with a Katz backoff n-gram model whose tables are partitioned on shared storage.

No training n-grams are pruned. The probability of a seen n-gram is its Good-Turing discounted count
divided by its context count. An unseen n-gram gets its probability under the next shorter context,
multiplied by a backoff weight that makes each context's probabilities sum to one. The discounted
unigram mass is divided evenly among out-of-vocabulary words, whose number is assumed to be the
vocabulary size plus one.

Texts are tokenised once into blocks. Blocks then exchange messages with the model shards, with words
and n-grams deduplicated per block. The stored tables are never shuffled or broadcast: each task
reads only the partition it processes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.discounts import (
    HISTOGRAM_SIZE,
    FIXED_POINT_SCALE,
    count_histogram,
    good_turing_discounts,
)
from ticketloom.llm.katz_tasks import CorpusBlocks, ModelShards
from ticketloom.llm.ngrams import TokenBlock, iter_token_blocks
from ticketloom.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    serialize_messages,
    exchange_messages,
    emit_messages,
    deserialize_messages,
    shuffle_and_apply,
)
from ticketloom.llm.storage import (
    scratch_folder,
    shuffles_released,
    materialize,
    resolve_uri,
)
from ticketloom.llm.text import utf8
from ticketloom.operators.batch_sums import sum_over_batches
from ticketloom.session import configure_session
from ticketloom.sources.files import HadoopFileSystem

BLOCK_TOKENS = 2_000_000

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class KatzModel:
    """A Katz backoff model loaded from a folder written by `fit_katz`."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self._spark = configure_session(spark)
        metadata = json.loads(HadoopFileSystem(spark).read(f"{model_dir}/model.json"))
        self._shards = ModelShards(**metadata | {"uri": resolve_uri(spark, model_dir)})

    def score(
        self, documents: DataFrame, block_tokens: int = BLOCK_TOKENS
    ) -> DataFrame:
        """Return one row per input row, with the log10 probability of its full text as `score`.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
        empty text has only the end token. The other columns are `doc_id`, `n_tokens`, `n_known` (the
        number of in-vocabulary tokens), `base_score` (the unigram score with add-0.5 smoothing) and
        `train_tokens`. A model trained on an empty corpus scores every text as 0.
        """
        with scratch_folder(self._spark, "blocks") as scratch_dir:
            blocks = _tokenise(documents, F.lit(False), scratch_dir, block_tokens)
            return _score(blocks, scratch_dir, self._shards)


def fit_katz(
    documents: DataFrame,
    model_dir: str,
    *,
    order: int = 3,
    block_tokens: int = BLOCK_TOKENS,
) -> KatzModel:
    """Train a model on all rows, including duplicates, and save it to a new folder.

    Each task holds about `block_tokens` tokens or n-grams, at roughly 150 bytes each. Every block
    sends a message to every shard, so use the largest blocks that executor memory allows.
    """
    with scratch_folder(documents.sparkSession, "blocks") as scratch_dir:
        blocks = _tokenise(documents, F.lit(True), scratch_dir, block_tokens)
        _fit(blocks, scratch_dir, model_dir, order, block_tokens)
    return KatzModel(documents.sparkSession, model_dir)


def fit_and_score(
    documents: DataFrame,
    is_training: Column,
    model_dir: str,
    *,
    order: int = 3,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train as in `fit_katz` on rows matching `is_training`, then score all rows, tokenising once."""
    with scratch_folder(documents.sparkSession, "blocks") as scratch_dir:
        blocks = _tokenise(documents, is_training, scratch_dir, block_tokens)
        return _score(
            blocks,
            scratch_dir,
            _fit(blocks, scratch_dir, model_dir, order, block_tokens),
        )


def _tokenise(
    documents: DataFrame, is_training: Column, scratch_dir: str, block_tokens: int
) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_token_blocks(rows, block_tokens), first_block_id
        ):
            yield from serialize_messages(block_id, [(block_id, block)]).to_batches()

    texts = documents.select(
        F.col("doc_id").cast("long"), utf8(), is_training.eqNullSafe(True)
    )
    blocks = texts.toDF("doc_id", "text", "trains").mapInArrow(
        tokenise_partition, MESSAGE_SCHEMA
    )
    return _keep(blocks, f"{scratch_dir}/blocks")


def _keep(messages: DataFrame, output_dir: str) -> DataFrame:
    """Materialize self-addressed messages, with one partition per recipient."""
    with shuffles_released(messages.sparkSession):
        return materialize(messages, output_dir, split_by=["recipient"])


def _sum_over_messages(
    messages: DataFrame, metric_fn: Callable[[Columns], np.ndarray], size: int
) -> np.ndarray:
    """Apply `metric_fn` to the columns of each stored message and sum the results."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            (metric_fn(columns) for _, columns in deserialize_messages(batch)),
            np.zeros(size),
        )

    sums = sum_over_batches(
        messages, len(messages.inputFiles()), sum_batch, fan_in=4_096
    )
    return np.zeros(size) if sums is None else sums


def _fit(
    blocks: DataFrame, scratch_dir: str, model_dir: str, order: int, block_tokens: int
) -> ModelShards:
    if order < 2:
        raise ValueError("Backing off needs an order of 2 or more.")
    spark = blocks.sparkSession
    HadoopFileSystem(spark).create_folder(model_dir)
    num_tokens = int(
        _sum_over_messages(
            blocks, lambda columns: TokenBlock(*columns).is_training().sum(), 1
        )[0]
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(1.5 * num_tokens / block_tokens),
    )
    shards = ModelShards(resolve_uri(spark, model_dir), order, num_shards, num_tokens)
    corpus = CorpusBlocks(resolve_uri(spark, scratch_dir), shards)

    word_counts = exchange_messages(
        emit_messages(blocks, corpus.count_words), shards.sum_words
    )
    word_counts = _keep(word_counts, f"{model_dir}/words")
    word_ids = exchange_messages(
        emit_messages(blocks, corpus.ask_words), shards.identify_words
    )
    ngram_counts = exchange_messages(
        exchange_messages(word_ids, corpus.count_ngrams), shards.sum_ngrams
    )
    ngram_counts = _keep(ngram_counts, f"{model_dir}/ngrams")

    num_bins = HISTOGRAM_SIZE
    word_histogram = _sum_over_messages(
        word_counts, lambda columns: count_histogram(columns[1]), num_bins
    )
    ngram_histograms = _sum_over_messages(
        ngram_counts, shards.counts_of_counts, num_bins * (order - 1)
    ).reshape(-1, num_bins)
    discounts = [
        good_turing_discounts(histogram.tolist())
        for histogram in (word_histogram, *ngram_histograms)
    ]
    shards = replace(shards, vocabulary=int(word_histogram.sum()), discounts=discounts)
    if num_tokens:
        total_discount = (
            word_histogram @ shards.discount(1, np.arange(num_bins)) / FIXED_POINT_SCALE
        )
        shards = replace(shards, unknown_mass=total_discount / num_tokens)

    suffix_counts = exchange_messages(
        emit_messages(ngram_counts, shards.ask_endings), shards.answer_endings
    )
    _keep(
        exchange_messages(
            exchange_messages(suffix_counts, shards.sum_contexts), shards.normalise
        ),
        f"{model_dir}/backoffs",
    )
    HadoopFileSystem(spark).create(
        f"{model_dir}/model.json", json.dumps(asdict(shards)).encode()
    )
    return shards


def _score(blocks: DataFrame, scratch_dir: str, shards: ModelShards) -> DataFrame:
    spark = blocks.sparkSession
    corpus = CorpusBlocks(resolve_uri(spark, scratch_dir), shards)
    responses = exchange_messages(
        emit_messages(blocks, corpus.ask_words), shards.answer_words
    )
    word_stats = _keep(
        exchange_messages(responses, corpus.note_words), f"{scratch_dir}/words"
    )
    responses = exchange_messages(
        emit_messages(word_stats, corpus.ask_ngrams), shards.answer_ngrams
    )
    with shuffles_released(spark):
        scores = materialize(shuffle_and_apply(responses, corpus.score, _SCORES_SCHEMA))
    return scores.withColumn("train_tokens", F.lit(shards.tokens).cast("long"))
