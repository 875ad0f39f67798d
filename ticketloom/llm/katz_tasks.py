"""Executor-side steps for training and scoring a Katz model. Steps communicate by message passing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm import ngrams
from ticketloom.llm.discounts import FIXED_POINT_SCALE, count_histogram
from ticketloom.llm.ngrams import NO_WORD, TokenBlock
from ticketloom.llm.parcels import (
    Columns,
    MessageBatch,
    Message,
    partition_by_recipient,
    argsort_by_recipient,
    read_partition,
)
from ticketloom.llm.word_cache import lengths_to_offsets


@dataclass(frozen=True)
class ModelShards:
    """Task functions for model shards. Each shard has one partition of each table:

    - words: words and their counts, in descending order of count.
    - ngrams: sorted n-grams and their counts. A lower-order count is the sum of the rows with that
      suffix, and has its own row only when those rows are spread across shards.
    - backoffs: the log10 backoff weight of each n-gram as a context, for all but the highest order.
    """

    uri: str
    order: int
    count: int
    tokens: int
    vocabulary: int = 0
    discounts: list[list[int]] | None = None
    unknown_mass: float = 1.0

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each n-gram count at this order, scaled by FIXED_POINT_SCALE."""
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def sum_words(self, batch: MessageBatch) -> list[Message]:
        """Aggregate word counts into this shard's partition of the words table."""
        words, counts = batch.columns
        encoded = words.dictionary_encode()
        totals = ngrams.sum_by_index(
            encoded.indices.to_numpy(), counts, len(encoded.dictionary)
        )
        sort_order = np.argsort(-totals, kind="stable")
        return [
            (batch.recipient, [encoded.dictionary.take(sort_order), totals[sort_order]])
        ]

    def identify_words(self, batch: MessageBatch) -> Iterator[Message]:
        """Reply with the id of each requested word."""
        return batch.reply(self._about_words(batch)[:1])

    def answer_words(self, batch: MessageBatch) -> Iterator[Message]:
        """Reply with the id, count and backoff weight of each requested word."""
        return batch.reply(self._about_words(batch, self._backoffs(batch.recipient)[0]))

    def sum_ngrams(self, batch: MessageBatch) -> list[Message]:
        """Aggregate n-gram counts into this shard's partition of the ngrams table."""
        *grams, counts = batch.columns
        return [(batch.recipient, ngrams.sum_by_ngram(grams, counts))]

    def counts_of_counts(self, table: Columns) -> np.ndarray:
        """Concatenate this shard's `count_histogram` results for orders 2 and above."""
        levels = (self._level(table, order) for order in range(2, self.order + 1))
        return np.concatenate([count_histogram(counts) for _, counts in levels])

    def ask_endings(self, shard_id: int, table: Columns) -> Iterator[Message]:
        """Request the counts of the remote suffixes that this shard's n-grams back off to."""
        suffixes = self._foreign_endings(table)
        return partition_by_recipient(
            ngrams.assign_ngram_shards(suffixes, self.count), suffixes
        )

    def answer_endings(self, batch: MessageBatch) -> Iterator[Message]:
        """Reply with the count of each requested word or n-gram."""
        grams, counts = self._contexts(batch.recipient, self._ngrams(batch.recipient))
        return batch.reply([counts[ngrams.find_rows(grams, batch.columns)]])

    def sum_contexts(self, batch: MessageBatch) -> Iterator[Message]:
        """Emit per-context partial sums of n-gram discounts and discounted lower-order counts.

        Also emit the suffix count of each context that this shard owns.
        """
        shard_id = batch.recipient
        table = self._ngrams(batch.recipient)
        remote_suffixes = self._foreign_endings(table)
        request_order = argsort_by_recipient(
            ngrams.assign_ngram_shards(remote_suffixes, self.count)
        )
        remote_suffixes, remote_counts = [
            column[request_order] for column in remote_suffixes
        ], batch.columns[0]
        lengths = np.count_nonzero(remote_suffixes, axis=0)

        local_grams = [np.int64([])]
        local_counts = np.int64([])
        for order in range(2, self.order + 1):
            mask = lengths == order - 1
            lower_grams = ngrams.stack_ngrams(
                [
                    local_grams,
                    [column[mask] for column in remote_suffixes[: order - 1]],
                ],
                order - 1,
            )
            lower_counts = np.concatenate([local_counts, remote_counts[mask]])
            local_grams, local_counts = self._level(table, order)
            suffix_counts = lower_counts[
                ngrams.find_rows(lower_grams, local_grams[:-1])
            ]

            discount_mass = self.discount(order, local_counts)
            seen_mass = suffix_counts * FIXED_POINT_SCALE - self.discount(
                order - 1, suffix_counts
            )
            *contexts, discount_mass, seen_mass = ngrams.sum_by_ngram(
                local_grams[1:], discount_mass, seen_mass
            )
            partial_sums = [
                *ngrams.stack_ngrams([contexts], self.order - 1),
                discount_mass,
                seen_mass,
                0 * discount_mass,
            ]
            yield from partition_by_recipient(
                ngrams.assign_ngram_shards(contexts, self.count), partial_sums
            )
            if order < self.order:
                zeros = np.zeros_like(suffix_counts)
                yield shard_id, [
                    *ngrams.stack_ngrams([local_grams], self.order - 1),
                    zeros,
                    zeros,
                    suffix_counts,
                ]

    def normalise(self, batch: MessageBatch) -> list[Message]:
        """Compute backoff weights: each context's discount mass over its unseen lower-order mass."""
        grams, counts = self._contexts(batch.recipient, self._ngrams(batch.recipient))
        indices = ngrams.find_rows(grams, batch.columns[:-3])
        lengths = np.count_nonzero(grams, axis=0)
        discount_mass, seen_mass, suffix_counts = (
            ngrams.sum_by_index(indices, values, len(counts))
            for values in batch.columns[-3:]
        )
        suffix_counts[lengths == 1] = self.tokens
        weights = (discount_mass / counts) / (
            (suffix_counts * FIXED_POINT_SCALE - seen_mass) / suffix_counts
        )
        bits = _float_to_bits(
            np.log10(weights, where=discount_mass > 0, out=np.zeros(len(counts)))
        )
        return [
            (
                batch.recipient,
                [bits[lengths == order] for order in range(1, self.order)],
            )
        ]

    def answer_ngrams(self, batch: MessageBatch) -> Iterator[Message]:
        """Reply with counts for orders 2 and above, and backoff weights for all but the highest.

        Consecutive requests from a block for the same lower-order n-gram share a single response.
        """
        table = self._ngrams(batch.recipient)
        backoffs = self._backoffs(batch.recipient)
        responses = []
        for order in range(2, self.order + 1):
            grams, counts = self._level(table, order)
            is_run_start = ngrams.run_starts(batch.columns[:order])
            is_run_start[batch.first_rows()] = True
            indices = ngrams.find_rows(
                grams, [column[is_run_start] for column in batch.columns[:order]]
            )
            stats = [counts, *backoffs[order - 1 : order]]
            responses.append(
                batch.reply(
                    [_take_or_zero(column, indices) for column in stats], is_run_start
                )
            )
        for parts in zip(*responses):
            yield parts[0][0], [column for _, columns in parts for column in columns]

    def _about_words(self, batch: MessageBatch, *extra_columns: np.ndarray) -> Columns:
        words, counts = self._words(batch.recipient)
        indices = pc.index_in(batch.columns[0], words).fill_null(-1).to_numpy()
        ids = ngrams.word_ids(np.arange(len(words)), batch.recipient, self.count)
        return [
            _take_or_zero(column, indices) for column in (ids, counts, *extra_columns)
        ]

    def _level(self, table: Columns, order: int) -> tuple[Columns, np.ndarray]:
        """Return the n-grams of a given order (2 or above) that this shard owns, with their counts."""
        *grams, counts = table
        has_order = grams[order - 1] != NO_WORD
        if order == self.order:
            rows = np.flatnonzero(has_order)
            return [column[rows] for column in grams], counts[rows]
        rows = np.flatnonzero(
            has_order & ~ngrams.is_suffix_remote(grams, order, self.count)
        )
        local_grams = [column[rows] for column in grams[:order]]
        starts = np.flatnonzero(ngrams.run_starts(local_grams))
        return [column[starts] for column in local_grams], np.add.reduceat(
            counts[rows], starts
        )

    def _contexts(self, shard_id: int, table: Columns) -> tuple[Columns, np.ndarray]:
        """Return this shard's unigrams and n-grams below the highest order, with their counts."""
        counts = self._words(shard_id)[1]
        unigrams = [
            ngrams.word_ids(np.arange(len(counts)), shard_id, self.count)
        ], counts
        grams, counts = zip(
            unigrams, *(self._level(table, order) for order in range(2, self.order))
        )
        return ngrams.stack_ngrams(grams, self.order - 1), np.concatenate(counts)

    def _foreign_endings(self, table: Columns) -> Columns:
        """Return the backoff targets that need a remote lookup: unigrams and frequent suffixes."""
        suffixes = [[table[0][ngrams.run_starts(table[:1])]]]
        for order in range(2, self.order):
            rows = np.flatnonzero(ngrams.is_suffix_remote(table, order, self.count))
            suffixes.append(
                ngrams.counted([column[rows] for column in table[:order]])[:-1]
            )
        return ngrams.stack_ngrams(suffixes, self.order - 1)

    def _words(self, shard_id: int) -> Columns:
        stored = read_partition(f"{self.uri}/words", shard_id)
        return stored or [pa.array([], pa.large_binary()), np.int64([])]

    def _ngrams(self, shard_id: int) -> Columns:
        return read_partition(f"{self.uri}/ngrams", shard_id) or [np.int64([])] * (
            self.order + 1
        )

    def _backoffs(self, shard_id: int) -> Columns:
        return read_partition(f"{self.uri}/backoffs", shard_id) or [np.int64([])] * (
            self.order - 1
        )


@dataclass(frozen=True)
class CorpusBlocks:
    """Task functions for blocks of tokenised documents."""

    uri: str
    shards: ModelShards

    def count_words(self, block_id: int, columns: Columns) -> Iterator[Message]:
        """Count the words in the block's training texts and send each count to its shard."""
        block = TokenBlock(*columns)
        counts = np.bincount(
            block.tokens[block.is_training()], minlength=len(block.words)
        )
        words = block.words.filter(counts > 0)
        return partition_by_recipient(
            ngrams.assign_word_shards(words, self.shards.count),
            [words, counts[counts > 0]],
        )

    def ask_words(self, block_id: int, columns: Columns) -> Iterator[Message]:
        """Send a lookup request for each distinct word to its shard."""
        words = TokenBlock(*columns).words
        return partition_by_recipient(
            ngrams.assign_word_shards(words, self.shards.count), [words]
        )

    def count_ngrams(self, batch: MessageBatch) -> Iterator[Message]:
        """Count training n-grams using the received word ids and send each count to its shard."""
        block = self._block(batch.recipient)
        (ids,), training_indices = self._by_word(block, batch), np.flatnonzero(
            block.is_training()
        )
        *grams, counts = self._counted(block, ids, training_indices)
        return partition_by_recipient(
            ngrams.assign_ngram_shards(grams, self.shards.count), [*grams, counts]
        )

    def note_words(self, batch: MessageBatch) -> list[Message]:
        """Emit the word lookup results for storage, in the block's vocabulary order."""
        return [(batch.recipient, self._by_word(self._block(batch.recipient), batch))]

    def ask_ngrams(self, block_id: int, word_stats: Columns) -> Iterator[Message]:
        """Send a lookup request for each distinct n-gram to its shard."""
        grams = self._counted(self._block(block_id), word_stats[0], slice(None))[:-1]
        return partition_by_recipient(
            ngrams.assign_ngram_shards(grams, self.shards.count), grams
        )

    def score(self, batch: MessageBatch) -> pa.Table:
        """Score the block from its n-gram lookup results, returning one row per document."""
        block = self._block(batch.recipient)
        shards = self.shards
        counts, backoffs = self._by_token(block, batch)
        positions = block.places()

        def log_probability(order: int) -> np.ndarray:
            """Return each token's log10 probability given the preceding `order` - 1 tokens."""
            if order == 0:
                return np.full(len(positions), -math.log10(shards.vocabulary + 1))
            lower_log_probs = log_probability(order - 1)
            discounted_counts = (
                counts[order]
                - shards.discount(order, counts[order]) / FIXED_POINT_SCALE
            )
            # A token's context is the (n-1)-gram ending at the previous token.
            log_probs = np.roll(backoffs[order - 1], 1) + lower_log_probs
            context_counts = np.maximum(np.roll(counts[order - 1], 1), 1)
            np.log10(
                discounted_counts / context_counts,
                where=discounted_counts > 0,
                out=log_probs,
            )
            return np.where(positions >= order - 2, log_probs, lower_log_probs)

        base_log_probs = np.log10(
            (counts[1] + 0.5) / (shards.tokens + 0.5 * (shards.vocabulary + 1))
        )
        starts = lengths_to_offsets(block.lengths)[:-1]
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids(), mask=block.has_id == 0),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[1] > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(base_log_probs, starts),
                "score": np.add.reduceat(log_probability(shards.order), starts),
            }
        )

    def _by_token(self, block: TokenBlock, batch: MessageBatch) -> tuple[list, list]:
        """Return counts and backoff weights of the n-grams ending at each token, indexed by order."""
        ids, word_counts, word_backoffs = read_partition(
            f"{self.uri}/words", batch.recipient
        )
        counts = [self.shards.tokens, word_counts[block.tokens]]
        backoffs = [
            math.log10(self.shards.unknown_mass),
            _bits_to_float(word_backoffs)[block.tokens],
        ]

        grams, inverse_indices, remote_indices = self._questions(block, ids)
        shard_ids = ngrams.assign_ngram_shards(grams, self.shards.count)
        request_order = argsort_by_recipient(shard_ids)
        requests = [column[request_order] for column in (shard_ids, *grams[:-1])]
        offsets = np.cumsum([len(block.tokens), *map(len, remote_indices.values())])
        ngram_rows, *suffix_rows = np.split(
            _invert_permutation(request_order)[inverse_indices], offsets[:-1]
        )
        del grams, inverse_indices, shard_ids, request_order

        responses = iter(batch.columns)
        for (order, token_indices), rows in zip(remote_indices.items(), suffix_rows):
            request_to_response = (
                np.cumsum(ngrams.run_starts(requests[: 1 + order])) - 1
            )
            response_indices = request_to_response[ngram_rows]
            response_indices[token_indices] = request_to_response[rows]
            counts.append(next(responses)[response_indices])
            backoffs.append(_bits_to_float(next(responses))[response_indices])
        return [*counts, next(responses)[ngram_rows]], backoffs

    def _questions(
        self, block: TokenBlock, ids: np.ndarray
    ) -> tuple[Columns, np.ndarray, dict]:
        """Return the block's distinct n-grams and remote suffixes to look up.

        Also return the index mappings from `distinct` and `append_remote_suffixes`.
        """
        ids, original_ids = ngrams.compact_ids(ids, self.shards.count)
        grams, remote_indices = ngrams.append_remote_suffixes(
            block.ngrams(ids, self.shards.order), self.shards.count
        )
        grams, inverse_indices = ngrams.distinct(grams)
        return (
            [original_ids[column] for column in grams],
            inverse_indices,
            remote_indices,
        )

    def _counted(
        self, block: TokenBlock, ids: np.ndarray, token_indices: np.ndarray | slice
    ) -> Columns:
        """Return the sorted distinct n-grams and remote suffixes at `token_indices`, with counts."""
        ids, original_ids = ngrams.compact_ids(ids, self.shards.count)
        grams = [
            column[token_indices] for column in block.ngrams(ids, self.shards.order)
        ]
        *grams, counts = ngrams.counted(
            ngrams.append_remote_suffixes(grams, self.shards.count)[0]
        )
        return [*(original_ids[column] for column in grams), counts]

    def _by_word(self, block: TokenBlock, batch: MessageBatch) -> Columns:
        response_indices = _invert_permutation(
            argsort_by_recipient(
                ngrams.assign_word_shards(block.words, self.shards.count)
            )
        )
        return [column[response_indices] for column in batch.columns]

    def _block(self, block_id: int) -> TokenBlock:
        return TokenBlock(*read_partition(f"{self.uri}/blocks", block_id))


def _take_or_zero(column: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.append(column, 0)[indices]


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int64)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _float_to_bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).view(np.uint32).astype(np.int64)


def _bits_to_float(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.uint32).view(np.float32)
