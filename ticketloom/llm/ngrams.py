"""Blocks of tokenised documents, and n-grams stored as columns of word ids.

N-gram columns are in reverse order, last word first. The first k columns are therefore the backoff
k-gram, and sorted n-grams are also sorted at every lower order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.parcels import Columns
from ticketloom.llm.word_cache import lengths_to_offsets

# Id for out-of-vocabulary words, and for padding before a document's leading boundary token.
NO_WORD = 0

# Only the first few words of each shard can be frequent enough to overload a shard.
_FREQUENT_WORDS_PER_SHARD = 4

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Usable bits in a non-negative int64.
_KEY_BITS = 63


class TokenBlock(NamedTuple):
    """A batch of whole documents whose concatenated `tokens` index into the block's `words`.

    The empty word is the boundary token: it ends a document and also precedes its first word.
    """

    has_id: np.ndarray
    doc_id_halves: np.ndarray
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    words: pa.LargeBinaryArray

    def doc_ids(self) -> np.ndarray:
        """Return the document ids, with 0 for missing ids."""
        return self.doc_id_halves.astype(np.uint32).view(np.int64)

    def places(self) -> np.ndarray:
        """Return each token's zero-based position within its document."""
        return np.arange(len(self.tokens)) - np.repeat(
            lengths_to_offsets(self.lengths)[:-1], self.lengths
        )

    def is_training(self) -> np.ndarray:
        """Return a mask of the tokens that belong to training documents."""
        return np.repeat(self.trains == 1, self.lengths)

    def ngrams(self, word_ids: np.ndarray, order: int) -> Columns:
        """Return the n-gram ending at each token."""
        ngrams = [word_ids[self.tokens]]
        doc_starts = lengths_to_offsets(self.lengths)[:-1]
        for lag in range(1, order):
            ngrams.append(np.roll(ngrams[-1], 1))
            if lag > 1:
                ngrams[-1][doc_starts] = NO_WORD
        return ngrams


def iter_token_blocks(
    documents: Iterable[tuple[int | None, bytes, bool]], block_size: int
) -> Iterator[TokenBlock]:
    """Tokenise (id, text, is_training) tuples into blocks.

    A block ends with the document that brings it to at least `block_size` tokens.
    """
    documents = iter(documents)
    while block := _next_block(documents, block_size):
        pa.default_memory_pool().release_unused()
        yield block


def assign_word_shards(words: pa.Array, num_shards: int) -> np.ndarray:
    """Assign each word to a shard by hash."""
    checksums = map(zlib.crc32, words.to_numpy(zero_copy_only=False))
    return np.fromiter(checksums, np.int64, len(words)) % num_shards


def word_ids(positions: np.ndarray, shard: int, num_shards: int) -> np.ndarray:
    """Convert shard-local positions to global word ids. Lower positions get smaller ids."""
    return positions * num_shards + shard + 1


def compact_ids(ids: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return dense, order-preserving ids and the reverse mapping. Frequent words keep their ids."""
    reserved_ids = np.arange(_FREQUENT_WORDS_PER_SHARD * num_shards + 1)
    (original_ids,), inverse = distinct([np.concatenate([reserved_ids, ids])])
    return inverse[len(reserved_ids) :], original_ids


def assign_ngram_shards(ngrams: Columns, num_shards: int) -> np.ndarray:
    """Assign each n-gram to a shard. Lower-order n-grams may be padded with NO_WORD.

    From order 3 up, an n-gram is co-located with its backoff suffix unless `is_suffix_remote`.
    """
    if len(ngrams) == 1:
        return (ngrams[0] - 1) % num_shards
    hashes = (ngrams[0] * _HASH_MULTIPLIER + ngrams[1]) * _HASH_MULTIPLIER
    for order in range(2, len(ngrams)):
        rows = np.flatnonzero(is_suffix_remote(ngrams, order, num_shards))
        hashes[rows] = (hashes[rows] + ngrams[order][rows]) * _HASH_MULTIPLIER
    shard_ids = (hashes >> 33 & 0x7FFFFFFF) * num_shards >> 31
    unigram_rows = np.flatnonzero(
        np.logical_and.reduce([ids == NO_WORD for ids in ngrams[1:]])
    )
    shard_ids[unigram_rows] = assign_ngram_shards([ngrams[0][unigram_rows]], num_shards)
    return shard_ids


def is_suffix_remote(ngrams: Columns, order: int, num_shards: int) -> np.ndarray:
    """Return whether each n-gram is sharded independently of its last `order` words.

    This avoids skew when those words are all frequent, as any number of n-grams could share them.
    """
    is_remote = ngrams[order] != NO_WORD
    for ids in ngrams[:order]:
        is_remote &= (ids != NO_WORD) & (ids <= _FREQUENT_WORDS_PER_SHARD * num_shards)
    return is_remote


def append_remote_suffixes(
    ngrams: Columns, num_shards: int
) -> tuple[Columns, dict[int, np.ndarray]]:
    """Return the n-grams with remote suffixes appended, and the suffixes' source rows per order."""
    remote_rows = {
        order: np.flatnonzero(is_suffix_remote(ngrams, order, num_shards))
        for order in range(2, len(ngrams))
    }
    suffixes = (
        [column[rows] for column in ngrams[:order]]
        for order, rows in remote_rows.items()
    )
    return stack_ngrams([ngrams, *suffixes], len(ngrams)), remote_rows


def stack_ngrams(parts: Iterable[Columns], order: int) -> Columns:
    """Concatenate n-grams of mixed orders, padding them to `order` with NO_WORD."""
    padded = (
        [*part, *[np.full(len(part[0]), NO_WORD)] * (order - len(part))]
        for part in parts
    )
    return [np.concatenate(columns) for columns in zip(*padded)]


def distinct(ngrams: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted distinct rows and each input row's index into them."""
    sort_indices, is_run_start = _argsort_with_run_starts(ngrams)
    inverse = np.empty(len(sort_indices), np.int64)
    inverse[sort_indices] = np.cumsum(is_run_start) - 1
    first_rows = sort_indices.compress(is_run_start)
    return [column[first_rows] for column in ngrams], inverse


def counted(ngrams: Columns) -> Columns:
    """Return the sorted distinct rows with a count column appended."""
    widths = list(map(_bit_width, ngrams))
    if sum(widths) > _KEY_BITS:
        return sum_by_ngram(ngrams, np.ones(len(ngrams[0]), np.int64))
    keys = ngrams[0].copy()
    for column, width in zip(ngrams[1:], widths[1:]):
        keys <<= width
        keys |= column
    keys.sort()
    starts = np.flatnonzero(run_starts([keys]))
    keys, columns = keys[starts], [np.diff(starts, append=len(keys))]
    for width in reversed(widths):
        columns.insert(0, keys & (2**width - 1))
        keys >>= width
    return columns


def sum_by_ngram(ngrams: Columns, *value_columns: np.ndarray) -> Columns:
    """Return the sorted distinct rows, followed by the grouped sums of each value column."""
    sort_indices, is_run_start = _argsort_with_run_starts(ngrams)
    starts = np.flatnonzero(is_run_start)
    first_rows = sort_indices[starts]
    sums = [np.add.reduceat(values[sort_indices], starts) for values in value_columns]
    return [*(column[first_rows] for column in ngrams), *sums]


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum values by index using exact integer arithmetic."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def find_rows(table: Columns, queries: Columns) -> np.ndarray:
    """Return each query row's index in a table of distinct rows, or -1 if it is not found.

    Rows may be in any order, but lookups are fastest on sorted runs, such as those in messages.
    """
    table_keys = table[0]
    query_keys = queries[0]
    used_bits = max(_bit_width(table[0]), _bit_width(queries[0]))
    for table_column, query_column in zip(table[1:], queries[1:]):
        width = max(_bit_width(table_column), _bit_width(query_column))
        if used_bits + width > _KEY_BITS:
            sort_indices = np.argsort(table_keys, kind="stable")
            is_run_start = run_starts([table_keys[sort_indices]])
            query_keys = (
                _search_sorted(
                    table_keys[sort_indices.compress(is_run_start)], query_keys
                )
                + 1
            )
            table_keys = np.empty_like(sort_indices)
            table_keys[sort_indices] = np.cumsum(is_run_start)
            used_bits = _bit_width(table_keys)
        table_keys = table_keys << width | table_column
        query_keys = query_keys << width | query_column
        used_bits = used_bits + width
    sort_indices = np.argsort(table_keys, kind="stable")
    return np.append(sort_indices, -1)[
        _search_sorted(table_keys[sort_indices], query_keys)
    ]


def run_starts(ngrams: Columns) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    is_run_start = np.zeros(len(ngrams[0]), bool)
    is_run_start[:1] = True
    for column in ngrams:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def _next_block(
    documents: Iterator[tuple[int | None, bytes, bool]], token_budget: int
) -> TokenBlock | None:
    doc_metadata, token_batches = [], []
    while token_budget > 0:
        texts, token_upper_bound = [], 0
        for doc_id, text, is_training in documents:
            doc_metadata.append((doc_id is not None, doc_id or 0, is_training))
            # Splitting yields the boundary token after a trailing space, and for an empty text.
            normalized = text.strip().lower()
            texts.append(normalized and normalized + b" ")
            token_upper_bound += len(texts[-1]) // 2 + 1
            if token_upper_bound >= token_budget:
                break
        if not texts:
            break
        unvalidated_texts = pa.array(texts, pa.large_binary()).view(pa.large_string())
        token_batches.append(pc.ascii_split_whitespace(unvalidated_texts))
        token_budget -= len(token_batches[-1].values)
    if not doc_metadata:
        return None
    has_id, ids, is_training = np.int64(doc_metadata).T.copy()
    doc_id_halves = ids.view(np.uint32).astype(np.int64)
    lengths = np.concatenate(
        [batch.value_lengths() for batch in token_batches], dtype=np.int64
    )
    encoded_chunks = (
        pa.chunked_array([batch.values for batch in token_batches])
        .dictionary_encode()
        .chunks
    )
    tokens = np.concatenate([chunk.indices for chunk in encoded_chunks], dtype=np.int64)
    vocabulary = encoded_chunks[-1].dictionary.view(pa.large_binary())
    return TokenBlock(has_id, doc_id_halves, is_training, lengths, tokens, vocabulary)


def _argsort_with_run_starts(ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows, and the `run_starts` mask of the sorted rows.

    A direct sort is several times faster than argsort, so each row's leading bits and its index
    are packed into one integer. Only tied rows are sorted again on their next bits.
    """
    pending_columns = [(column, _bit_width(column)) for column in ngrams]
    sort_indices, is_run_start = _radix_sort_pass(
        np.zeros(len(ngrams[0]), np.int64), pending_columns, slice(None)
    )
    while pending_columns and len(
        tied := np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    ):
        rows = sort_indices[tied]
        tie_order, is_run_start[tied] = _radix_sort_pass(
            np.cumsum(is_run_start[tied]) - 1, pending_columns, rows
        )
        sort_indices[tied] = rows[tie_order]
    return sort_indices, is_run_start


def _radix_sort_pass(
    keys: np.ndarray,
    pending_columns: list[tuple[np.ndarray, int]],
    rows: np.ndarray | slice,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by `keys` plus as many bits of `pending_columns` as fit, consuming those bits."""
    index_bits = len(keys).bit_length()
    free_bits = _KEY_BITS - index_bits - _bit_width(keys)
    while pending_columns and free_bits:
        column, width = pending_columns.pop(0)
        num_bits = min(width, free_bits)
        bits = column[rows] >> (width - num_bits)
        bits &= 2**num_bits - 1
        keys <<= num_bits
        keys |= bits
        free_bits -= num_bits
        if num_bits < width:
            pending_columns.insert(0, (column, width - num_bits))
    keys <<= index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    sort_indices = keys & (2**index_bits - 1)
    keys >>= index_bits
    return sort_indices, run_starts([keys])


def _search_sorted(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, query_keys)
    return np.where(np.append(sorted_keys, -1)[indices] == query_keys, indices, -1)


def _bit_width(column: np.ndarray) -> int:
    return int(column.max(initial=0)).bit_length()
