"""SentencePiece encoding and decoding, with BPE merges vectorised across words in NumPy.

Both operations make a single pass over the rows, without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from ticketloom.llm.storage import broadcast_with_code
from ticketloom.llm.text import utf8
from ticketloom.llm.word_cache import WordCache, lengths_to_offsets
from ticketloom.session import configure_session
from ticketloom.sources.files import HadoopFileSystem

# The marker SentencePiece uses to represent a space.
SPACE = "▁"

# At this vocabulary size, the lookup tables take under 100 MB per executor.
MAX_PIECES = 1_000_000

# Each round applies one merge per word, so the cost is quadratic in word length. The rare words
# longer than this use a priority queue, which applies the same merges in the same order.
LONG_WORD_THRESHOLD = 512

_WORD_CACHE_SIZE = 250_000
_NO_PAIR = np.iinfo(np.int32).max

# Neither byte occurs in valid UTF-8. 0xFF marks a control piece, so 0xFE replaces a literal 0xFF.
_CONTROL_MARK, _STRAY_BYTE = b"\xff", b"\xfe"
_UNDECODABLE = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {0xDCFF: None}


class SentencePiece:
    """A BPE tokeniser whose ids and decoded text match the sentencepiece library."""

    def __init__(self, spark: SparkSession, model_path: str):
        model = PieceModel.parse(HadoopFileSystem(spark).read(model_path))
        if len(model.pieces) > MAX_PIECES:
            raise ValueError(f"A model may have {MAX_PIECES} pieces at most.")
        self._encoder = broadcast_with_code(
            configure_session(spark), PieceEncoder(model)
        )
        self._decoder = broadcast_with_code(spark, PieceDecoder(model))

    def encode(
        self, documents: DataFrame, text: str = "text", output: str = "ids"
    ) -> DataFrame:
        """Add token ids, without truncation or BOS/EOS. Null or empty text gives an empty array."""
        encoder = self._encoder

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return encoder.value.encode_batches(batches)

        return documents.withColumn(output, encode(utf8(text)))

    def decode(
        self, df: DataFrame, ids: str = "ids", output: str = "decoded"
    ) -> DataFrame:
        """Add the decoded text for each array of token ids.

        A null array decodes to an empty string. Control ids are dropped, invalid UTF-8 bytes become
        U+FFFD, and null or out-of-vocabulary ids are treated as the unknown piece.
        """
        decoder = self._decoder

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return decoder.value.decode(id_lists)

        return df.withColumn(output, decode(ids))

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add `ids` and `decoded` in one Python UDF, equivalent to `encode` then `decode`."""
        encoder, decoder = self._encoder, self._decoder

        @F.arrow_udf("ids array<int>, decoded string")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in encoder.value.encode_batches(batches):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.value.decode(ids)], ["ids", "decoded"]
                )

        result = documents.withColumn("ids", encode_and_decode(utf8(text)))
        return result.withColumns(
            {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
        )


class PieceEncoder:
    """A BPE encoder backed by a merge table.

    A symbol is a piece id or, for a character with no piece, vocabulary size plus code point.
    """

    def __init__(self, model: PieceModel):
        self._size = len(model.pieces)
        self._prefix = b" " if model.dummy_prefix else b""
        entries = list(enumerate(zip(model.pieces, model.types)))
        piece_to_id = {
            piece.replace(SPACE, " "): piece_id
            for piece_id, (piece, piece_type) in entries
            if piece_type == NORMAL
        }
        byte_pieces = sorted(
            (piece, piece_id)
            for piece_id, (piece, piece_type) in entries
            if piece_type == BYTE
        )
        self._byte_ids = np.int32([piece_id for _, piece_id in byte_pieces])
        self._spans_words = any(" " in piece.lstrip(" ") for piece in piece_to_id)

        characters = {
            character: self._size + ord(character) for character in "".join(piece_to_id)
        }
        symbols = characters | piece_to_id
        self._characters = pd.Index(
            np.int32([ord(character) for character in characters])
        )
        self._character_symbols = np.int32(
            [symbols[character] for character in characters]
        )

        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        # Equal scores share a rank. The last entry is a sentinel for pairs missing from the index.
        ranks = np.unique(np.negative(model.scores), return_inverse=True)[1]
        self._pairs = pd.Index(np.int64(list(merges)))
        self._merged = np.int32([*merges.values(), -1])
        self._ranks = np.int32([*ranks[list(merges.values())], _NO_PAIR])

    def encode(self, texts: list[bytes], cache: WordCache) -> pa.ListArray:
        """Encode UTF-8 texts as token ids."""
        prefixed_texts = [
            text and self._prefix + text.replace(SPACE.encode(), b" ") for text in texts
        ]
        return cache.encode(prefixed_texts, self._is_cut, self._encode_words)

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode each batch, sharing one word cache across batches."""
        cache = WordCache(_WORD_CACHE_SIZE)
        return (self.encode(texts.to_pylist(), cache) for texts in batches)

    def _is_cut(self, prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        return (
            (next_bytes == ord(" "))
            & (prev_bytes != ord(" "))
            & (not self._spans_words)
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        char_indices = self._characters.get_indexer(code_points)
        symbols = np.where(
            char_indices < 0,
            self._size + code_points,
            self._character_symbols[char_indices],
        )

        # Store each final symbol at the position of its first character.
        final_symbols = np.full(len(symbols), -1, np.int32)
        is_short = lengths <= LONG_WORD_THRESHOLD
        positions = np.flatnonzero(np.repeat(is_short, lengths))
        final_symbols[positions] = self._merge_in_rounds(
            symbols[positions], lengths[is_short]
        )
        for word_index in np.flatnonzero(~is_short):
            span = slice(offsets[word_index], offsets[word_index + 1])
            final_symbols[span] = self._merge_from_queue(symbols[span])

        positions = np.flatnonzero(final_symbols >= 0)
        ids, id_counts = self._with_byte_fallback(final_symbols[positions])
        return ids, np.add.reduceat(id_counts, np.searchsorted(positions, offsets[:-1]))

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge every word's leftmost best-ranked pair in each round, until no merges remain."""
        final_symbols = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        # Merge table index of each symbol paired with the next one in its word, or -1 if none.
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        pairs[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks = self._ranks.take(pairs)
            best_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = best_ranks != _NO_PAIR
            starts = offsets[:-1][can_merge]
            ends = offsets[1:][can_merge]
            candidates = np.flatnonzero(ranks == np.repeat(best_ranks, lengths))
            merge_indices = candidates[np.searchsorted(candidates, starts)]

            symbols[merge_indices] = self._merged[pairs[merge_indices]]
            pairs[merge_indices] = -1
            interior = merge_indices[merge_indices > starts]
            pairs[interior - 1] = self._find_pairs(
                symbols[interior - 1], symbols[interior]
            )
            interior = merge_indices[merge_indices + 2 < ends]
            pairs[interior] = self._find_pairs(symbols[interior], symbols[interior + 2])

            is_active = np.repeat(can_merge, lengths)
            finished = np.flatnonzero(~is_active)
            final_symbols[positions[finished]] = symbols[finished]
            is_active[merge_indices + 1] = False
            symbols = symbols[is_active]
            pairs = pairs[is_active]
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1
        return final_symbols

    def _merge_from_queue(self, word: np.ndarray) -> list[int]:
        symbols, end, queue = word.tolist(), len(word), []
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def enqueue_pair(left: int) -> None:
            if left >= 0 and next_index[left] < end:
                pair = symbols[left] << 32 | symbols[next_index[left]]
                if pair in self._pairs:
                    pair_index = self._pairs.get_loc(pair)
                    rank = self._ranks.item(pair_index)
                    merged = self._merged.item(pair_index)
                    heapq.heappush(queue, (rank, left, next_index[left], pair, merged))

        for left in range(end):
            enqueue_pair(left)
        while queue:
            _, left, right, pair, merged = heapq.heappop(queue)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = merged, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                enqueue_pair(prev_index[left])
                enqueue_pair(left)
        return symbols

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _with_byte_fallback(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown characters to byte pieces; return the ids and the id count per symbol."""
        is_unknown = symbols >= self._size
        code_points = symbols[is_unknown] - self._size
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, id_counts)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_unknown, id_counts)] = self._byte_ids[utf8_bytes]
        return ids, id_counts


class PieceDecoder:
    """A decoder backed by a lookup table from token id to bytes."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5]).replace(_CONTROL_MARK, _STRAY_BYTE)
            if piece_type == CONTROL:
                return _CONTROL_MARK
            if piece_type == UNKNOWN:
                return model.unknown_surface.encode()
            return piece.replace(SPACE, " ").encode()

        self._size = len(model.pieces)
        self._unknown = model.types.index(UNKNOWN)
        self._is_text = np.not_equal(model.types, CONTROL)
        # The table's second half is for a text's first piece, and omits the encoder's dummy prefix.
        prefix = SPACE if model.dummy_prefix else ""
        unprefixed_pieces = [piece.removeprefix(prefix) for piece in model.pieces]
        self._surfaces = pa.array(
            map(piece_to_bytes, model.pieces + unprefixed_pieces, 2 * model.types),
            pa.binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= self._size), self._unknown, ids)
        text_positions = np.append(np.flatnonzero(self._is_text[ids]), len(ids))
        first_positions = text_positions[np.searchsorted(text_positions, offsets[:-1])]
        ids[first_positions[first_positions < offsets[1:]]] += self._size
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        return pa.array(map(_decode_utf8, joined.to_pylist()), pa.string())


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(_UNDECODABLE)
