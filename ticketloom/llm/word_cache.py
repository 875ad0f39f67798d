"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Takes arrays of current and next bytes, and returns a mask of the word boundaries between them.
SplitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Takes words, and returns their concatenated token ids and the token count of each word.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_ID_BYTES = 4


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def id_lists(ids: np.ndarray, lengths: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Split a flat array of token ids into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), pa.array(ids, pa.int32())
    )


class WordCache:
    """Caches the token ids of approximately `capacity` words.

    When over capacity, it evicts the newest entries until it is three-quarters full, because
    frequent words tend to be seen first.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._ids: dict[bytes, bytes] = {}

    def encode(
        self, texts: list[bytes], split_rule: SplitRule, encoder: WordEncoder
    ) -> pa.ListArray:
        """Return the token ids of UTF-8 texts. Only distinct words are processed individually."""
        content = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = split_rule(content[:-1], content[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        occurrences = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        )
        words = occurrences.dictionary_encode()

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = pa.array(
            self._packed_ids(distinct_words, encoder), pa.binary()
        ).take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), ids_by_word
        )
        encoded = pc.binary_join(ids_by_text, b"").to_pylist()
        lengths = [len(packed) // _ID_BYTES for packed in encoded]
        return id_lists(np.frombuffer(b"".join(encoded), np.int32), lengths)

    def _packed_ids(self, words: list[bytes], encoder: WordEncoder) -> list[bytes]:
        cache = self._ids
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        results = list(map(cache.get, words))
        if misses := [i for i, ids in enumerate(results) if ids is None]:
            ids, lengths = encoder([words[i].decode(errors="replace") for i in misses])
            packed = ids.astype(np.int32).tobytes()
            offsets = lengths_to_offsets(lengths) * _ID_BYTES
            for i, (start, end) in zip(misses, pairwise(offsets.tolist())):
                results[i] = cache[words[i]] = packed[start:end]
        return results
