"""Executor-side text encoding using a Hugging Face `tokenizers` definition file."""

from __future__ import annotations

import json
import re
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ticketloom.llm.word_cache import WordCache

_WORD_CACHE_SIZE = 600_000

# Tokenizer pipeline that lowercases, drops whitespace and splits letters from other characters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A run of lowercase Latin, Greek or Cyrillic letters, which this pipeline treats as a single word.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿά-ώа-џ]+")
_CASE_FOLD_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\n".encode(), f"{string.ascii_lowercase} ".encode()
)


class TextEncoder:
    """A tokenizer wrapper that is loaded once per Python worker.

    If the tokenizer is known to encode words independently, each distinct word is encoded once and
    cached. Otherwise, full texts are encoded. Both paths produce the same token ids.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._added = [
            token["content"].encode().translate(_CASE_FOLD_TABLE)
            for token in config["added_tokens"]
        ]
        self._cache = WordCache(_WORD_CACHE_SIZE)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode UTF-8 texts as token ids, without adding special tokens."""
        if not self._by_word:
            return self._encode_texts(texts)
        normalized_texts = [text.translate(_CASE_FOLD_TABLE) for text in texts]
        ids = self._cache.encode(normalized_texts, _is_cut, self._encode_words)
        # Added tokens are matched first, so texts that may contain one are not split into words.
        needs_fallback = [
            any(token in text for token in self._added) for text in normalized_texts
        ]
        if any(needs_fallback):
            fallback_texts = [
                text if use_fallback else b""
                for text, use_fallback in zip(texts, needs_fallback)
            ]
            return pc.if_else(needs_fallback, self._encode_texts(fallback_texts), ids)
        return ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each `_PLAIN_WORD` letter to its byte-level representation."""
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(0x500)))
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

    def _encode_texts(self, texts: list[bytes]) -> pa.ListArray:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._tokenizer.model.tokenize
        byte_level_table = self._spellings
        ids_per_word = []
        for word in words:
            if _PLAIN_WORD.fullmatch(letters := word.lstrip(" ")):
                pre_tokenized = (
                    letters
                    if letters.isascii()
                    else letters.translate(byte_level_table)
                )
                ids_per_word.append([token.id for token in tokenize(pre_tokenized)])
            else:
                ids_per_word.append(
                    self._tokenizer.encode(word, add_special_tokens=False).ids
                )
        return np.fromiter(chain.from_iterable(ids_per_word), np.int32), np.int64(
            list(map(len, ids_per_word))
        )


def _is_cut(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Mark word boundaries: before a space, or where a-z precedes an ASCII byte outside a-z."""
    prev_is_letter, next_is_letter = (
        (chars >= ord("a")) & (chars <= ord("z")) for chars in (before, after)
    )
    return (after == ord(" ")) | (prev_is_letter & ~next_is_letter & (after < 0x80))
