"""Test that stored token IDs round-trip exactly and random access needs only a few small reads."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    document,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)
from tests.support import read
from ticketloom.llm import queries
from ticketloom.llm.direct_codes import CodeReader, encode
from ticketloom.llm.text_encoder import TextEncoder
from ticketloom.llm.token_store import TokenStore, write_tokens

FRAGMENTS = st.sampled_from(
    [
        *"aeTS '.,!=7\n\t\xa0éÉßΣİ\u0301\u0338",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
)


class CountingFile:
    def __init__(self, content):
        self._content, self.bytes_read = content, 0

    def size(self):
        return len(self._content)

    def read_at(self, size, offset):
        self.bytes_read += size
        return self._content[offset : offset + size]


def make_skewed_ids(count):
    return (200_000 ** np.random.default_rng(count).random(count)).astype(np.int32)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 600_000])
def test_range_reads_return_original_ids(count):
    ids = make_skewed_ids(count)
    reader = CodeReader(pa.BufferReader(encode(ids)))
    assert len(reader) == count and np.array_equal(reader.read(0, count), ids)
    for start, end in np.sort(
        np.random.default_rng(0).integers(count + 1, size=(20, 2))
    ).tolist():
        assert np.array_equal(reader.read(start, end - start), ids[start:end])
    with pytest.raises(IndexError):
        reader[count]


def test_random_access_reads_few_bytes():
    ids = make_skewed_ids(300_000)
    file = CountingFile(encode(ids))
    reader = CodeReader(file)
    for position in range(0, len(ids), 997):
        file.bytes_read = 0
        assert reader[position] == ids[position] and file.bytes_read < 300


def test_compresses_frequent_ids_and_rejects_truncated_file():
    content = encode(np.repeat(np.int32([49_000, 48_000]), 50_000))
    assert len(content) < 1.15 * 100_000
    with pytest.raises(ValueError):
        CodeReader(pa.BufferReader(content[:-1]))


@pytest.fixture(scope="module")
def both_encoders():
    tokenizer_json = Path(tokenizer_path(queries.WORD_TOKENIZER_FILE)).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.lists(FRAGMENTS, max_size=40).map("".join), max_size=5))
@example(
    [
        " ".join(
            f"{chr(codepoint)} a{chr(codepoint)}{chr(codepoint + 1)}"
            for codepoint in range(0x530)
        )
    ]
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, reference_tokenizer = both_encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder._by_word
    assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_writes_corpus_in_doc_id_order(spark, tmp_path, many_tasks, name):
    texts = [generate_text(seed, seed % 40) for seed in range(150)]
    texts += ["It's  ΟΔΟΣ é ́\x1c\x85x\r\n<|endoftext|>y", " \n "]
    documents_df = make_documents_df(
        spark, [document(*row) for row in enumerate(texts)][::-1]
    )
    output_dir = f"{tmp_path}/with space"
    write_tokens(documents_df, output_dir, tokenizer_path(name), 2, tokens_per_file=300)

    expected = np.concatenate(reference_token_ids(name, texts))
    readers = [
        CodeReader(pa.OSFile(str(path)))
        for path in sorted(tmp_path.glob("*/codes/*.dac"))
    ]
    assert len(readers) > 10
    assert np.array_equal(
        np.concatenate([reader.read(0, len(reader)) for reader in readers]), expected
    )
    store = TokenStore(spark, output_dir)
    for row in store.read().collect():
        assert row.ids == expected[row.start : row.start + row.n_tokens].tolist()
    assert store.token_at(1_234) == expected[1_234]
    with pytest.raises(IndexError):
        store.token_at(len(expected))


def test_stores_all_edge_case_rows(odd, empty, tmp_path):
    path = tokenizer_path(queries.WORD_TOKENIZER_FILE)
    rows = (
        write_tokens(odd, f"{tmp_path}/odd", path, 2).read().orderBy("start").collect()
    )
    expected = reference_token_ids(
        queries.WORD_TOKENIZER_FILE, [row["text"] for row in make_edge_case_rows()]
    )
    assert sorted(row.ids for row in rows) == sorted(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -9,
        *range(1, 9),
        10,
        10,
        10,
        2**62,
    ]
    assert write_tokens(empty, f"{tmp_path}/empty", path, 2).read().collect() == []


def test_stored_token_ids_query_checksums_every_document(spark, small_data):
    documents = read(small_data, "documents").sort_by("doc_id").to_pydict()
    expected, offset = [], 0
    for doc_id, ids in zip(
        documents["doc_id"],
        reference_token_ids(queries.WORD_TOKENIZER_FILE, documents["text"]),
    ):
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert sorted(queries.stored_token_ids(spark, small_data).collect()) == expected
