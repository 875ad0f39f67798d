"""Tests that encoding and decoding exactly match the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    tokenizer_path,
)
from tests.support import read
from ticketloom.llm import queries
from ticketloom.llm.piece_model import PieceModel
from ticketloom.llm.pieces import (
    LONG_WORD_THRESHOLD,
    PieceDecoder,
    PieceEncoder,
    SentencePiece,
)
from ticketloom.llm.word_cache import WordCache

FRAGMENTS = st.sampled_from(
    [*"aeinst -=.\n\t▁é😀\x00", "   ", "the", "ing", "<s>", "<0x41>", "12"]
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def encoder(path):
    return PieceEncoder(PieceModel.parse(Path(path).read_bytes()))


@pytest.fixture(scope="module")
def decoder(path):
    return PieceDecoder(PieceModel.parse(Path(path).read_bytes()))


def encode(encoder, texts, cache=None):
    return encoder.encode(
        [text.encode() for text in texts], cache or WordCache(99)
    ).to_pylist()


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.text() | st.lists(FRAGMENTS, max_size=60).map("".join), max_size=5))
def test_encode_matches_library_on_arbitrary_text(encoder, library, texts):
    assert encode(encoder, texts) == [library.encode(text) for text in texts]


@pytest.mark.parametrize(
    "length", [LONG_WORD_THRESHOLD - 1, LONG_WORD_THRESHOLD, 5_000]
)
def test_encode_matches_library_on_long_runs(encoder, library, length):
    patterns = [" ", "a", "-=", "日本語", generate_text(1, 2_000).replace(" ", "")]
    texts = [(pattern * length)[:length] for pattern in patterns]
    assert encode(encoder, texts) == library.encode(texts)


def test_full_cache_does_not_affect_encoding(encoder, library):
    cache = WordCache(50)
    for seed in range(5):
        assert encode(encoder, [generate_text(seed)], cache) == [
            library.encode(generate_text(seed))
        ]


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.lists(st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_library_on_arbitrary_ids(decoder, library, id_sequences):
    decoded = decoder.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_sequences]


def test_null_and_out_of_range_ids_decode_as_unknown(decoder, library):
    id_sequences = pa.array([None, [None], [-1], [32_000]], pa.list_(pa.int32()))
    assert decoder.decode(id_sequences).to_pylist() == ["", *[library.decode([0])] * 3]


def test_parse_rejects_unsupported_and_malformed_models(path):
    # The synthetic suffix configures the normalizer to collapse extra whitespace.
    for model_bytes in (Path(path).read_bytes() + b"\x1a\x02\x20\x01", b"\xff" * 20):
        with pytest.raises(ValueError):
            PieceModel.parse(model_bytes)


def test_edge_cases_round_trip_losslessly(spark, path, library, odd, empty):
    tokenizer = SentencePiece(spark, path)
    result_df = tokenizer.decode(tokenizer.encode(odd))
    rows = result_df.collect()
    assert len(rows) == len(
        make_edge_case_rows()
    ) and "Exchange" not in get_physical_plan(result_df)
    for row in rows:
        assert row.ids == library.encode(row.text or "") and row.decoded == (
            row.text or ""
        )
    single_pass_df = tokenizer.round_trip(odd)
    assert (
        single_pass_df.collect() == rows
        and get_physical_plan(single_pass_df).count("there_and_back(") == 1
    )
    assert tokenizer.round_trip(empty).collect() == []


def test_query_digests_match_library_for_all_documents(spark, library, small_data):
    expected = set()
    for row in read(small_data, "documents").to_pylist():
        ids = library.encode(row["text"])
        digests = (
            sha256(text.encode())
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.add(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert set(queries.piece_round_trip(spark, small_data).collect()) == expected
