"""Tests for sharding: Hilbert curve ordering, shard balance and file skipping."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import document, make_documents_df, make_edge_case_rows
from tests.support import read
from ticketloom.llm import queries
from ticketloom.llm.hilbert import hilbert_index
from ticketloom.llm.sharding import ShardSet, write_shards

DIMENSIONS = ["source", "lang", "n_chars"]


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def corpus(hot_share=0.0):
    rng = random.Random(3)
    return [
        (
            document(doc_id, "hot", "s00", "l0")
            if rng.random() < hot_share
            else document(
                doc_id, "x" * rng.randrange(400), f"s{doc_id % 32:02}", f"l{doc_id % 7}"
            )
        )
        for doc_id in range(1_500)
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (3, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_rows_follow_hilbert_order_and_hot_cell_is_split(spark, tmp_path, many_tasks):
    input_rows = corpus(hot_share=0.35)
    shards = write_shards(
        make_documents_df(spark, input_rows),
        str(tmp_path),
        DIMENSIONS,
        shards=7,
        file_bytes=20_000,
    )
    rows = shards.read().collect()
    assert_contiguous_slots(rows)
    assert set(Counter(row.shard for row in rows).values()) == {214, 215}

    columns = [[row[name] for row in input_rows] for name in DIMENSIONS]
    cells = [
        np.searchsorted(sorted(column), column) * 256 // len(input_rows)
        for column in columns
    ]
    expected = np.argsort(hilbert_index(np.transpose(cells), 8), kind="stable").tolist()
    assert [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ] == expected
    parts = shards.manifest().collect()
    assert {part.part: part.rows for part in parts} == Counter(row.part for row in rows)
    assert max(part.bytes for part in parts) <= 20_400


def test_documents_with_null_ids_are_sharded_evenly(spark, tmp_path):
    input_rows = [corpus()[0] | {"doc_id": None, "text": str(i)} for i in range(40)]
    rows = (
        write_shards(
            make_documents_df(spark, input_rows), str(tmp_path), ["lang"], shards=4
        )
        .read()
        .collect()
    )
    assert_contiguous_slots(rows)
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(4), 10)


def test_range_filters_on_any_dimension_skip_files(spark, tmp_path):
    input_rows = corpus()
    write_shards(
        make_documents_df(spark, input_rows),
        str(tmp_path),
        DIMENSIONS,
        shards=24,
        balance="bytes",
    )
    shards = ShardSet(spark, str(tmp_path))
    part_sizes = [part.bytes for part in shards.manifest().collect()]
    assert len(part_sizes) == 24 and max(part_sizes) - min(part_sizes) <= 800
    for dimension, bounds in {
        "source": ("s00", "s03"),
        "lang": ("l6", "l6"),
        "n_chars": (0, 50),
    }.items():
        assert shards.parts_within({dimension: bounds}).count() <= 14
        expected = [
            row["doc_id"]
            for row in input_rows
            if bounds[0] <= row[dimension] <= bounds[1]
        ]
        assert (
            sorted(row.doc_id for row in shards.read({dimension: bounds}).collect())
            == expected
        )
    assert shards.read({"lang": ("x", "y")}).count() == 0


def test_write_shards_preserves_edge_case_rows(odd, empty, tmp_path):
    rows = write_shards(odd, f"{tmp_path}/odd", DIMENSIONS).read().collect()
    assert_contiguous_slots(rows)
    assert Counter(row[:5] for row in rows) == Counter(
        tuple(row.values()) for row in make_edge_case_rows()
    )
    assert {(row.curve, row.tie, row.row) for row in rows} == {("curve", "tie", "row")}
    assert write_shards(empty, f"{tmp_path}/empty", DIMENSIONS).read().collect() == []


def test_query_round_trips_all_documents(spark, small_data):
    rows = queries.hilbert_shards(spark, small_data).collect()
    assert_contiguous_slots(rows)
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read(small_data, "documents").to_pylist()
    }
    expected = {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row[:3] for row in rows} == expected
