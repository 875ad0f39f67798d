"""Tests for additive multiset fingerprints of paragraphs and their incremental updates."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import make_edge_case_rows, get_physical_plan, generate_text
from ticketloom.llm.fingerprints import (
    LANES,
    to_hex,
    merge_fingerprints,
    remove_paragraphs,
    fingerprint,
    add_paragraphs,
    tanimoto_similarity,
    update_fingerprint,
    with_fingerprint,
)


def reference_fingerprint(text):
    lane_sums = np.zeros(LANES, np.int64)
    seeds = [xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(LANES)]
    for paragraph in filter(None, (text or "").split("\n")):
        digest = sha256(paragraph.encode()).digest()
        lane_sums += (
            np.uint64([xxh64_intdigest(digest, seed) for seed in seeds]).view(np.int64)
            >> 48
        )
    return lane_sums.astype(np.int32).tolist()


def of(text):
    return fingerprint(F.lit(text).cast("string"))


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def test_edge_cases_match_reference_without_python_udf_or_shuffle(odd, empty):
    result_df = with_fingerprint(odd)
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.fingerprint == reference_fingerprint(row.text) for row in rows)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert with_fingerprint(empty).collect() == []


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(value):
    assert value(of("a\nb\nb\nc")) == value(of("b\nc\n\nb\na\n"))
    assert value(of("a\nb\nb\nc")) != value(of("a\nb\nc")) != value(of("a\nbc"))


def test_paragraphs_are_added_and_removed_incrementally(value):
    assert value(
        add_paragraphs(of("a\nb"), F.lit(["b", None, "c"]))
    ) == reference_fingerprint("c\nb\nb\na")
    assert value(
        remove_paragraphs(of("a\nb\nb"), F.lit(["b"]))
    ) == reference_fingerprint("a\nb")
    assert value(
        remove_paragraphs(of("a"), F.lit(None).cast("array<string>"))
    ) == reference_fingerprint("a")
    assert value(merge_fingerprints(of("a\nb"), of("b\nc"))) == reference_fingerprint(
        "a\nb\nb\nc"
    )


@pytest.mark.parametrize(
    "old, new", [("a\nb\nc", "a\nx"), ("a\nb", "b\nb\na\nc"), (None, "a")]
)
def test_update_fingerprint_matches_full_recompute(value, old, new):
    text_columns = (F.lit(text).cast("string") for text in (old, new))
    assert value(update_fingerprint(of(old), *text_columns)) == reference_fingerprint(
        new
    )


def test_lanes_wrap_on_int32_overflow(value):
    max_fingerprint = F.array_repeat(F.lit(2**31 - 1), LANES)
    assert value(merge_fingerprints(max_fingerprint, max_fingerprint)) == [-2] * LANES
    assert (
        value(
            remove_paragraphs(
                add_paragraphs(max_fingerprint, F.lit(["a"])), F.lit(["a"])
            )
        )
        == [2**31 - 1] * LANES
    )
    assert (
        value(to_hex(F.lit([0, 171, -2, -(2**31)])))
        == "00000000000000abfffffffe80000000"
    )


def test_tanimoto_similarity_approximates_paragraph_jaccard(value):
    def make_text(start_seed):
        return "\n".join(
            generate_text(seed, 5) for seed in range(start_seed, start_seed + 40)
        )

    for offset in (4, 20, 40):
        jaccard = (40 - offset) / (40 + offset)
        assert value(
            tanimoto_similarity(of(make_text(0)), of(make_text(offset)))
        ) == pytest.approx(jaccard, abs=0.15)
    assert (
        value(tanimoto_similarity(of(make_text(0)), of(make_text(0))))
        == value(tanimoto_similarity(of(None), of("")))
        == 1
    )
    assert value(tanimoto_similarity(of(None), of("a"))) == 0
