"""Tests for term frequency spike detection."""

import statistics
from datetime import datetime, timedelta, timezone

import pytest

from tests.support import to_row_tuples
from ticketloom.operators.spikes import (
    SpikeRule,
    find_spikes,
    rank_spikes,
    get_time_span,
)

RULE = SpikeRule(window_days=10, min_recent=4, min_z=-1.0)


def spikes(spark, occurrences, **options):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    rows = [
        (None if day is None else epoch + timedelta(day), [term] * n)
        for day, term, n in occurrences
    ]
    tickets_df = spark.createDataFrame(
        rows, "created_date timestamp, tokens array<string>"
    )
    spike_rows = to_row_tuples(
        find_spikes(tickets_df, get_time_span(tickets_df), RULE, **options)
    )
    return {term: pytest.approx(tuple(stats)) for term, *stats in spike_rows}


def expected_spike_stats(recent_count, period_counts):
    mean = statistics.mean(period_counts)
    stddev = statistics.stdev(period_counts)
    return recent_count, mean, stddev, (recent_count - mean) / stddev


TERM_OCCURRENCES = [
    (35, "", 0),
    (None, "rising", 99),
    (-1, "rising", 1),
    (1, "rising", 2),
    (24.9999, "rising", 1),
    (25, "rising", 9),
    (32, "new", 5),
    (33, "rare", 3),
    (12, "steady", 6),
    (31, "steady", 6),
]


def test_baseline_includes_only_periods_where_term_occurs(spark):
    assert spikes(spark, TERM_OCCURRENCES) == {
        "rising": expected_spike_stats(9, [1, 2, 10]),
        "new": (5, 5.0, 1.0, 0.0),
    }


def test_zero_fill_includes_empty_periods_in_baseline(spark):
    assert spikes(spark, TERM_OCCURRENCES, zero_fill=True) == {
        "rising": expected_spike_stats(9, [1, 2, 0, 10, 0]),
        "new": expected_spike_stats(5, [0, 0, 0, 0, 5]),
        "steady": expected_spike_stats(6, [0, 0, 6, 0, 6]),
    }


def test_large_counts_do_not_lose_precision(spark):
    base = 10**13
    rows = [
        ("near", base, 0),
        ("near", base + 2, base + 2),
        *[("steady", base + 1, base)] * 3,
    ]
    counts_df = spark.createDataFrame(rows, "term string, uses long, recent long")
    [(term, *stats)] = to_row_tuples(rank_spikes(counts_df, RULE))
    assert (term, tuple(stats)) == (
        "near",
        pytest.approx(expected_spike_stats(base + 2, [base, base + 2])),
    )
