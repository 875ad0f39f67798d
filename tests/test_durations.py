"""Tests for resolution times and their medians."""

import math
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

from tests.support import to_row_tuples, run_sql
from ticketloom.operators.durations import median_hours, resolved, with_median_hours
from ticketloom.plans.common_sql import RESOLUTION_HOURS_EXPR, LABELLED, query
from ticketloom.plans.resolution import category_median_approx


def test_resolution_hours_use_whole_seconds_and_exclusive_bounds(spark):
    start = datetime(1899, 12, 30, microsecond=900_000)
    offsets = [-5, 0, 0.05, 0.2, 3600, 7199, 7200]
    rows = [(start, start + timedelta(seconds=offset)) for offset in offsets] + [
        (start, None)
    ]
    tickets_df = spark.createDataFrame(
        rows, "created_date timestamp, closed_date timestamp"
    )
    hours = sorted(
        row.resolution_hours for row in resolved(tickets_df, below=2).collect()
    )
    assert hours == [1 / 3600, 1.0, 7199 / 3600]


def test_medians_are_exact(spark):
    rng = random.Random(3)
    hours_by_label = {
        "spread": [rng.randrange(1, 10**7) / 3600 for _ in range(500)],
        "within an hour": [rng.randrange(1, 3600) / 3600 for _ in range(201)],
        "one value": [2.0] * 400,
        "far apart": [0.5, 90_000.0],
        "alone": [7.25],
        None: [1.0, 3.0, 5.0],
    }
    rows = [
        (label, hours) for label, values in hours_by_label.items() for hours in values
    ]
    open_tickets = [("spread", None), ("never closed", None)]
    tickets_df = spark.createDataFrame(
        rows + open_tickets, "label string, resolution_hours double"
    )
    expected = {
        (
            label,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for label, values in (
            hours_by_label | {None: [hours for _, hours in rows]}
        ).items()
    }
    medians_df = median_hours(tickets_df, "label", overall=True).checkpoint()
    assert set(to_row_tuples(medians_df)) == expected

    overall_median = statistics.median_low(hours for _, hours in rows)
    labels_df = spark.createDataFrame(
        [("alone",), ("unseen",), (None,)], "label string"
    )
    actual = set(
        to_row_tuples(with_median_hours(labels_df, medians_df, "label", "hours"))
    )
    assert actual == {
        ("alone", 7.25, False),
        ("unseen", overall_median, True),
        (None, overall_median, True),
    }


def test_approximate_medians_are_within_one_percent_rank_error(spark, odd_data):
    sql = f" SELECT label, {RESOLUTION_HOURS_EXPR} AS hours FROM labelled WHERE label IS NOT NULL AND hours > 0"
    hours_by_label = defaultdict(list)
    for label, value in to_row_tuples(run_sql(odd_data, query(LABELLED, sql))):
        hours_by_label[label].append(value)

    def get_acceptable_medians(values):
        count = len(values)
        return sorted(values)[
            max(0, math.floor(0.49 * count) - 1) : math.ceil(0.51 * count)
        ]

    estimates = category_median_approx(spark, odd_data).collect()
    assert {row.label: row.rows_used for row in estimates} == {
        k: len(v) for k, v in hours_by_label.items()
    }
    assert all(
        row.median_hours in get_acceptable_medians(hours_by_label[row.label])
        for row in estimates
    )
    [overall_median] = {row.overall_median_hours for row in estimates}
    assert overall_median in get_acceptable_medians(
        [value for values in hours_by_label.values() for value in values]
    )
