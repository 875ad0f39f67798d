"""Test ties and nulls in reports against hand-computed results for a small synthetic city."""

import hashlib
import itertools
from datetime import datetime, timedelta

import pytest

from tests.support import make_data, to_row_tuples
from ticketloom.plans import audit, geography, labels, triage

NOISE_BUCKET = 7582
NOON = datetime(2026, 1, 5, 12)


def generate_training_keys():
    keys = map(str, itertools.count())
    return (
        key
        for key in keys
        if int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 1000 >= 200
    )


def make_square(min_lon):
    corners = [
        (min_lon, 0),
        (min_lon + 2, 0),
        (min_lon + 2, 2),
        (min_lon, 2),
        (min_lon, 0),
    ]
    return [[[{"lon": x, "lat": y} for x, y in corners]]]


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    """Build a dataset whose model predicts Noise for "noise"; otherwise Leak and Pest tie for first."""
    tickets, start = [], datetime(2021, 6, 1)
    for key, (problem, text, borough, longitude, hours) in zip(
        generate_training_keys(),
        [
            ("Noise", "noise", "CORVALE", 0.5, 2),
            ("racket", "noise", "corvale", 1.5, 30),
            ("Pest", "rats", "Corvale", 0.5, 100),
            ("Pest", "noise", "Corvale", 0.5, 200),
            (None, "rats", " Corvale", 0.5, -1),
            (None, None, None, 4.5, 0),
            ("Leak", "drip", " Corvale", None, 0),
        ],
    ):
        timestamps = {
            "created_date": str(start),
            "closed_date": str(start + timedelta(hours=hours)),
        }
        location = {
            "borough": borough,
            "latitude": "1",
            "longitude": longitude and str(longitude),
        }
        tickets.append(
            {"unique_key": key, "problem": problem, "problem_detail": text}
            | timestamps
            | location
        )

    zero_weights = [0.0] * 16_384
    noise_weights = [
        *zero_weights[:NOISE_BUCKET],
        5.0,
        *zero_weights[NOISE_BUCKET + 1 :],
    ]
    classes = [
        ("Pest", 1.0, zero_weights),
        ("Leak", 1.0, zero_weights),
        ("Noise", 0.0, noise_weights),
    ]
    feed = [
        ("b", NOON, "RACKET", "noise", "CORVALE"),
        (None, NOON, None, "rats", " Corvale"),
        ("a", NOON, "Pest", "?!", None),
        ("c", None, "Leak", "drip", "Brennock"),
    ]
    feed_columns = (
        "unique_key",
        "created_date",
        "problem",
        "problem_detail",
        "borough",
    )
    districts = {
        "101": make_square(0),
        "102": make_square(1),
        "103": make_square(4),
        "104": None,
    }
    return make_data(
        tmp_path_factory.mktemp("city"),
        tickets_current=tickets,
        tickets_historic=[],
        ticket_feed=[dict(zip(feed_columns, row)) for row in feed],
        label_map=[{"raw_label": "racket", "label": "Noise"}],
        lexicon=[],
        served_model=[
            dict(zip(("label", "intercept", "coefs"), row)) for row in classes
        ],
        served_idf=[{"bucket_no": NOISE_BUCKET, "idf": 1.0}],
        districts=[
            {"boro_cd": code, "polygons": polygons}
            for code, polygons in districts.items()
        ],
    )


def test_raw_and_canonical_ranks(spark, city):
    assert sorted(to_row_tuples(labels.label_rank_comparison(spark, city))) == [
        (1, "Pest", 2, "Noise", 2),
        (2, None, 2, "Pest", 2),
        (3, "Leak", 1, None, 2),
        (4, "Noise", 1, "Leak", 1),
        (5, "racket", 1, None, None),
    ]


def test_district_profiles(spark, city):
    assert sorted(to_row_tuples(geography.district_profiles(spark, city))) == [
        ("101", 5, "Noise", 2, 4, 30.0),
        ("102", 1, "Noise", 1, 1, 30.0),
        ("103", 1, None, 0, 0, None),
        ("104", 0, None, 0, 0, None),
    ]


def test_accuracy_by_borough_and_year(spark, city):
    # In Corvale, Noise has an F1 of 4/5, and both Pest and the predicted Leak have 0.
    assert sorted(to_row_tuples(audit.accuracy_by_borough_year(spark, city))) == [
        ("Corvale", 2021, 4, 0.5, pytest.approx(4 / 15)),
        ("Unknown", 2021, 1, 1.0, 1.0),
    ]


def test_live_pulse(spark, city):
    rows = sorted(to_row_tuples(triage.live_pulse(spark, city)))
    assert [(row[1], *row[5:]) for row in rows] == [
        ("a", "Pest", "Other", 1 / 3, NOON),
        ("b", "Noise", "Noise", 1 / 3, NOON),
        (None, None, "Leak", 1 / 3, NOON),
    ]


def test_triage(spark, city):
    triaged_df = triage.triage_requests(spark, city).drop("confidence", "expected_days")
    corvale_profile = (4, ("Noise", "Pest"), ())
    null_profile = (None, None, None)
    # Leak has no resolved tickets, so it falls back to the lower median of 2, 30, 100 and 200 hours.
    assert set(to_row_tuples(triaged_df)) == {
        ("a", None, None, None, None, *null_profile),
        ("b", "Noise", "Leak", 2.0, "fast", *corvale_profile),
        ("c", "Leak", "Pest", 30.0, "typical", *null_profile),
        (None, "Leak", "Pest", 30.0, "typical", *null_profile),
    }
    [row] = triage.triage_requests(
        spark, city, text="NOISE", borough="corvale"
    ).collect()
    assert (row.predicted_category, row.speed, row.borough_tickets) == (
        "Noise",
        "fast",
        4,
    )


def test_triage_typed_request_uses_available_published_outputs(
    spark, city, tmp_path, workspace
):
    no_tickets_dir = make_data(tmp_path)
    for source in tmp_path.glob("tickets_*"):
        source.unlink()

    def run_triage():
        request = {"model_dir": city, "text": "noise", "borough": "CORVALE"}
        [row] = triage.triage_typed_request(
            spark, no_tickets_dir, workspace, **request
        ).collect()
        assert (row.borough, row.labels) == ("Corvale", ["Noise", "Leak", "Pest"])
        return row.speed, row.borough_tickets, row.missing

    assert run_triage() == (None, None, ["regression_medians", "borough_profiles"])
    geography.borough_profiles(spark, city, workspace)
    assert run_triage() == (None, 4, ["regression_medians"])
    triage.triage_typed_request(spark, city, workspace)
    assert run_triage() == ("fast", 4, [])
