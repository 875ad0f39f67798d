"""Tests for reading raw extracts, district boundaries and feed files. Edge cases are synthetic."""

import json
from datetime import datetime

import pytest

from tests.support import assert_same_rows, to_row_tuples
from ticketloom.functions.parsing import parse_decimal, parse_time
from ticketloom.plans.ingest import normalize_source
from ticketloom.sources.feed import get_feed_schema, read_feed, write_feed
from ticketloom.sources.tables import read_table
from ticketloom.sources.tickets import TICKET_COLUMNS, normalize


def run_parser(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(to_row_tuples(df.select("text", parser("text"))))


def test_parses_only_valid_iso_timestamps(spark):
    valid = {
        "2021-03-04T05:06:07.250": datetime(2021, 3, 4, 5, 6, 7, 250_000),
        "2021-03-04 05:06:07": datetime(2021, 3, 4, 5, 6, 7),
        "2021-03-04T05:06:07.123456789": datetime(2021, 3, 4, 5, 6, 7, 123_456),
        "\xa0 2020-02-29\t\n": datetime(2020, 2, 29),
        "1499-12-30": datetime(1499, 12, 30),
    }
    invalid = [
        "2021",
        "2021-3-4",
        "2021-02-29",
        "0000-00-00",
        "2021-03-04T05:06",
        "pending",
        "",
        None,
    ]
    invalid += [
        "2021-03-04T24:00:00",
        "2021-03-04T05:06:60",
        "2021-03-04T05:06:07Z",
        "now",
    ]
    assert run_parser(spark, parse_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parses_only_plain_decimals(spark):
    valid = {"44.5": 44.5, " -31.25\n": -31.25, "0": 0.0, "+900": 900.0}
    invalid = ["44,31", "31.2 W", "1e3", "NaN", "Infinity", "1d", "--", ".", "", None]
    assert run_parser(
        spark, parse_decimal, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_normalize_applies_common_schema_and_is_idempotent(spark):
    raw_df = spark.createDataFrame(
        [("7", " Damp ", "wet wall", "1899-12-30", "x")],
        "unique_key string, complaint_type string, descriptor string, closed_date string, z string",
    )
    normalized_df = normalize(raw_df)
    assert normalized_df.dtypes == list(TICKET_COLUMNS.items())
    assert to_row_tuples(normalized_df)[0][:6] == (
        "7",
        None,
        datetime(1899, 12, 30),
        None,
        " Damp ",
        "wet wall",
    )
    assert_same_rows(normalize(normalized_df), normalized_df)


def test_csv_source_preserves_leading_zeros_and_early_dates(spark, tmp_path, workspace):
    csv_text = 'unique_key,incident_zip,descriptor,created_date\n001,00042,"a ""b"",\nc",1500-01-01\n'
    (tmp_path / "extract.csv").write_text(csv_text)
    normalized_df = normalize_source(spark, tmp_path, workspace, source="extract")
    result_df = normalized_df.select(
        "unique_key", "incident_zip", "problem_detail", "created_date"
    )
    assert to_row_tuples(result_df) == [
        ("001", "00042", 'a "b",\nc', datetime(1500, 1, 1))
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tickets_historic"):
        normalize_source(spark, tmp_path)


def test_geojson_geometries_are_normalized_to_multipolygons(spark, tmp_path):
    ring = [[0, 0], [2, 0.5], [1, 3], [0, 0]]
    geometries = {
        "101": {"type": "Polygon", "coordinates": [ring]},
        "102": {"type": "MultiPolygon", "coordinates": [[ring], [ring]]},
        "103": None,
    }
    features = [
        {"properties": {"boro_cd": key}, "geometry": geometries[key]}
        for key in geometries
    ]
    (tmp_path / "districts.geojson").write_text(
        json.dumps({"features": features}, indent=1)
    )
    polygon = [[(float(x), float(y)) for x, y in ring]]
    districts = dict(read_table(spark, f"{tmp_path}/districts.geojson").collect())
    assert districts == {"101": [polygon], "102": [polygon, polygon], "103": None}


def test_feed_files_round_trip_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        ' "a", b ',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#1",
        "null",
        "\\N",
    ]
    texts += ['"', '""', "\n", "🐭\xa0", "N/A", "a\x00b", "word " * 50_000]
    timestamp = datetime(1899, 12, 30, 1, 2, 3, 456_789)
    rows = [
        (text, timestamp, text, text, text, text, 0.1 + 0.2, -1e-9) for text in texts
    ]
    feed_df = spark.createDataFrame([*rows, (None,) * 8], get_feed_schema())
    assert write_feed(feed_df, f"{tmp_path}/feed") == len(texts) + 1
    assert_same_rows(read_feed(spark, f"{tmp_path}/feed", get_feed_schema()), feed_df)


def test_rejects_feed_file_with_mismatched_header(spark, tmp_path):
    columns = reversed(get_feed_schema().names)
    (tmp_path / "swapped.csv").write_text(",".join(columns) + "\n1,2,c,d,e,f,,h\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_feed(spark, str(tmp_path), get_feed_schema()).collect()
