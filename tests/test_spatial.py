"""Tests for point-in-polygon joins, validated against winding numbers in exact arithmetic."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise, product

from tests.support import to_row_tuples
from ticketloom.operators.spatial import DistrictMap
from ticketloom.sources.tables import SCHEMAS


def ring(*vertices):
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


DISTRICTS = {
    "overlapping holes": [[box(0, 0, 8, 8), box(1, 1, 4, 4), box(3, 3, 6, 6)[::-1]]],
    "enclave": [[box(1, 1, 4, 4)]],
    "notched": [[ring((8, 0), (14, 0), (14, 8), (11, 2), (8, 8))[::-1]]],
    "overlapping islands": [
        [box(-4, 0, -1, 3)],
        [box(-3, 1, 0, 5)],
        [box(15, 0, 16, 1)],
    ],
    "island in a lake": [[box(0, 9, 9, 14), box(1, 10, 8, 13)], [box(2, 11, 7, 12)]],
    "hole outside": [[box(10, 9, 12, 11), box(11, 10, 15, 14)]],
    "diamond on top": [[ring((7, -3), (10, 0), (7, 3), (4, 0))]],
    "unmapped": None,
    "no polygons": [],
}


def position(x, y, vertices):
    winding_number = 0
    for (x1, y1), (x2, y2) in pairwise(
        [tuple(map(Fraction, vertex)) for vertex in vertices]
    ):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross_product == 0 and (x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0:
            return "border"
        winding_number += (y1 <= y < y2 and cross_product > 0) - (
            y2 <= y < y1 and cross_product < 0
        )
    return "inside" if winding_number else "outside"


def find_containing_districts(x, y):
    x, y = Fraction(x), Fraction(y)
    return [
        name
        for name, polygons in DISTRICTS.items()
        if any(
            position(x, y, exterior) == "inside"
            and all(position(x, y, hole) == "outside" for hole in holes)
            for exterior, *holes in polygons or []
        )
    ]


def place(spark, districts, points):
    districts_df = spark.createDataFrame(list(districts.items()), SCHEMAS["districts"])
    tickets_df = spark.createDataFrame(points, "longitude double, latitude double")
    return to_row_tuples(DistrictMap(districts_df).place(tickets_df))


def test_grid_points_match_reference_on_and_off_boundaries(spark):
    points = [(x / 2, y / 4) for x, y in product(range(-10, 35), range(-16, 60))] + [
        (0.5, 0.5)
    ]
    expected = [
        (x, y, name)
        for x, y in points
        for name in find_containing_districts(x, y) or [None]
    ]
    assert Counter(place(spark, DISTRICTS, points)) == Counter(expected)


def test_rows_with_invalid_coordinates_are_kept_with_null_district(spark):
    invalid_values = [None, math.nan, math.inf, -1e308]
    points = [(value, 0.5) for value in invalid_values] + [
        (0.5, value) for value in invalid_values
    ]
    assert [district for _, _, district in place(spark, DISTRICTS, points)] == [
        None
    ] * len(points)


def test_map_without_polygons_assigns_null_district(spark):
    assert place(spark, {"unmapped": None}, [(1.0, 1.0)]) == [(1.0, 1.0, None)]
