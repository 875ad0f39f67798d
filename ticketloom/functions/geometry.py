"""Column expressions for point-in-polygon tests.

An edge is a struct(x1, y1, x2, y2) oriented upwards, so adjacent polygons perform identical
arithmetic on a shared border and never both contain a point near it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTSIDE, ON_BORDER, INSIDE = 1, 0, -1


def upward_edge(start: Column, end: Column) -> Column:
    """Build the edge between two struct(lon, lat) vertices, with the lower endpoint first."""

    def make_edge(low: Column, high: Column) -> Column:
        return F.struct(
            low.lon.alias("x1"),
            low.lat.alias("y1"),
            high.lon.alias("x2"),
            high.lat.alias("y2"),
        )

    return F.when(start.lat <= end.lat, make_edge(start, end)).otherwise(
        make_edge(end, start)
    )


def ring_position(x: Column, y: Column, edges: Column) -> Column:
    """Classify a point as OUTSIDE, ON_BORDER or INSIDE a ring, using the edges that span `y`.

    Uses ray casting: each edge crossed by an eastward ray flips the sign, and an edge through the
    point fixes the result at zero.
    """

    def update_position(position: Column, edge: Column) -> Column:
        cross_product = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (
            x - edge.x1
        )
        in_x_range = x.between(F.least(edge.x1, edge.x2), F.greatest(edge.x1, edge.x2))
        return (
            F.when(~y.between(edge.y1, edge.y2), position)
            .when(in_x_range & (cross_product == 0), ON_BORDER)
            .when((y < edge.y2) & (cross_product > 0), -position)
            .otherwise(position)
        )

    return F.aggregate(edges, F.lit(OUTSIDE), update_position)


def polygon_contains(x: Column, y: Column, rings: Column) -> Column:
    """Check whether a point is strictly inside the exterior ring and strictly outside every hole.

    `rings` is an array of struct(is_hole, edges) that includes the exterior ring.
    """
    return F.forall(
        rings,
        lambda ring: ring_position(x, y, ring.edges)
        == F.when(ring.is_hole, OUTSIDE).otherwise(INSIDE),
    )


def widest_gap(spans: Column) -> Column:
    """Return the widest gap between struct(west, east) spans, as a span of possibly zero width."""

    def make_state(covered_to: Column, west: Column, east: Column) -> Column:
        gap = F.struct(west.alias("west"), east.alias("east"))
        return F.struct(covered_to.alias("covered_to"), gap.alias("gap"))

    def merge_span(acc: Column, span: Column) -> Column:
        is_wider = span.west - acc.covered_to > acc.gap.east - acc.gap.west
        covered_to = F.greatest(acc.covered_to, span.east)
        unchanged = make_state(covered_to, acc.gap.west, acc.gap.east)
        widened = make_state(covered_to, acc.covered_to, span.west)
        return F.when(is_wider, widened).otherwise(unchanged)

    start = F.array_min(spans).west
    return F.aggregate(
        F.sort_array(spans), make_state(start, start, start), merge_span
    ).gap
