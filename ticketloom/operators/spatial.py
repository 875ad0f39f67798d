"""Spatial join of tickets to districts, using an equi-join instead of a cross join.

The map is divided into thin east-west strips. Each district is indexed by every strip it overlaps,
along with its few edges in that strip and a core interval that lies entirely inside the district.
Tickets use their strip as the join key, and only those outside the core need a point-in-polygon
test. No aggregation follows the join, so it also supports streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once
from ticketloom.functions.geometry import polygon_contains, upward_edge, widest_gap
from ticketloom.operators.joins import join_lookup


class DistrictMap:
    """A spatial index of district boundaries (boro_cd, polygons) for point-in-polygon lookups."""

    def __init__(self, districts: DataFrame):
        edges_df = _edges(districts)
        # Strips a third of the mean edge height limit the index to five entries per edge overall.
        mean_height = edges_df.agg(F.avg(F.col("edge.y2") - F.col("edge.y1"))).first()[
            0
        ]
        self._height = (mean_height or 1.0) / 3
        strip_ids = F.sequence(
            self._strip(F.col("edge.y1")), self._strip(F.col("edge.y2"))
        )
        strips_df = _group_edges_by_strip(
            edges_df.withColumn("_strip", F.explode(strip_ids))
        )

        # No edge crosses a gap, so the whole gap is inside the district if its midpoint is.
        gap = F.col("gap")
        midpoint = ((gap.west + gap.east) / 2, (F.col("_strip") + 0.5) * self._height)
        core = F.when(_district_contains(*midpoint), gap)
        self._strips = strips_df.withColumn("_core", core).drop("gap").checkpoint()

    def place(self, tickets: DataFrame) -> DataFrame:
        """Add `district`, returning one row per district that strictly contains the ticket.

        Unmatched tickets get a single row with a null district.
        """
        x, y = F.col("longitude"), F.col("latitude")
        in_bounds = x.between(F.col("_west"), F.col("_east"))
        in_core = (F.col("_core.west") < x) & (x < F.col("_core.east"))
        in_district = in_bounds & (in_core | _district_contains(x, y))
        points_df = tickets.withColumn("_strip", self._strip(y))
        joined_df = join_lookup(points_df, self._strips, ["_strip"], where=in_district)
        return joined_df.select(*tickets.columns, "district")

    def _strip(self, y: Column) -> Column:
        return F.floor(y / self._height)


def _district_contains(x: Column, y: Column) -> Column:
    return F.exists("_polygons", lambda rings: polygon_contains(x, y, rings))


def _group_edges_by_strip(edges_df: DataFrame) -> DataFrame:
    """Aggregate edges by strip and district into `_polygons`, their bounds and the widest `gap`."""
    endpoint_cols = ("edge.x1", "edge.x2")
    span = F.struct(
        F.least(*endpoint_cols).alias("west"), F.greatest(*endpoint_cols).alias("east")
    )
    spans = F.flatten(F.collect_list("spans")).alias("spans")
    ring = F.struct((F.col("ring") > 0).alias("is_hole"), "edges")
    num_partitions = edges_df.sparkSession.sparkContext.defaultParallelism
    return (
        edges_df.repartition(num_partitions, "_strip", "district")
        .groupBy("_strip", "district", "polygon", "ring")
        .agg(F.collect_list("edge").alias("edges"), F.collect_list(span).alias("spans"))
        .groupBy("_strip", "district", "polygon")
        .agg(
            F.collect_list(ring).alias("rings"),
            F.min("ring").alias("first_ring"),
            spans,
        )
        .filter(F.col("first_ring") == 0)
        .groupBy("_strip", "district")
        .agg(F.collect_list("rings").alias("_polygons"), spans)
        .select(
            "_strip",
            "district",
            "_polygons",
            F.array_min("spans.west").alias("_west"),
            F.array_max("spans.east").alias("_east"),
            evaluate_once(widest_gap(F.col("spans"))).alias("gap"),
        )
    )


def _edges(districts: DataFrame) -> DataFrame:
    """Return one (district, polygon, ring, edge) row per edge. Ring 0 is the exterior ring."""
    polygons_df = districts.select(
        F.col("boro_cd").alias("district"),
        F.posexplode("polygons").alias("polygon", "rings"),
    )
    rings_df = polygons_df.select(
        "district", "polygon", F.posexplode("rings").alias("ring", "vertices")
    )
    num_edges = F.greatest(F.size("vertices") - 1, F.lit(0))
    edges = F.zip_with(
        F.slice("vertices", 1, num_edges),
        F.slice("vertices", 2, num_edges),
        upward_edge,
    )
    return rings_df.select(
        "district", "polygon", "ring", F.explode(edges).alias("edge")
    )
