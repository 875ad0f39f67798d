"""Read district boundaries from GeoJSON, the format cities publish them in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<struct<lon:double,lat:double>>>>"


def read_districts(
    spark: SparkSession, path: str, code_property: str = "boro_cd"
) -> DataFrame:
    """Read feature collections as (boro_cd, polygons). Non-polygon features get null polygons."""
    # Polygons and multipolygons nest to different depths, so read coordinates as strings first.
    schema = (
        "features array<struct<properties: map<string,string>, "
        "geometry: struct<type: string, coordinates: string>>>"
    )
    features = spark.read.json(path, schema, multiLine=True).select(
        F.inline("features")
    )
    geometry_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    multipolygon_json = F.when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    polygons = F.from_json(multipolygon_json, "array<array<array<array<double>>>>")
    return features.select(
        F.col("properties")[code_property].alias("boro_cd"),
        F.transform(
            polygons, lambda rings: F.transform(rings, _ring_to_vertices)
        ).alias("polygons"),
    )


def _ring_to_vertices(ring: Column) -> Column:
    return F.transform(
        ring, lambda point: F.struct(point[0].alias("lon"), point[1].alias("lat"))
    )
