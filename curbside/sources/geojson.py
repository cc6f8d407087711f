"""Zone boundaries from a GeoJSON FeatureCollection file.

A FeatureCollection is one JSON document, so each file is parsed by one task
(boundary files are small dimensions).  ``coordinates`` is read as raw JSON
text and parsed by geometry type, because Polygon and MultiPolygon nest to
different depths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_COLLECTION_SCHEMA = (
    "type string, features array<struct<type: string, "
    "properties: struct<MOVEMENT_ID: string, DISPLAY_NAME: string, market_id: bigint>, "
    "geometry: struct<type: string, coordinates: string>>>")


def _as_points(rings_col):
    return F.transform(rings_col, lambda ring: F.transform(
        ring, lambda p: F.struct(p.getItem(0).alias("lon"), p.getItem(1).alias("lat"))))


def read_zones_geojson(spark: SparkSession, path: str) -> DataFrame:
    """One typed row per feature: zone_id, market_id, name and parsed shape."""
    doc = spark.read.schema(FEATURE_COLLECTION_SCHEMA).option("multiLine", True).json(path)
    f = doc.select(F.explode("features").alias("f")).select("f.properties.*", "f.geometry.*")
    gtype = F.lower(F.col("type"))
    poly = F.from_json(F.col("coordinates"), "array<array<array<double>>>")
    multi = F.from_json(F.col("coordinates"), "array<array<array<array<double>>>>")
    shape = (F.when(gtype == "polygon", F.array(_as_points(poly)))
             .when(gtype == "multipolygon", F.transform(multi, _as_points)))
    return f.select(F.col("MOVEMENT_ID").cast("bigint").alias("zone_id"), F.col("market_id").cast("bigint").alias("market_id"),
                    F.col("DISPLAY_NAME").alias("name"), shape.alias("shape"))
