"""The neighborhood zone layer: GeoJSON features to a zone table.

A zone table has ``zone_id bigint`` (the feature's 0-based position in its
file), ``neighborhood``, ``borough`` and ``polygons``, a MultiPolygon as nested
arrays: parts, then rings (outer ring first, then holes), then ``[x, y]``
vertices in written order with the closing vertex kept.  A Polygon becomes a
one-part list.  Geometry that is not a valid Polygon or MultiPolygon gives
null ``polygons``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RING = "array<array<double>>"
POLYGON = f"array<{RING}>"
MULTIPOLYGON = f"array<{POLYGON}>"

_FEATURES_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType()), True),
        # Coordinates stay JSON text here; they are parsed by geometry type below.
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType(), True),
            T.StructField("coordinates", T.StringType(), True),
        ]), True),
    ])), True),
])


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """Features of a GeoJSON FeatureCollection file as rows.

    Columns: ``feature_index`` (position in the file), ``neighborhood``,
    ``borough`` (from the feature properties) and ``geometry_type`` /
    ``coordinates`` (the coordinates as JSON text).  A FeatureCollection is a
    single JSON document, so each file is read by one task; zone layers are
    small reference data.
    """
    raw = spark.read.schema(_FEATURES_SCHEMA).option("multiLine", True).json(path)
    feats = raw.select(F.posexplode("features").alias("feature_index", "f"))
    return feats.select(
        F.col("feature_index").cast("bigint").alias("feature_index"),
        F.col("f.properties").getItem("neighborhood").alias("neighborhood"),
        F.col("f.properties").getItem("borough").alias("borough"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


def _valid(polys: Column) -> Column:
    """Every part has rings; every ring is closed with at least four vertices that begin with two finite numbers."""
    def good_vertex(v: Column) -> Column:
        return (F.size(v) >= 2) & v[0].isNotNull() & v[1].isNotNull() \
            & ~F.isnan(v[0]) & ~F.isnan(v[1])

    def good_ring(r: Column) -> Column:
        return (F.size(r) >= 4) & F.forall(r, good_vertex) \
            & (F.element_at(r, 1) == F.element_at(r, -1))

    return polys.isNotNull() & (F.size(polys) > 0) & F.forall(
        polys, lambda part: (F.size(part) > 0) & F.forall(part, good_ring))


def parse_polygons(geometry_type: Column, coordinates: Column) -> Column:
    """MultiPolygon nested arrays from a geometry type and its coordinates JSON text.

    Of a vertex with an altitude, longitude and latitude are kept.
    """
    polys = (F.when(geometry_type == "Polygon", F.array(F.from_json(coordinates, POLYGON)))
             .when(geometry_type == "MultiPolygon", F.from_json(coordinates, MULTIPOLYGON)))
    flat = F.transform(polys, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: F.slice(v, 1, 2))))
    return F.when(_valid(polys), flat)


def zones_from_features(features: DataFrame) -> DataFrame:
    """Zone table from ``read_geojson_features`` output."""
    return features.select(
        F.col("feature_index").alias("zone_id"), "neighborhood", "borough",
        parse_polygons(F.col("geometry_type"), F.col("coordinates")).alias("polygons"))


def zones_from_geometry_text(neighborhoods: DataFrame) -> DataFrame:
    """Zone table from rows holding each feature's GeoJSON geometry as text."""
    g = F.col("geometry")
    return neighborhoods.select(
        F.col("feature_index").cast("bigint").alias("zone_id"), "neighborhood", "borough",
        parse_polygons(F.get_json_object(g, "$.type"), F.get_json_object(g, "$.coordinates")).alias("polygons"))


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zone table straight from a GeoJSON FeatureCollection file."""
    return zones_from_features(read_geojson_features(spark, path))
