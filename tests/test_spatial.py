"""Point-in-polygon assignment on hand-drawn planar zones."""

from __future__ import annotations

import json

import pytest

from cityframe.operators.spatial import assign_zone, build_zone_index
from cityframe.sources.geojson import zones_from_geometry_text


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


ZONES = [
    (0, {"type": "Polygon", "coordinates": [square(0, 0, 4, 4)]}),
    (1, {"type": "Polygon", "coordinates": [square(4, 0, 8, 4), square(5, 1, 7, 3)]}),
    (2, {"type": "MultiPolygon", "coordinates": [[square(0, 5, 2, 7)], [square(6, 5, 8, 7)]]}),
    (3, {"type": "Polygon", "coordinates": [square(1, 6, 3, 8)]}),
    (4, {"type": "Polygon", "coordinates": [[[10, 0], [14, 0], [10, 4], [10, 0]]]}),
]

POINTS = [
    (1, 1, 0), (4, 2, None), (4.5, 2, 1), (4.5, 1, 1), (6, 2, None), (7, 2, None),
    (7, 6, 2), (1.5, 6.5, 2), (2.5, 7.5, 3), (11, 1, 4), (13, 3, None), (12, 2, None),
    (10, 0, None), (-5, -5, None),
]


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(zid, f"n{zid}", "b", json.dumps(g)) for zid, g in ZONES]
    df = spark.createDataFrame(rows, "feature_index long, neighborhood string, borough string, geometry string")
    return zones_from_geometry_text(df)


@pytest.mark.parametrize("cell", [0.7, 1.0, 3.0, 50.0])
def test_hand_points(spark, zones, cell):
    index = build_zone_index(zones, cell)
    pts = spark.createDataFrame([(float(x), float(y), z) for x, y, z in POINTS],
                                "x double, y double, expected long")
    out = assign_zone(pts, index, "x", "y", "zone").collect()
    assert len(out) == len(POINTS)
    for r in out:
        assert r["zone"] == r["expected"], (r["x"], r["y"], r["zone"], r["expected"])


def test_null_and_nan_points_get_no_zone(spark, zones):
    index = build_zone_index(zones, 1.0)
    pts = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (float("inf"), 2.0)], "x double, y double")
    out = assign_zone(pts, index, "x", "y", "zone", broadcast=False).collect()
    assert [r["zone"] for r in out] == [None, None, None]


def test_invalid_geometry_is_null(spark):
    df = spark.createDataFrame(
        [(0, "a", "b", '{"type":"Point","coordinates":[1,2]}'),
         (1, "a", "b", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,0]]]}'),
         (2, "a", "b", "not json")],
        "feature_index long, neighborhood string, borough string, geometry string")
    assert [r["polygons"] for r in zones_from_geometry_text(df).collect()] == [None, None, None]
