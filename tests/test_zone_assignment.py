"""Zone assignment on the real zone layer against a brute-force ray-casting check."""

from __future__ import annotations

import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityframe.functions.geo import NY_LONG_ISLAND_FTUS
from cityframe.operators.spatial import assign_lonlat, lonlat_index
from cityframe.plans import trips
from cityframe.sources.geojson import read_zones


def _forward(lon, lat):
    p = NY_LONG_ISLAND_FTUS
    n, af, rho0 = p.constants
    e = p.e
    phi = np.radians(lat)
    t = np.tan(np.pi / 4 - phi / 2) / ((1 - e * np.sin(phi)) / (1 + e * np.sin(phi))) ** (e / 2)
    rho = af * t ** n
    theta = n * np.radians(lon - p.lon0)
    return (p.false_easting + rho * np.sin(theta)) / p.unit, (rho0 - rho * np.cos(theta)) / p.unit


def brute_force_zone(zones, x, y, projected):
    """Lowest zone id whose polygon strictly contains (x, y), checking every edge of every zone."""
    for zid, polygons in zones:
        inside_any, on_edge = False, False
        for part in polygons:
            crossings = 0
            for ring in part:
                v = np.asarray(ring, dtype=float)
                if projected:
                    vx, vy = _forward(v[:, 0], v[:, 1])
                else:
                    vx, vy = v[:, 0], v[:, 1]
                x1, y1, x2, y2 = vx[:-1], vy[:-1], vx[1:], vy[1:]
                cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                spans = (y1 > y) != (y2 > y)
                crossings += int(np.sum(spans & ((cross > 0) == (y2 > y1))))
                on_edge |= bool(np.any((cross == 0) & (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2))
                                       & (np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2))))
            inside_any |= crossings % 2 == 1
        if inside_any and not on_edge:
            return zid
    return None


@pytest.mark.parametrize("projected", [True, False])
def test_matches_brute_force(spark, sf0001, projected):
    zones_df = trips.zone_table(spark, sf0001)
    zones = sorted((r["zone_id"], r["polygons"]) for r in zones_df.collect())
    green = spark.read.parquet(f"{sf0001}/green_trips.parquet").select("pickup_longitude", "pickup_latitude")
    out = assign_lonlat(green, lonlat_index(zones_df, projected), "pickup_longitude", "pickup_latitude",
                        "zone", projected).collect()
    assert len(out) == green.count()
    checked = 0
    for r in out:
        lon, lat = r["pickup_longitude"], r["pickup_latitude"]
        if lon is None or lat is None or not (abs(lon) <= 180 and abs(lat) < 90):
            assert r["zone"] is None
            continue
        x, y = _forward(np.float64(lon), np.float64(lat)) if projected else (lon, lat)
        assert r["zone"] == brute_force_zone(zones, x, y, projected), (lon, lat)
        checked += 1
    assert checked > 100


def test_grid_size_does_not_change_zones(spark, sf0001):
    zones_df = trips.zone_table(spark, sf0001)
    pts = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").select("pickup_longitude", "pickup_latitude")
    results = []
    for cell in (700.0, 5000.0):
        out = assign_lonlat(pts, lonlat_index(zones_df, True, cell), "pickup_longitude", "pickup_latitude", "z")
        results.append(sorted((r[0], r[1], r[2]) for r in out.fillna(-1.0).collect()))
    assert results[0] == results[1]


def test_geojson_file_reader(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/neighborhoods.parquet").orderBy("feature_index").collect()
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"neighborhood": r["neighborhood"], "borough": r["borough"]},
         "geometry": json.loads(r["geometry"])} for r in rows]}
    path = os.path.join(tempfile.mkdtemp(prefix="zones-"), "zones.geojson")
    with open(path, "w") as f:
        json.dump(doc, f, indent=1)
    from_file = {r["zone_id"]: (r["neighborhood"], r["borough"], r["polygons"]) for r in read_zones(spark, path).collect()}
    from_table = {r["zone_id"]: (r["neighborhood"], r["borough"], r["polygons"])
                  for r in trips.zone_table(spark, sf0001).collect()}
    assert from_file == from_table


def test_assignment_keeps_every_row(spark, odd):
    raw = spark.read.parquet(f"{odd}/yellow_trips.parquet")
    assigned = trips.pickup_zone_assignment(spark, odd)
    assert assigned.count() == raw.count()
    assert assigned.where(F.col("pickup_zone").isNotNull()).count() > 0


def test_shuffle_join_fallback_matches_broadcast(spark, sf0001):
    zones_df = trips.zone_table(spark, sf0001)
    index = lonlat_index(zones_df, True)
    pts = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").select("pickup_longitude", "pickup_latitude")
    results = []
    for broadcast in (True, False):
        out = assign_lonlat(pts, index, "pickup_longitude", "pickup_latitude", "z", broadcast=broadcast)
        results.append(sorted((r[0], r[1], r[2]) for r in out.fillna(-1.0).fillna(-1).collect()))
    assert results[0] == results[1]
