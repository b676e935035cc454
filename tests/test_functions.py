"""Projection, slope, dates, house numbers and county codes as column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cityframe.functions.address import borocode, house_number
from cityframe.functions.dates import parse_listed_date, parse_ticket_date, violation_hour
from cityframe.functions.geo import NY_LONG_ISLAND_FTUS, LambertConic, project
from cityframe.functions.stats import ols_slope, slope_weights


def test_projection_origin_and_reference_point(spark):
    df = spark.createDataFrame([(-74.0, 40.0 + 10.0 / 60.0), (-73.9857, 40.7484), (None, 40.0), (200.0, 40.0)],
                               "lon double, lat double")
    x, y = project(F.col("lon"), F.col("lat"))
    got = [(r[0], r[1]) for r in df.select(x, y).collect()]
    assert got[0][0] == pytest.approx(984250.0, abs=1e-6) and got[0][1] == pytest.approx(0.0, abs=1e-6)
    assert got[1][0] == pytest.approx(988212.24, abs=0.01) and got[1][1] == pytest.approx(211939.28, abs=0.01)
    assert got[2] == (None, None) and got[3] == (None, None)
    assert NY_LONG_ISLAND_FTUS.forward(-73.9857, 40.7484) == pytest.approx(got[1], abs=1e-6)


def test_lambert_textbook_example():
    # Clarke 1866, standard parallels 33 and 45, origin 23 N 96 W.
    proj = LambertConic(a=6378206.4, inv_f=294.9786982, lat1=33, lat2=45, lat0=23, lon0=-96,
                        false_easting=0, false_northing=0, unit=1)
    assert proj.forward(-75, 35) == pytest.approx((1894410.9, 1564649.5), abs=0.1)


def test_slope(spark):
    df = spark.createDataFrame([(1, 0, 4, 2, 7)], "a long, b long, c long, d long, e long")
    years = [2015, 2016, 2017, 2018, 2019]
    assert df.select(ols_slope([F.col(c) for c in "abcde"], years)).first()[0] == pytest.approx(1.4)
    shifted = df.select(*[(F.col(c) + 10).alias(c) for c in "abcde"])
    assert shifted.select(ols_slope([F.col(c) for c in "abcde"], years)).first()[0] == pytest.approx(1.4)
    assert slope_weights([2019]) is None


def test_dates(spark):
    df = spark.createDataFrame([("2019-01-05",), (" 9/4/2019 13:05",), ("2019-02-30",), ("2019/02/03",),
                                ("Date received",), ("2019-01-05 25:00",), (None,)], "s string")
    got = [str(r[0]) if r[0] else None for r in df.select(parse_listed_date(F.col("s"))).collect()]
    assert got == ["2019-01-05", "2019-09-04", None, None, None, None, None]
    t = spark.createDataFrame([("06/15/2019",), ("2019-06-15T00:00:00.000",), ("2019-06-31",), ("6/15/2019",)], "s string")
    assert [str(r[0]) if r[0] else None for r in t.select(parse_ticket_date(F.col("s"))).collect()] == [
        "2019-06-15", "2019-06-15", None, None]
    h = spark.createDataFrame([("1200A",), ("1200P",), ("0130P",), ("1300A",), ("0960A",), ("1200a",)], "s string")
    assert [r[0] for r in h.select(violation_hour(F.col("s"))).collect()] == [0, 12, 13, None, None, None]


def test_house_numbers_and_counties(spark):
    df = spark.createDataFrame([("12-34",), ("12A",), ("123-5",), ("12 1/2",), ("N/A",), (" 77 ",),
                                ("99999999999",)], "h string")
    got = [tuple(r) for r in df.select(house_number(F.col("h")), house_number(F.col("h"), False)).collect()]
    assert got == [(1234, 1234), (12, None), (1235, 1235), (None, None), (None, None), (77, 77), (None, None)]
    c = spark.createDataFrame([("NY",), ("ny ",), ("Queens",), ("K",), ("richmond",), (None,)], "c string")
    assert [r[0] for r in c.select(borocode(F.col("c"))).collect()] == [1, None, None, 3, 5, None]
