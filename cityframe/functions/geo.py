"""Map projection as column arithmetic.

The city's zone layer and trip points are compared in the New York Long
Island state plane (EPSG:2263): an ellipsoidal Lambert conformal conic with
two standard parallels on the GRS80 ellipsoid, in US survey feet.  The
formulas follow Snyder, *Map Projections: A Working Manual* (USGS Professional
Paper 1395, 1987), chapter 15.  Constants are folded on the driver; each point
costs a handful of transcendental functions in generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic with two standard parallels (degrees, metres)."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float
    unit: float  # metres per output unit

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, F*a, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = math.log(m1 / m2) / math.log(t1 / t2)
        big_f = m1 / (n * t1 ** n)
        rho0 = self.a * big_f * t0 ** n
        return n, self.a * big_f, rho0

    def forward(self, lon: float, lat: float) -> tuple[float, float]:
        """Project one point on the driver (used for checks and grid sizing)."""
        n, af, rho0 = self.constants
        rho = af * self._t(math.radians(lat)) ** n
        theta = n * math.radians(lon - self.lon0)
        x = self.false_easting + rho * math.sin(theta)
        y = self.false_northing + rho0 - rho * math.cos(theta)
        return x / self.unit, y / self.unit


# EPSG:2263, NAD83 / New York Long Island (ftUS): standard parallels 41°02' and
# 40°40' N, origin 40°10' N 74° W, false easting 300000 m, GRS80 ellipsoid,
# US survey foot of 1200/3937 m.
NY_LONG_ISLAND_FTUS = LambertConic(
    a=6378137.0, inv_f=298.257222101,
    lat1=41.0 + 2.0 / 60.0, lat2=40.0 + 40.0 / 60.0, lat0=40.0 + 10.0 / 60.0, lon0=-74.0,
    false_easting=300000.0, false_northing=0.0, unit=1200.0 / 3937.0,
)


def usable_lonlat(lon: Column, lat: Column) -> Column:
    """True when both coordinates are finite and within longitude/latitude range."""
    return (lon.isNotNull() & lat.isNotNull()
            & ~F.isnan(lon) & ~F.isnan(lat)
            & (F.abs(lon) <= 180.0) & (F.abs(lat) <= 90.0))


def polar(lon: Column, lat: Column, proj: LambertConic = NY_LONG_ISLAND_FTUS) -> tuple[Column, Column]:
    """Cone coordinates (rho, theta) of a lon/lat point; null rho for unusable input."""
    n, af, _ = proj.constants
    e = proj.e
    ok = usable_lonlat(lon, lat)
    phi = F.radians(lat)
    esin = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - esin) / (F.lit(1.0) + esin), F.lit(e / 2))
    rho = F.lit(af) * F.pow(t, F.lit(n))
    theta = F.lit(n) * F.radians(lon - F.lit(proj.lon0))
    return F.when(ok, rho), theta


def plane_xy(rho: Column, theta: Column, proj: LambertConic = NY_LONG_ISLAND_FTUS) -> tuple[Column, Column]:
    """Projected (x, y) from cone coordinates."""
    _, _, rho0 = proj.constants
    x = (F.lit(proj.false_easting) + rho * F.sin(theta)) / F.lit(proj.unit)
    y = (F.lit(proj.false_northing + rho0) - rho * F.cos(theta)) / F.lit(proj.unit)
    return x, y


def project(lon: Column, lat: Column, proj: LambertConic = NY_LONG_ISLAND_FTUS) -> tuple[Column, Column]:
    """Projected (x, y) columns of lon/lat columns; null for unusable input.

    Infinite values fail the range test, so only finite coordinates reach the
    trigonometry.
    """
    return plane_xy(*polar(lon, lat, proj), proj)
