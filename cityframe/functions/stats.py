"""Closed-form statistics as column arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def slope_weights(xs: Sequence[float]) -> list[float] | None:
    """Weights w with slope = sum(w_i * y_i) for least squares with intercept.

    w_i = (x_i - mean(x)) / sum((x_j - mean(x))^2).  None when fewer than two
    distinct x values make the slope undefined.
    """
    xs = [float(x) for x in xs]
    if len(xs) < 2:
        return None
    mean = sum(xs) / len(xs)
    sxx = sum((x - mean) ** 2 for x in xs)
    if sxx == 0:
        return None
    return [(x - mean) / sxx for x in xs]


def ols_slope(ys: Sequence[Column], xs: Sequence[float]) -> Column:
    """Least-squares slope, with intercept, of the columns ``ys`` against ``xs``.

    The weights are computed once on the driver, so the slope is a plain
    weighted sum inside generated code.  For 2015-2019 it is
    ``(-2*y2015 - y2016 + y2018 + 2*y2019) / 10``.
    """
    weights = slope_weights(xs)
    if weights is None:
        return F.lit(None).cast("double")
    # Multiply by integer numerators and divide once, so results are exact for
    # evenly spaced years (e.g. -0.3, not -0.30000000000000004).
    mean = sum(float(x) for x in xs) / len(xs)
    sxx = sum((float(x) - mean) ** 2 for x in xs)
    numer = [float(x) - mean for x in xs]
    total = None
    for w, y in zip(numer, ys):
        if w == 0:
            continue
        term = y.cast("double") * F.lit(w)
        total = term if total is None else total + term
    if total is None:
        return F.lit(0.0)
    return total / F.lit(sxx)


def half_even_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half to even to a whole number (12.5 gives 12)."""
    return F.bround(part.cast("double") * 100.0 / whole.cast("double"), 0).cast("int")
