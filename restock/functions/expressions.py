"""Column expressions shared by the operators. All are JVM-side built-ins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing: NaN becomes NULL, everything else is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def week_end(day: Column | str) -> Column:
    """Sunday that closes the Monday-to-Sunday week of ``day`` (a Sunday maps to itself)."""
    day = F.col(day) if isinstance(day, str) else day
    # weekday(): Monday = 0 ... Sunday = 6
    return F.date_add(day, F.lit(6) - F.weekday(day))


def pinball(actual: Column, forecast: Column, q: float) -> Column:
    """Pinball (quantile) loss of one forecast: max(q*e, (q-1)*e) with e = actual - forecast."""
    e = actual - forecast
    return F.greatest(F.lit(q) * e, F.lit(q - 1.0) * e)


def interpolation_point(n: int, p: float) -> tuple[int, int, float]:
    """Positions used by the exact linear-interpolation quantile of n sorted values.

    With h = (n - 1) * p and i = floor(h): value = a[i] + (a[j] - a[i]) * (h - i), j = min(i + 1, n - 1).
    Returns the 0-based (i, j, h - i).
    """
    h = (n - 1) * p
    i = int(math.floor(h))
    j = min(i + 1, n - 1)
    return i, j, h - i


def sorted_array_quantile(sorted_values: Column, n: int, p: float) -> Column:
    """Exact quantile p of an ascending array of exactly n numbers, linearly interpolated."""
    i, j, frac = interpolation_point(n, p)
    lo = sorted_values.getItem(i).cast("double")
    hi = sorted_values.getItem(j).cast("double")
    return lo + (hi - lo) * F.lit(frac)


def sparse_quantile(others: Column, n: int, p: float) -> Column:
    """Exact quantile p of n numbers, linearly interpolated, given only those that aren't 0, ascending."""
    zeros = F.lit(n) - F.size(others)
    below = F.size(F.filter(others, lambda value: value < 0))

    def at(place: int) -> Column:
        value = F.when(F.lit(place) < below, F.get(others, F.lit(place)))
        return value.when(F.lit(place) < below + zeros, F.lit(0)).otherwise(F.get(others, F.lit(place) - zeros)).cast("double")

    i, j, frac = interpolation_point(n, p)
    return at(i) + (at(j) - at(i)) * F.lit(frac)
