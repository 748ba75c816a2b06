"""Measures: exact rounding, rain classes and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain classes of the weather dimension (labels as stored in the warehouse).
RAIN_DRY = "1_Trocken"
RAIN_LIGHT = "2_Leichter Regen (0-5mm)"
RAIN_HEAVY = "3_Starker Regen (>5mm)"

EARTH_RADIUS_KM = 6371.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rain_class(precipitation: Column | str, light_max: float = 5.0, unknown_label: str | None = None) -> Column:
    """Dry for exactly 0 mm, light above 0 up to ``light_max``, heavy otherwise.

    By default "otherwise" includes null and negative rainfall, which then
    count as heavy rain, as the warehouse has always classified them; pass
    ``unknown_label`` to give those days a class of their own instead.
    """
    p = _c(precipitation)
    classes = F.when(p == 0, F.lit(RAIN_DRY)).when((p > 0) & (p <= F.lit(light_max)), F.lit(RAIN_LIGHT))
    if unknown_label is not None:
        classes = classes.when(p.isNull() | (p < 0), F.lit(unknown_label))
    return classes.otherwise(F.lit(RAIN_HEAVY))


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """``round(numerator / denominator * scale)`` as a bigint, halves up, exactly.

    Both arguments are non-negative integers (for example summed microseconds
    and ``60_000_000 * n``).  Integral division avoids the double rounding that
    turns ``1.005`` into ``1.0`` or ``1.01`` depending on the engine.
    """
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    return F.call_function("div", F.lit(2 * scale) * n + d, F.lit(2) * d)


def hundredths_to_decimal(hundredths: Column, precision: int = 18) -> Column:
    """Whole hundredths (bigint) as ``decimal(precision, 2)``."""
    return (hundredths.cast(f"decimal({precision},0)") / F.lit(100)).cast(f"decimal({precision},2)")


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
