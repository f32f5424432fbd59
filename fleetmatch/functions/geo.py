"""Geographic column expressions: point validity, coordinates and great-circle distance.

Points are ``array<double>`` columns holding ``[latitude, longitude]`` in degrees.
Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latitude(location: Column | str) -> Column:
    """First element of the point, NULL when the array is NULL or empty."""
    return F.get(_col(location), 0)


def longitude(location: Column | str) -> Column:
    """Second element of the point, NULL when the array is NULL or too short."""
    return F.get(_col(location), 1)


def is_valid_point(location: Column | str) -> Column:
    """True when the array holds exactly two non-NULL, non-NaN numbers in range.

    Latitude must lie in [-90, 90] and longitude in [-180, 180]. Never NULL.
    """
    loc = _col(location)
    lat, lon = latitude(loc), longitude(loc)
    ok = (
        loc.isNotNull()
        & (F.size(loc) == 2)
        & lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
    return F.coalesce(ok, F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km; NULL in gives NULL out.

    The inner term is clamped to 1 so that rounding error near antipodes cannot
    produce NaN. ``least`` names the term once (the expression may be inlined into
    join conditions); since it skips NULLs, NULL inputs are tested separately.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    d = F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, d)
