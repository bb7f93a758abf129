"""Positions on the Earth, taken as a sphere, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6_371.0


def is_position(lat: Column, lon: Column) -> Column:
    """Whether latitude and longitude are present and on the Earth."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Length of the shortest way over the surface, exact for near points too."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) \
        + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))
