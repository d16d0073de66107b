"""Geodesy as column expressions: web-Mercator projection and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web-Mercator (EPSG:3857) sphere radius in metres.
MERCATOR_RADIUS_M = 6378137.0
# Mean Earth radius in kilometres used for great-circle distance.
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mercator_x(lon: Column | str) -> Column:
    """Web-Mercator x in metres of a longitude in degrees."""
    return F.lit(MERCATOR_RADIUS_M) * F.radians(_col(lon))


def mercator_y(lat: Column | str) -> Column:
    """Web-Mercator y in metres of a latitude in degrees."""
    return F.lit(MERCATOR_RADIUS_M) * F.ln(
        F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / F.lit(2.0)))


def haversine_km(lat1: Column | str, lon1: Column | str,
                 lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in km; the haversine term is capped at 1; null in, null out."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    s_lat, s_lon = F.sin(dlat / 2), F.sin(dlon / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * s_lon * s_lon
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def ground_cell_degrees(radius_m: float, max_abs_lat_deg: float) -> tuple[float, float]:
    """Grid cell size in degrees (latitude, longitude) that no pair within
    ``radius_m`` ground metres can skip when neighbours in a 3 x 3 block are compared.

    Latitude: a great-circle distance is at least R * |dlat|. Longitude: the haversine
    term is at least cos^2(max lat) * sin^2(dlon / 2), which bounds |dlon| at a given
    distance. A small margin absorbs rounding.
    """
    r = EARTH_RADIUS_KM * 1000.0
    dlat = math.degrees(radius_m / r) * 1.001
    cos_max = math.cos(math.radians(min(abs(max_abs_lat_deg) + dlat, 90.0)))
    s = math.sin(radius_m / (2.0 * r))
    if cos_max <= s:
        return dlat, 360.0
    dlon = math.degrees(2.0 * math.asin(s / cos_max)) * 1.001
    return dlat, min(dlon, 360.0)
