"""Planar polygon tests and great-circle distance as Column expressions.

Rings are ``array<struct<lon:double, lat:double>>`` and closed (the last
vertex repeats the first).  A polygon is ``array<ring>``: the first ring is
the outer boundary, the rest are holes.  These expressions run once per
(location, candidate polygon) pair after a grid-cell equi-join, never per
reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _edges(ring: Column) -> Column:
    return F.sequence(F.lit(0), F.size(ring) - 2)


def point_in_ring(ring: Column, lon: Column, lat: Column) -> Column:
    """Even-odd ray casting: true when (lon, lat) is inside the closed ring."""
    def step(acc, i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, i + 2)
        ya, yb = a["lat"], b["lat"]
        crosses = (ya > lat) != (yb > lat)
        x_cross = (b["lon"] - a["lon"]) * (lat - ya) / (yb - ya) + a["lon"]
        return F.when(crosses & (lon < x_cross), ~acc).otherwise(acc)

    return F.when(F.size(ring) >= 4, F.aggregate(_edges(ring), F.lit(False), step)) \
        .otherwise(F.lit(False))


def ring_area(ring: Column) -> Column:
    """Unsigned shoelace area of a closed ring (square degrees)."""
    def step(acc, i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, i + 2)
        return acc + (a["lon"] * b["lat"] - b["lon"] * a["lat"])

    return F.abs(F.aggregate(_edges(ring), F.lit(0.0), step)) / 2


def polygon_area(rings: Column) -> Column:
    """Outer ring area minus the areas of the holes."""
    outer = ring_area(F.element_at(rings, 1))
    holes = F.aggregate(F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))),
                        F.lit(0.0), lambda acc, r: acc + ring_area(r))
    return outer - holes


def point_in_polygon(rings: Column, lon: Column, lat: Column) -> Column:
    """Inside the outer ring and inside none of the holes."""
    in_outer = point_in_ring(F.element_at(rings, 1), lon, lat)
    in_hole = F.exists(F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))),
                       lambda r: point_in_ring(r, lon, lat))
    return in_outer & ~in_hole


def bbox(rings: Column) -> dict[str, Column]:
    """Bounding box of the outer ring."""
    outer = F.element_at(rings, 1)
    lons = F.transform(outer, lambda p: p["lon"])
    lats = F.transform(outer, lambda p: p["lat"])
    return {"min_lon": F.array_min(lons), "max_lon": F.array_max(lons),
            "min_lat": F.array_min(lats), "max_lat": F.array_max(lats)}


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
