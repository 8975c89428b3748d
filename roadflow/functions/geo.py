"""Great-circle distances and a degree box around a point."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371009.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,009 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial great-circle bearing from the first point to the second, -180 to 180 degrees; 0 if they are one."""
    p1, p2, dlmb = F.radians(lat1), F.radians(lat2), F.radians(lon2) - F.radians(lon1)
    there = F.degrees(F.atan2(F.sin(dlmb) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlmb)))
    return F.when((lat1 == lat2) & (lon1 == lon2), 0.0).otherwise(there)


def on_sphere(lat: Column, lon: Column) -> Column:
    """The position as a point ``(x, y, z)`` of the unit sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.struct((F.cos(phi) * F.cos(lmb)).alias("x"), (F.cos(phi) * F.sin(lmb)).alias("y"), F.sin(phi).alias("z"))


def chord(a: Column, b: Column) -> Column:
    """Straight distance between two points of the unit sphere; it grows with the great-circle distance."""
    return F.sqrt(sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in "xyz"))


def arc_distance_m(point: Column, start: Column, end: Column) -> Column:
    """Least great-circle distance in metres from a point to any place on the arc from ``start`` to ``end``.

    Each is a struct of ``lat``, ``lon`` and ``at``, its ``on_sphere`` point. All products are taken of
    differences between the points, so short arcs keep their precision.
    """
    def minus(a, b):
        return [a["at"][axis] - b["at"][axis] for axis in "xyz"]

    def dot(a, b):
        return sum(i * j for i, j in zip(a, b))

    along, from_start, from_end = minus(end, start), minus(point, start), minus(point, end)
    x, y, z = (start["at"][axis] for axis in "xyz")
    normal = [y * along[2] - z * along[1], z * along[0] - x * along[2], x * along[1] - y * along[0]]
    length = dot(along, along)
    # The foot of the perpendicular lies on the arc if the point is ahead of both ends, seen towards the other.
    beside = ((dot(from_start, along) > length * dot(from_start, from_start) / 4)
              & (-dot(from_end, along) > length * dot(from_end, from_end) / 4))
    across = F.lit(EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.abs(dot(from_start, normal)) / F.sqrt(dot(normal, normal))))
    ends = F.least(*(haversine_m(point["lat"], point["lon"], e["lat"], e["lon"]) for e in (start, end)))
    return F.when(beside, F.least(across, ends)).otherwise(ends)


def box_around(lat: float, lon: float, dist_m: float) -> tuple[float, float, float, float]:
    """(south, north, west, east) of the box reaching ``dist_m`` from the point along each axis."""
    dlat = math.degrees(dist_m / EARTH_RADIUS_M)
    dlon = dlat / math.cos(math.radians(lat))
    return lat - dlat, lat + dlat, lon - dlon, lon + dlon
