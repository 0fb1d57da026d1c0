"""Distances, areas and map tiles for WGS84 coordinates in degrees.

A position is an array of longitude and latitude, as in GeoJSON.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METERS_PER_DEGREE = 111_195.0


class Point(NamedTuple):
    """The latitude and longitude columns of a point."""

    lat: Column
    lon: Column

    @classmethod
    def named(cls, prefix: str = "") -> Point:
        """Create a point from the columns `<prefix>lat` and `<prefix>lon`."""
        return cls(F.col(f"{prefix}lat"), F.col(f"{prefix}lon"))

    @classmethod
    def at(cls, position: Column) -> Point:
        """Create a point from a GeoJSON position."""
        return cls(position[1], position[0])

    def aliased(self, prefix: str) -> list[Column]:
        """Return both columns, aliased as `<prefix>lat` and `<prefix>lon`."""
        return [self.lat.alias(f"{prefix}lat"), self.lon.alias(f"{prefix}lon")]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def valid_latitude(degrees: Column) -> Column:
    """Return `degrees` if it is in the range [-90, 90], otherwise null."""
    return F.when(F.abs(degrees) <= 90, degrees)


def valid_longitude(degrees: Column) -> Column:
    """Return `degrees` if it is in the range [-180, 180], otherwise null."""
    return F.when(F.abs(degrees) <= 180, degrees)


def distance_m(a: Point, b: Point) -> Column:
    """Return the great-circle (haversine) distance in meters between two non-null points."""
    lat_term = F.sin(F.radians(b.lat - a.lat) / 2)
    lon_term = F.sin(F.radians(b.lon - a.lon) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(a.lat)) * F.cos(F.radians(b.lat)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def distance_to_segment_m(origin: Point, start: Point, end: Point) -> Column:
    """Return the distance in meters from `origin` to a segment, in the local tangent plane."""
    lon_scale = METERS_PER_DEGREE * F.cos(F.radians(origin.lat))
    x = (start.lon - origin.lon) * lon_scale
    y = (start.lat - origin.lat) * METERS_PER_DEGREE
    dx = (end.lon - start.lon) * lon_scale
    dy = (end.lat - start.lat) * METERS_PER_DEGREE
    projection = F.coalesce(
        F.try_divide(-(x * dx + y * dy), dx * dx + dy * dy), F.lit(0.0)
    )
    fraction = clamp(projection, 0.0, 1.0)
    return F.hypot(x + fraction * dx, y + fraction * dy)


def segments(line: Column) -> Column:
    """Split a line or ring into an array of segments with `start` and `end` positions."""
    n_segments = F.size(line) - 1
    return F.arrays_zip(
        F.slice(line, 1, n_segments).alias("start"),
        F.slice(line, 2, n_segments).alias("end"),
    )


def bounding_box(positions: Column) -> dict[str, Column]:
    """Return the `min_lon`, `min_lat`, `max_lon` and `max_lat` of an array of positions."""
    lons = F.transform(positions, lambda position: position[0])
    lats = F.transform(positions, lambda position: position[1])
    return {
        "min_lon": F.array_min(lons),
        "min_lat": F.array_min(lats),
        "max_lon": F.array_max(lons),
        "max_lat": F.array_max(lats),
    }


def _sum_over(items: Column, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + func(x))


def length_m(lines: Column) -> Column:
    """Return the total great-circle length in meters of an array of lines."""
    return _sum_over(
        F.flatten(F.transform(lines, segments)),
        lambda segment: distance_m(
            Point.at(segment["start"]), Point.at(segment["end"])
        ),
    )


def _ring_area(ring: Column) -> Column:
    # Use coordinates relative to the first vertex to preserve precision for small shapes.
    origin = Point.at(ring[0])

    def shoelace_term(segment: Column) -> Column:
        start = Point.at(segment["start"])
        end = Point.at(segment["end"])
        return (end.lon - start.lon) * (
            (start.lat - origin.lat) + (end.lat - origin.lat)
        )

    return F.abs(_sum_over(segments(ring), shoelace_term)) / 2


def _polygon_area(rings: Column) -> Column:
    holes = F.slice(rings, 2, F.size(rings))
    return _ring_area(rings[0]) - _sum_over(holes, _ring_area)


def area_km2(polygons: Column, latitude: Column) -> Column:
    """Return a multipolygon's area in square km, excluding holes, using the scale at `latitude`."""
    square_degrees = _sum_over(polygons, _polygon_area)
    return square_degrees * (METERS_PER_DEGREE / 1000) ** 2 * F.cos(F.radians(latitude))


def web_mercator_tile(point: Point, zoom: int) -> dict[str, Column]:
    """Return the Web Mercator `tile_x` and `tile_y` of a point with a latitude in [-85, 85]."""
    n_tiles = 2**zoom
    phi = F.radians(point.lat)
    x = F.floor(n_tiles * (point.lon + 180) / 360)
    y = F.floor(n_tiles * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2)
    return {
        "tile_x": F.least(x, F.lit(n_tiles - 1)).cast("int"),
        "tile_y": y.cast("int"),
    }
