"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, degrees, hypot, radians, sin, sqrt

from lauter.functions.columns import ColumnOrName, as_column, holds

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether both coordinates are in range and not the (0, 0) placeholder; never null."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    not_null = latitude.isNotNull() & longitude.isNotNull()
    return not_null & in_range & ((latitude != 0) | (longitude != 0))


def box_contains(
    bbox: Column, latitude: ColumnOrName, longitude: ColumnOrName
) -> Column:
    """Return whether a bounding box contains the point.

    ``bbox`` is a struct of ``min_latitude``, ``max_latitude``, ``min_longitude`` and
    ``max_longitude``. Bounds are inclusive. A null bound or coordinate returns false.
    """
    return holds(
        as_column(latitude).between(bbox["min_latitude"], bbox["max_latitude"])
        & as_column(longitude).between(bbox["min_longitude"], bbox["max_longitude"])
    )


def great_circle_km(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Return the haversine distance in km between points in degrees; null if any input is null."""
    lat_a = radians(latitude_a)
    lat_b = radians(latitude_b)
    delta_lon = radians(longitude_b) - radians(longitude_a)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def to_unit_vector(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Convert latitude and longitude to ``x``, ``y`` and ``z`` on the unit sphere.

    Cartesian coordinates need no special handling at the antimeridian or the poles.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any length to latitude and longitude."""
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def km_to_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(distance_km / EARTH_RADIUS_KM / 2)
