"""Geospatial distance functions.

Spatial searches use points on the unit sphere. The chord distance between two points increases monotonically with
their great-circle distance, and needs no special handling at the poles or the antimeridian.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
OCTANT_EDGE = 2.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are non-null and in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_unit_sphere(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert latitude and longitude to an (x, y, z) struct on the unit sphere."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return _point_struct(
        [
            F.cos(lat_rad) * F.cos(lon_rad),
            F.cos(lat_rad) * F.sin(lon_rad),
            F.sin(lat_rad),
        ]
    )


def chord_distance(point: Column, other: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _length([point[axis] - other[axis] for axis in AXES])


def km_to_chord(kilometres: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(kilometres / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(point: Column, other: Column) -> Column:
    """Return the great-circle distance. Numerically stable for both nearby and antipodal points."""
    antipode_distance = _length([point[axis] + other[axis] for axis in AXES])
    return (
        2 * EARTH_RADIUS_KM * F.atan2(chord_distance(point, other), antipode_distance)
    )


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the cell containing the point in a cubic grid with edge length `cell_size`."""
    return _point_struct([F.floor(point[axis] / cell_size) for axis in AXES])


def octants() -> Column:
    """Return the eight grid cells of size `OCTANT_EDGE` that cover the unit sphere."""
    return F.array(
        *[
            _point_struct([F.lit(index).cast("long") for index in cell])
            for cell in product((-1, 0), repeat=3)
        ]
    )


def bounding_box(point: Column) -> Column:
    """Aggregate: return the `low` and `high` corners of the points' axis-aligned bounding box."""
    return F.struct(
        _point_struct([F.min(point[axis]) for axis in AXES]).alias("low"),
        _point_struct([F.max(point[axis]) for axis in AXES]).alias("high"),
    )


def point_box(point: Column) -> Column:
    """Return the bounding box of a single point."""
    return F.struct(point.alias("low"), point.alias("high"))


def min_box_distance(box: Column, other: Column) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    return _length(
        [
            F.greatest(
                box["low"][axis] - other["high"][axis],
                other["low"][axis] - box["high"][axis],
                F.lit(0.0),
            )
            for axis in AXES
        ]
    )


def _point_struct(coordinates: list[Column]) -> Column:
    return F.struct(
        *[value.alias(axis) for axis, value in zip(AXES, coordinates, strict=True)]
    )


def _length(components: list[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
