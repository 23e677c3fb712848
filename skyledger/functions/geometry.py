"""Geospatial distances and a 3D spatial grid.

Coordinates are converted to Cartesian points, in km from the Earth's centre. A 3D grid has no
discontinuity at the antimeridian and no distortion at the poles.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )


def chord_distance_km(a: Column, b: Column) -> Column:
    """Return the chord distance between two points, a lower bound on the great-circle distance."""
    return length([a[axis] - b[axis] for axis in AXES])


def length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(sum(component * component for component in components))


def great_circle_distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points."""
    half_angle_sine = F.least(
        chord_distance_km(a, b) / (2 * EARTH_RADIUS_KM), F.lit(1.0)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(half_angle_sine)


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def to_grid_cube(point: Column, cube_size: Column | float) -> Column:
    """Return the index of the grid cube containing a point."""
    return F.struct(*[F.floor(point[axis] / cube_size).alias(axis) for axis in AXES])


def get_nearest_cubes(point: Column, cube_size: Column | float) -> Column:
    """Return the eight grid cubes covering a radius of ``cube_size / 2`` around a point."""
    corner = F.struct(
        *[F.floor(point[axis] / cube_size - 0.5).alias(axis) for axis in AXES]
    )
    return get_neighbour_cubes(corner, range(2))


def get_neighbour_cubes(cube: Column, axis_offsets: range) -> Column:
    """Return the cubes at every combination of ``axis_offsets`` from ``cube``."""
    offsets_sql = ", ".join(
        f"array{offset}" for offset in product(axis_offsets, repeat=len(AXES))
    )
    return F.transform(
        F.expr(f"array({offsets_sql})"),
        lambda offset: F.struct(
            *[(cube[axis] + offset[i]).alias(axis) for i, axis in enumerate(AXES)]
        ),
    )
