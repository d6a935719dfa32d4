"""Geospatial helpers for coordinates, grid cells and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
CELLS_PER_DEGREE = 100


def has_valid_coordinates() -> Column:
    """Check that a report's coordinates are in range and are not the placeholder (0, 0)."""
    return F.expr(
        "start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180"
        " AND NOT (start_lat = 0 AND start_lng = 0)"
    )


def grid_cell_columns() -> dict[str, Column]:
    """Return the grid indices ``cell_y`` and ``cell_x`` for a report with coordinates. Cells are about 1 km wide."""
    return {
        "cell_y": F.expr(f"int(floor({CELLS_PER_DEGREE} * start_lat))"),
        "cell_x": F.expr(f"int(floor({CELLS_PER_DEGREE} * start_lng))"),
    }


def to_cartesian(lat: Column | str, lng: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous at the antimeridian and poles."""
    lat, lng = F.radians(lat), F.radians(lng)
    axis_distance = F.cos(lat) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(lng),
        "y": axis_distance * F.sin(lng),
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance, in metres."""
    return F.asin(chord_m / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)
