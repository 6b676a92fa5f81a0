"""Geospatial expressions: position validation, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111195.0


def is_valid_position() -> Column:
    """Check that the coordinates are in range and not (0, 0), which indicates no GPS fix.

    Never null: a missing coordinate makes the position invalid.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    return has_coordinates & in_range & ((latitude != 0) | (longitude != 0))


def grid_cell_columns(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` columns of the grid cell containing a valid position."""
    return [
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    ]


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude``."""
    start_latitude = radians(start["latitude"])
    end_latitude = radians(end["latitude"])
    sin_half_dlat = sin((end_latitude - start_latitude) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(start_latitude) * cos(end_latitude) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
