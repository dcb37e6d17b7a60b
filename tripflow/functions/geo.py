"""Geospatial expressions in integer microdegrees, for exact boundary checks, grid cells and tie-breaking."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.exact import trunc_div

MICRODEGREES = 1_000_000
MILES_PER_DEGREE = 69
MIN_TRIP_MILES = 0.1

# Cell sizes of the two reporting grids, in microdegrees.
STREET_CELL_SIZE = 1_000
DISTRICT_CELL_SIZE = 5_000

TRIP_ENDPOINTS = ("pickup", "dropoff")
COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
FLOW_COLUMNS = ("pickup_y", "pickup_x", "dropoff_y", "dropoff_x")


class Point(NamedTuple):
    """Latitude (``y``) and longitude (``x``) in microdegrees."""

    y: Column
    x: Column


def to_microdegrees(degrees: ColumnOrName) -> Column:
    """Convert a coordinate with at most six decimal places to integer microdegrees."""
    return F.rint(as_column(degrees) * MICRODEGREES).cast("long")


def to_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Point:
    return Point(to_microdegrees(latitude), to_microdegrees(longitude))


def endpoint_location(endpoint: str) -> Point:
    """Return a ride's ``pickup`` or ``dropoff`` location."""
    return to_point(f"{endpoint}_latitude", f"{endpoint}_longitude")


def round_coordinate(degrees: ColumnOrName) -> Column:
    """Round a raw meter coordinate to six decimal places, with ties away from zero.

    Equivalent to ``round(degrees, 6)`` but avoids converting each double to a string: a double is at or above
    a decimal midpoint if and only if it is at least the double nearest to that midpoint.
    """
    magnitude = F.abs(degrees)
    truncated = F.floor(magnitude * MICRODEGREES)
    rounds_up = magnitude >= (truncated + 0.5) / MICRODEGREES
    return (
        F.signum(degrees).cast("long")
        * (truncated + rounds_up.cast("long"))
        / MICRODEGREES
    )


def grid_cell_index(position: Column, cell_size: int) -> Column:
    """Return the index of the grid cell containing a position along one axis."""
    return F.floor(position / cell_size)


def flow_cells(cell_size: int) -> list[Column]:
    """Return a ride's pickup and dropoff grid cell indices, aliased as ``FLOW_COLUMNS``."""
    return [
        grid_cell_index(to_microdegrees(source), cell_size).alias(name)
        for source, name in zip(COORDINATE_COLUMNS, FLOW_COLUMNS)
    ]


def manhattan_distance(a: Point, b: Point) -> Column:
    """Return the Manhattan distance between two points, in microdegrees."""
    return F.abs(a.y - b.y) + F.abs(a.x - b.x)


def to_mile_hundredths(distance: Column) -> Column:
    """Convert a distance in microdegrees to hundredths of a mile, rounding half up."""
    divisor = MICRODEGREES // 100
    return trunc_div(distance * MILES_PER_DEGREE + divisor // 2, divisor)


def trip_mile_hundredths() -> Column:
    """Return a ride's billable Manhattan distance in hundredths of a mile. Both endpoints must be known."""
    distance = to_mile_hundredths(
        manhattan_distance(endpoint_location("pickup"), endpoint_location("dropoff"))
    )
    return F.greatest(distance, F.lit(round(MIN_TRIP_MILES * 100)))


def has_position_fix(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return false for (0, 0), the sentinel a meter reports when it has no GPS fix."""
    return (as_column(latitude) != 0) | (as_column(longitude) != 0)
