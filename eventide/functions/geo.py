"""Grid geometry over the taxi service area, as column expressions.

The area is a lon/lat box divided into a grid counted from the north-west corner:
250 columns of 0.0014 degrees and 400 rows of 0.00125 degrees. Coordinates are
32-bit floats; they are widened to double for the cell arithmetic, while
coordinate differences for distances are taken in float first, as the feeds'
original code does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degrees of latitude to kilometres, as used by the planar distance.
KM_PER_DEGREE = 110.25


@dataclass(frozen=True)
class Grid:
    """The service-area box and its grid; defaults are the New York area."""
    west: float = -74.05
    east: float = -73.7
    south: float = 40.5
    north: float = 41.0
    cell_lon: float = 0.0014
    cell_lat: float = 0.00125
    columns: int = 250


AREA = Grid()


def in_area(lon: Column, lat: Column, grid: Grid = AREA) -> Column:
    """Inclusive box test on the stored float; NaN is outside."""
    return (~F.isnan(lon) & ~F.isnan(lat)
            & (lon >= F.lit(grid.west)) & (lon <= F.lit(grid.east))
            & (lat >= F.lit(grid.south)) & (lat <= F.lit(grid.north)))


def cell_x(lon: Column, grid: Grid = AREA) -> Column:
    return F.floor((F.lit(-grid.west) - F.abs(lon.cast("double"))) / F.lit(grid.cell_lon))


def cell_y(lat: Column, grid: Grid = AREA) -> Column:
    return F.floor((F.lit(grid.north) - lat.cast("double")) / F.lit(grid.cell_lat))


def cell_id(lon: Column, lat: Column, grid: Grid = AREA) -> Column:
    """``x + columns*y``; no bounds check, so latitude exactly 40.5 is row 400."""
    return (cell_x(lon, grid) + F.lit(grid.columns) * cell_y(lat, grid)).cast("int")


def cell_center_lon(cell: Column, grid: Grid = AREA) -> Column:
    x = F.pmod(cell, F.lit(grid.columns))
    return (-(F.lit(-grid.west) - F.lit(grid.cell_lon) * x - F.lit(grid.cell_lon / 2))).cast("float")


def cell_center_lat(cell: Column, grid: Grid = AREA) -> Column:
    y = F.floor(cell / F.lit(grid.columns))
    return (F.lit(grid.north) - F.lit(grid.cell_lat) * y - F.lit(grid.cell_lat / 2)).cast("float")


def _float_delta(a: Column, b: Column) -> Column:
    """``b - a`` in 32-bit float, then widened to double."""
    return (b.cast("float") - a.cast("float")).cast("double")


def planar_distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Equirectangular distance, scaling longitude by the cosine of the second latitude."""
    dlat = _float_delta(lat1, lat2)
    dlon = _float_delta(lon1, lon2)
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + F.pow(dlon * F.cos(F.radians(lat2)), 2))


def heading_degrees(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Whole-degree direction of travel: east 0, south 90, west 180, north 270.

    No movement gives 0.
    """
    dlat = _float_delta(lat1, lat2)
    dlon = _float_delta(lon1, lon2)
    angle = F.degrees(F.atan2(-dlat, dlon * F.cos(F.radians(lat1))))
    return F.floor(F.pmod(angle, F.lit(360.0))).cast("int")


def compat_distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """The distance as the original helper computed it: the latitude in degrees is
    passed to ``cos`` as if it were radians. Kept for comparison with old outputs."""
    dlat = _float_delta(lat1, lat2)
    dlon = _float_delta(lon1, lon2)
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + F.pow(dlon * F.cos(lat2.cast("double")), 2))


def compat_heading(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """The heading as the original helper computed it (same degree/radian slip), plus
    179. The JVM gives ``atan2(0, -0.0) = 180`` degrees while Spark's ``atan2`` folds
    -0.0 into 0.0, so a standstill with a negative cosine is set to 180 explicitly."""
    dlat = _float_delta(lat1, lat2)
    dlon = _float_delta(lon1, lon2)
    cos_lat = F.cos(lat1.cast("double"))
    x = dlon * cos_lat
    angle = (F.when((dlat == 0) & (dlon == 0) & (cos_lat < 0), F.lit(180.0))
             .otherwise(F.degrees(F.atan2(dlat, x))))
    return (angle.cast("int") + F.lit(179)).cast("int")
