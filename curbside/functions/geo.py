"""Coordinate validation and spatial indexing on a 0.01-degree grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, shiftleft, shiftright

CELLS_PER_DEGREE = 100

# Cell coordinates range from -18,000 to 18,000, so each fits in 16 bits once the bias makes it positive.
_CELL_BITS = 16
_CELL_BIAS = 1 << (_CELL_BITS - 1)


def is_valid_coordinate(lng: Column, lat: Column) -> Column:
    """Check that longitude and latitude are in range and not (0, 0), which devices report without a GPS fix."""
    return lng.between(-180, 180) & lat.between(-90, 90) & ((lng != 0) | (lat != 0))


def cell(degrees: Column) -> Column:
    """Return the grid cell coordinate for a valid longitude or latitude."""
    return floor(degrees * CELLS_PER_DEGREE).try_cast("int")


def cell_id(x: Column, y: Column) -> Column:
    """Pack cell coordinates into a non-negative integer id that sorts by x, then y."""
    return shiftleft(x.cast("bigint") + _CELL_BIAS, _CELL_BITS) + y + _CELL_BIAS


def cell_coordinates(packed_id: Column) -> tuple[Column, Column]:
    """Unpack a cell id into x and y."""
    x = shiftright(packed_id, _CELL_BITS) - _CELL_BIAS
    y = packed_id.bitwiseAND((1 << _CELL_BITS) - 1) - _CELL_BIAS
    return x.cast("int"), y.cast("int")
