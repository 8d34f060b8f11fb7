"""Column expressions for positions and grid cells.

A position is usable when both coordinates are non-null and finite. A cell
index is the coordinate divided by the cell size in double arithmetic, then
either truncated toward zero (the classic behaviour, which makes cell 0 twice
as wide) or floored (equal widths everywhere).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CELL_SIZE = 0.01

# Study area of the city's pickups: latitude and longitude bounds in degrees,
# all four edges inclusive.
STUDY_AREA = {"min_lat": 40.49, "max_lat": 40.92, "min_lon": -74.27, "max_lon": -73.68}

_INF = float("inf")
_LON_SHIFT = 2**31
_LAT_SCALE = 2**32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def is_valid_position(lat: str | Column, lon: str | Column) -> Column:
    """True when both coordinates are usable numbers.

    (0, 0) and positions outside the study area stay valid here; filtering
    those is an explicit, separate step (see ``in_box``).
    """
    return is_finite(lat) & is_finite(lon)


def cell_index(coord: str | Column, cell_size: float = DEFAULT_CELL_SIZE,
               rounding: str = "trunc") -> Column:
    """Grid index of a coordinate: ``coord / cell_size`` truncated or floored.

    The division is done in doubles, as the scores depend on it: 40.66 / 0.01
    is 4065.999..., so 40.66 falls in cell 4065. Values outside the integer
    range give NULL instead of an error.
    """
    q = _col(coord) / F.lit(float(cell_size))
    if rounding == "trunc":
        return q.try_cast("int")
    if rounding == "floor":
        return F.floor(q).try_cast("int")
    raise ValueError(f"rounding must be 'trunc' or 'floor', not {rounding!r}")


def cell_corner(index: str | Column, cell_size: float = DEFAULT_CELL_SIZE) -> Column:
    """Map coordinate of a cell index: the cell corner nearest the origin."""
    return _col(index).cast("double") * F.lit(float(cell_size))


def corner_index(coordinate: str | Column, cell_size: float = DEFAULT_CELL_SIZE) -> Column:
    """The cell index whose corner is ``coordinate`` (the inverse of ``cell_corner``)."""
    return F.round(_col(coordinate) / F.lit(float(cell_size))).cast("int")


def cell_key(cell_lat: str | Column = "cell_lat", cell_lon: str | Column = "cell_lon") -> Column:
    """One BIGINT per cell whose order is the order of (cell_lat, cell_lon)."""
    return (_col(cell_lat).cast("long") * F.lit(_LAT_SCALE)
            + (_col(cell_lon).cast("long") + F.lit(_LON_SHIFT)))


def key_lat(key: str | Column) -> Column:
    """Inverse of ``cell_key`` for the latitude index."""
    return F.floor(_col(key) / F.lit(_LAT_SCALE)).cast("int")


def key_lon(key: str | Column) -> Column:
    """Inverse of ``cell_key`` for the longitude index."""
    k = _col(key)
    return (k - F.floor(k / F.lit(_LAT_SCALE)) * F.lit(_LAT_SCALE) - F.lit(_LON_SHIFT)).cast("int")


def in_box(lat: str | Column, lon: str | Column, min_lat: float | Column, max_lat: float | Column,
           min_lon: float | Column, max_lon: float | Column) -> Column:
    """Point-in-rectangle test with all four edges inclusive.

    A NULL coordinate gives NULL, which no filter or join lets through, and NaN
    compares above every number in Spark, so it is never below an upper bound.
    Plain comparisons with constants are pushed down to the Parquet scan.
    """
    lat, lon = _col(lat), _col(lon)
    return (lat >= min_lat) & (lat <= max_lat) & (lon >= min_lon) & (lon <= max_lon)


def in_study_area(lat: str | Column, lon: str | Column, box: dict | None = None) -> Column:
    b = box or STUDY_AREA
    return in_box(lat, lon, b["min_lat"], b["max_lat"], b["min_lon"], b["max_lon"])
