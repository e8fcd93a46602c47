"""Map-cell arithmetic and coordinate checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells are 0.0001 degree: a coordinate is multiplied by 10^4 and floored.
CELL_LEVEL = 4


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cell_index(coord, level: int = CELL_LEVEL) -> Column:
    """floor(coord * 10^level), multiplied in double precision.

    0.0003 falls in cell 2 (the double product is 2.9999...), -0.00001 in
    cell -1 and -0.0 in cell 0. The result is a bigint.
    """
    return F.floor(_c(coord) * F.lit(float(10 ** level))).cast("bigint")


def cell_key(cell_lat="cell_lat", cell_lng="cell_lng") -> Column:
    """The text key of a cell, both indices printed as doubles: '377749.0:-1224195.0'."""
    return F.concat_ws(":", _c(cell_lat).cast("double").cast("string"),
                       _c(cell_lng).cast("double").cast("string"))


def has_location(lat="lat", lng="lng") -> Column:
    return _c(lat).isNotNull() & _c(lng).isNotNull()


def out_of_range(lat="lat", lng="lng") -> Column:
    """True when a present coordinate lies beyond +-90 latitude or +-180 longitude."""
    return (F.coalesce(F.abs(_c(lat)) > 90, F.lit(False))
            | F.coalesce(F.abs(_c(lng)) > 180, F.lit(False)))


def is_located(lat="lat", lng="lng") -> Column:
    """Both coordinates present and inside the world box, edges included."""
    return (has_location(lat, lng) & _c(lat).between(-90.0, 90.0)
            & _c(lng).between(-180.0, 180.0))


def in_box(west: float, south: float, east: float, north: float,
           lat="lat", lng="lng") -> Column:
    """Inside [west, south, east, north], edges included; null coordinates are outside."""
    return (has_location(lat, lng) & _c(lat).between(float(south), float(north))
            & _c(lng).between(float(west), float(east)))


def jvm_double(col) -> Column:
    """A double printed the way the JVM prints it: 37.77491, 0.0, 5.0E-4."""
    return _c(col).cast("double").cast("string")


def six_decimals(x) -> Column:
    """A double with six decimals, rounded half up from its exact binary value.

    The fraction is split into a leading part and a rest that are both short enough for exact products
    with a million, so that no rounding happens before the last digit is decided.
    """
    x = F.col(x) if isinstance(x, str) else x
    whole = F.floor(F.abs(x))
    fraction = F.abs(x) - whole
    scale = F.when(fraction >= 2.0 ** -12, F.lit(2.0 ** 26)).otherwise(F.lit(2.0 ** 38))
    leading = F.floor(fraction * scale) / scale
    rest = (fraction - leading) * 1e6
    millionths = F.floor(leading * 1e6)
    up = rest >= 0.5 - (leading * 1e6 - millionths)
    total = whole * 1_000_000 + millionths + F.when(up, 1).otherwise(0)
    sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.floor(total / 1_000_000).cast("string"), F.lit("."),
                    F.lpad((total % 1_000_000).cast("string"), 6, "0"))
