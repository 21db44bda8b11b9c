"""Positions and distances on a spherical Earth.

Grids use 3D Cartesian coordinates rather than degrees, so neither the poles nor the antimeridian
need special handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")
Z_ORDER_BITS = 20


def cartesian_position() -> Column:
    """Convert ``latitude`` and ``longitude`` to an Earth-centred (x, y, z) struct in metres."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return F.struct(
        (F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_M).alias("x"),
        (F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_M).alias("y"),
        (F.sin(latitude) * EARTH_RADIUS_M).alias("z"),
    )


def great_circle_distance_m(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle distance between two Cartesian positions, rounded to metres."""
    dx, dy, dz = (as_column(start)[axis] - as_column(end)[axis] for axis in AXES)
    sine = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
    return F.floor(
        F.asin(F.when(sine > 1, 1.0).otherwise(sine)) * (2 * EARTH_RADIUS_M) + 0.5
    )


def grid_cell_id() -> Column:
    """Return the ID of the one-degree grid cell containing ``latitude`` and ``longitude``."""
    return F.floor("latitude") * 1000 + F.floor("longitude")


def z_order_index() -> Column:
    """Return a row's locality-preserving Z-order index within its one-degree grid cell."""
    terms = [
        f"shiftleft(bigint(getbit(floor({name} * {2**Z_ORDER_BITS}), {bit})), {2 * bit + offset})"
        for offset, name in enumerate(("latitude", "longitude"))
        for bit in range(Z_ORDER_BITS)
    ]
    return F.expr(" | ".join(terms))
