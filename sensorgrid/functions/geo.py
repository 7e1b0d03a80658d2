"""Coordinates, the Web Mercator projection and distances.

The formulas take a math backend module, `m`. The default builds Spark columns; pass `math` or
`numpy` to evaluate the same formula on scalars or arrays.
"""

import math
from types import ModuleType
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, floor, when

from sensorgrid.functions import ColumnOrName, column

Value = TypeVar("Value")

# The WGS84 ellipsoid. Web Mercator projects from a sphere of its equatorial radius.
EQUATOR_RADIUS_M = 6378137.0
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

# Avoids 0/0 for identical or antipodal points without affecting any other distance.
_EPSILON = 1e-300


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that latitude and longitude are in range; null and NaN are not valid."""
    return column(lat).between(-90, 90) & column(lon).between(-180, 180)


def to_mercator(lat: Value, lon: Value, m: ModuleType = F) -> tuple[Value, Value]:
    """Project latitude and longitude to easting and northing in Web Mercator metres."""
    northing = m.log(m.tan(m.radians(lat) / 2 + math.pi / 4))
    return m.radians(lon) * EQUATOR_RADIUS_M, northing * EQUATOR_RADIUS_M


def from_mercator(
    easting: Value, northing: Value, m: ModuleType = F
) -> tuple[Value, Value]:
    """Convert Web Mercator metres to latitude and longitude."""
    lat = m.atan(m.exp(northing / EQUATOR_RADIUS_M)) * 2 - math.pi / 2
    return m.degrees(lat), m.degrees(easting / EQUATOR_RADIUS_M)


def _reduced_latitude(lat: Value, m: ModuleType) -> Value:
    return m.atan(m.tan(m.radians(lat)) * (1 - FLATTENING))


def unit_vector(
    lat: Value, lon: Value, m: ModuleType = F
) -> tuple[Value, Value, Value]:
    """Convert a position to a 3D vector on the auxiliary unit sphere.

    Searches on these vectors need no special handling of the poles or the antimeridian.
    If two vectors are an angle s apart, `distance_km` lies between `1 - FLATTENING` times
    `s * EQUATOR_RADIUS_KM` and that arc length itself.
    """
    beta = _reduced_latitude(lat, m)
    lon_rad = m.radians(lon)
    return m.cos(beta) * m.cos(lon_rad), m.cos(beta) * m.sin(lon_rad), m.sin(beta)


def distance_km(
    lat1: Value, lon1: Value, lat2: Value, lon2: Value, m: ModuleType = F
) -> Value:
    """Return the geodesic distance in km (Lambert's formula; millimetre accuracy at city scale)."""
    beta1 = _reduced_latitude(lat1, m)
    beta2 = _reduced_latitude(lat2, m)
    half_angles = ((beta1 + beta2) / 2, (beta2 - beta1) / 2, m.radians(lon2 - lon1) / 2)
    sin2_mid, sin2_dlat, sin2_dlon = (m.pow(m.sin(angle), 2) for angle in half_angles)
    cos2_mid, cos2_dlat, cos2_dlon = (m.pow(m.cos(angle), 2) for angle in half_angles)
    sin2_half_arc = sin2_dlat * cos2_dlon + cos2_mid * sin2_dlon
    cos2_half_arc = cos2_dlat * cos2_dlon + sin2_mid * sin2_dlon
    arc = m.atan2(m.sqrt(sin2_half_arc), m.sqrt(cos2_half_arc)) * 2
    x_term = (arc - m.sin(arc)) * sin2_mid * cos2_dlat / (cos2_half_arc + _EPSILON)
    y_term = (arc + m.sin(arc)) * cos2_mid * sin2_dlat / (sin2_half_arc + _EPSILON)
    return (arc - (x_term + y_term) * (FLATTENING / 2)) * EQUATOR_RADIUS_KM


def degree_distance(
    lat1: Value, lon1: Value, lat2: Value, lon2: Value, m: ModuleType = F
) -> Value:
    """Return the Euclidean distance between two positions, in degrees."""
    dlat, dlon = lat2 - lat1, lon2 - lon1
    return m.sqrt(dlat * dlat + dlon * dlon)


def z_order(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return a position's Z-order (Morton) code, at a few metres' resolution; null if invalid."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        # Parsing binary digits as base 4 moves them to every other bit, ready for interleaving.
        return conv(F.bin(floor((column(degrees) + 180) * 2**15)), 4, 10).cast("bigint")

    return when(is_valid_position(lat, lon), 2 * spread_bits(lat) + spread_bits(lon))
