"""Expressions for weather station wind data: a three-character direction and a speed in knots."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    floor,
    lit,
    pmod,
    radians,
    sin,
    substring,
    when,
)

from sensorgrid.functions import ColumnOrName, column
from sensorgrid.functions.numbers import parse_digits, round_float_noise

VARIABLE_DIRECTION = "VRB"

# Inclusive bearing range of each compass sector; North wraps around 360.
COMPASS_SECTORS = {
    "North": (346, 15),
    "East": (76, 105),
    "South": (166, 195),
    "West": (256, 285),
}


def wind_vector(
    direction: ColumnOrName = "wind_direction", speed: ColumnOrName = "wind_speed"
) -> dict[str, Column]:
    """Return the components `wind_x` (speed * cos(bearing)) and `wind_y` (speed * sin(bearing)).

    Bearings run clockwise from north, so `wind_x` is the component blowing from the north. Variable
    wind gives zeros, and a missing direction or speed is treated as 0.
    """
    angle = radians(coalesce(parse_digits(direction), lit(0)))
    knots = when(column(direction) == VARIABLE_DIRECTION, 0.0).otherwise(
        coalesce(speed, lit(0.0))
    )
    return {
        "wind_x": round_float_noise(knots * cos(angle)),
        "wind_y": round_float_noise(knots * sin(angle)),
    }


def wind_compass(
    direction: ColumnOrName = "wind_direction",
    speed: ColumnOrName = "wind_speed",
    sectors: Mapping[str, tuple[int, int]] = COMPASS_SECTORS,
) -> Column:
    """Label wind as 'Missing', 'No wind', its compass sector, or 'ERROR' if no sector matches."""
    bearing = parse_digits(direction)
    label = when(bearing.isNull(), "Missing").when(column(speed) == 0, "No wind")
    for name, (start, end) in sectors.items():
        after_start = bearing >= start
        before_end = bearing <= end
        label = label.when(
            after_start & before_end if start <= end else after_start | before_end, name
        )
    return label.otherwise("ERROR")


def range_midpoint(wind_range: ColumnOrName, *, circular: bool = False) -> Column:
    """Return the floored midpoint of a range such as '140V210'; `circular` wraps around 360."""
    start = parse_digits(substring(wind_range, 1, 3))
    end = parse_digits(substring(wind_range, 5, 3))
    if circular:
        return pmod(start + floor(pmod(end - start, 360) / 2), 360).cast("int")
    return floor((start + end) / 2).cast("int")
