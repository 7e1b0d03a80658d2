"""Numeric parsing and cleaning. Missing or malformed values become null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from sensorgrid.functions import ColumnOrName, column

_DECIMAL_REGEX = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite; null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def nullify_missing_codes(value: ColumnOrName, codes: Sequence[float]) -> Column:
    """Replace non-finite values and a source's missing-value codes with null."""
    value = column(value)
    return when(is_finite(value.cast("double")) & ~value.isin(*codes), value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite decimal number. A plain cast would also accept 'nan' and '1d'."""
    number = column(text).try_cast("double")
    return when(column(text).rlike(_DECIMAL_REGEX) & is_finite(number), number)


def parse_digits(text: ColumnOrName) -> Column:
    """Parse one to nine ASCII digits, with optional surrounding spaces, as an integer."""
    text = column(text)
    return when(text.rlike(r"^ *\d{1,9} *\z"), text.try_cast("int"))


def round_float_noise(value: ColumnOrName) -> Column:
    """Round to nine decimal places so floating-point error does not break equality comparisons.

    Avoids Spark's `round`, which creates a decimal object for every value.
    """
    return rint(column(value) * 1e9) / 1e9 + 0.0
