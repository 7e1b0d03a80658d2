"""Conversions between arrays, one-hot vectors and scalar columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, concat, expr, get, lit

from sensorgrid.functions import ColumnOrName, column


def array_to_columns(values: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Expand an array into one named column per element, with null for missing elements."""
    return [get(values, index).alias(name) for index, name in enumerate(names)]


def one_hot(index: ColumnOrName, size: int) -> Column:
    """Return a one-hot array of length `size` with a 1 at the zero-based `index`."""
    index, zero = column(index), lit(0)
    before = array_repeat(zero, index)
    after = array_repeat(zero, size - 1 - index)
    return concat(before, array(lit(1)), after)


def count_positive(names: Sequence[str]) -> Column:
    """Count how many of the named columns are greater than 0."""
    return expr(" + ".join(f"if(`{name}` > 0, 1, 0)" for name in names))


def isolation_score(n_neighbors: ColumnOrName) -> Column:
    """Return 1 for a cell with no reporting neighbours, approaching 0 as their count grows."""
    return 1 / (column(n_neighbors) + 1)
