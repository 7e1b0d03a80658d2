"""Groups a feature's values into sorted value bins, whose members differ only by rounding error."""

from collections.abc import Iterable

import numpy as np

# Bin edges are placed only between values further apart than this, so they never depend on
# rounding error.
MIN_BIN_GAP = 1e-6

# The minimum, maximum and count of a bin's values. Sorted runs of bins are shuffled as raw bytes.
BIN_DTYPE = np.dtype([("low", "<f8"), ("high", "<f8"), ("n", "<i8")])


def compute_bin_ids(values: np.ndarray) -> np.ndarray:
    """Return each value's bin ID, which increases monotonically with the value."""
    return np.rint(values / MIN_BIN_GAP)


def _find_bin_starts(sorted_values: np.ndarray) -> np.ndarray:
    bin_ids = compute_bin_ids(sorted_values)
    return np.flatnonzero(np.r_[True, bin_ids[1:] != bin_ids[:-1]])


def build_value_bins(values: np.ndarray) -> np.ndarray:
    """Group a non-empty array of values into sorted value bins."""
    starts = _find_bin_starts(sorted_values := np.sort(values))
    ends = np.r_[starts[1:], len(sorted_values)]
    return np.asarray(
        np.rec.fromarrays(
            [sorted_values[starts], sorted_values[ends - 1], ends - starts], BIN_DTYPE
        )
    )


def merge_value_bins(runs: Iterable[bytes]) -> np.ndarray:
    """Merge serialized runs of value bins into one sorted array, combining bins with the same ID."""
    bins = np.frombuffer(b"".join(runs), BIN_DTYPE)
    bins = bins.take(bins["low"].argsort(kind="stable"))
    starts = _find_bin_starts(bins["low"])
    reducers = (np.minimum, np.maximum, np.add)
    merged = [
        reducer.reduceat(bins[name], starts)
        for name, reducer in zip(BIN_DTYPE.names, reducers)
    ]
    return np.asarray(np.rec.fromarrays(merged, BIN_DTYPE))
