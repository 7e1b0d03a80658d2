"""Analytics for geolocated air-quality sensor networks, built on PySpark."""

import sys

from pyspark import cloudpickle

from sensorgrid.scope import ALL_DATES, STUDY_REGION, Box, Dates, Grid, Region

__all__ = ["ALL_DATES", "STUDY_REGION", "Box", "Dates", "Grid", "Region"]

# Pickle the few helpers that run inside tasks by value, so the package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
