"""Parse and validate requests for new sensor sites within a map viewport."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from sensorgrid.functions.text import parse_lat_lon
from sensorgrid.operators.shaping import evaluate_once

STATUS_OK = "ok"


def _is_missing(col_name: str) -> Column:
    return coalesce(col_name, lit("")) == ""


def parse_requests(requests: DataFrame) -> DataFrame:
    """Assign each request a validation `status` and, if 'ok', parse its corners and `q` as numbers.

    Only the format is validated: swapped corners or a negative `q` pass but produce no results.
    """
    status = (
        when(_is_missing("sw"), "missing sw")
        .when(_is_missing("ne"), "missing ne")
        .when(parse_lat_lon("sw").isNull(), "invalid sw")
        .when(parse_lat_lon("ne").isNull(), "invalid ne")
        .when(~_is_missing("q") & ~F.col("q").rlike(r"^[+-]?\d{1,9}\z"), "invalid q")
        .otherwise(STATUS_OK)
    )
    numeric_cols = {
        f"{corner}_{axis}": parse_lat_lon(corner)[axis]
        for corner in ("sw", "ne")
        for axis in ("lat", "lon")
    }
    numeric_cols["q"] = when(_is_missing("q"), 0).otherwise(F.col("q").try_cast("int"))
    return evaluate_once(requests, status=status).select(
        "request_id",
        "status",
        *[
            when(F.col("status") == STATUS_OK, col).alias(name)
            for name, col in numeric_cols.items()
        ],
    )
