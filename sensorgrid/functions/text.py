"""String expressions for normalizing names, building keys and parsing embedded values."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    when,
)

from sensorgrid.functions import ColumnOrName, column

_LAT_LON_REGEX = r"^-?\d+(?:\.\d+)?,-?\d+(?:\.\d+)?\z"

# Python constants and their JSON equivalents.
_JSON_CONSTANTS = {"None": "null", "True": "true", "False": "false"}
# A random JSON key that input data cannot predict.
_SENTINEL = f"seal{uuid.uuid4().hex[:12]}"


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and replace each run of spaces and hyphens with one underscore."""
    return regexp_replace(lower(name), "[ -]+", "_")


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return a stable hash that matches only when all parts match, distinguishing null from ''."""
    return sha2(to_json(array(*[column(part).cast("string") for part in parts])), 256)


def composite_id(*parts: ColumnOrName) -> Column:
    """Concatenate integers, such as a reading's slot, x and y, into an underscore-separated id."""
    return concat_ws("_", *[column(part).cast("string") for part in parts])


def split_composite_id(text: ColumnOrName) -> Column:
    """Split a `composite_id` into an array of integers."""
    return split(text, "_").try_cast("array<bigint>")


def parse_lat_lon(text: ColumnOrName) -> Column:
    """Parse a 'lat,lon' string with no whitespace into a (lat, lon) struct; null if malformed."""
    parts = split(text, ",")
    coords = struct(
        get(parts, 0).try_cast("double").alias("lat"),
        get(parts, 1).try_cast("double").alias("lon"),
    )
    return when(column(text).rlike(_LAT_LON_REGEX), coords)


def parse_json(
    text: ColumnOrName, schema: str, *, python_literals: bool = False
) -> Column:
    """Strictly parse a JSON document; null if it is malformed or does not match `schema`.

    With `python_literals`, single quotes, None, True, False and NaN are also accepted.
    """
    text = column(text)
    if python_literals:
        converted, has_constant = text, lit(False)
        for constant, json_literal in _JSON_CONSTANTS.items():
            value_regex = rf"([:,\[]\s*){constant}(?=\s*[,\]}}])"
            converted = regexp_replace(converted, value_regex, f"$1{json_literal}")
            has_constant |= text.contains(constant)
        text = when(has_constant, converted).otherwise(text)
    # Spark stops after the first value and returns partial results for malformed JSON. Wrapping the
    # text in an envelope records every error in the corrupt-record column `broken`, and input that
    # closes or extends the envelope can be detected because it changes the envelope's keys.
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL}":{{"document":'), text, lit(f',"{_SENTINEL}":null}}}}')
        ),
        f"{_SENTINEL} map<string, {schema}>, broken string",
        {
            "allowSingleQuotes": str(python_literals),
            "allowNonNumericNumbers": str(python_literals),
            "columnNameOfCorruptRecord": "broken",
        },
    )

    def is_valid(parsed: Column) -> Column:
        return parsed["broken"].isNull() & (
            map_keys(parsed[_SENTINEL]) == lit(["document", _SENTINEL])
        )

    return get(F.filter(array(envelope), is_valid), 0)[_SENTINEL]["document"]
