"""Read GeoJSON features and explode their polygons into rings and edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    from_json,
    get_json_object,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    when,
)

from sensorgrid.sources.tables import add_file_order_index

_RINGS_SCHEMA = "array<array<array<double>>>"


def read_features(
    spark: SparkSession, path: str, name_property: str = "name"
) -> DataFrame:
    """Read polygons from GeoJSON feature collections as `feature_id`, `area_name` and `geojson`.

    Features are numbered from 0 in document order, so they can be selected by index or by name.
    """
    schema = "features array<struct<properties:map<string,string>,geometry:string>>"
    documents = spark.read.schema(schema).json(path, multiLine=True)
    features = add_file_order_index(
        documents.select("_metadata", inline("features")), "number"
    )
    return features.where(
        get_json_object("geometry", "$.type").endswith("Polygon")
    ).select(
        (col("number") - 1).alias("feature_id"),
        col("properties")[name_property].alias("area_name"),
        col("geometry").alias("geojson"),
    )


def explode_polygon_rings(shapes: DataFrame) -> DataFrame:
    """Return one row per closed `ring` of [lon, lat] points.

    `ring_no` 0 is the exterior ring; the others are holes.
    """
    polygon = from_json("geojson", f"coordinates {_RINGS_SCHEMA}")["coordinates"]
    multipolygon = from_json("geojson", f"coordinates array<{_RINGS_SCHEMA}>")[
        "coordinates"
    ]
    is_polygon = get_json_object("geojson", "$.type") == "Polygon"
    polygons = posexplode(when(is_polygon, array(polygon)).otherwise(multipolygon))
    return (
        shapes.select("feature_id", "area_name", polygons.alias("polygon_no", "rings"))
        .select("*", posexplode("rings").alias("ring_no", "ring"))
        .drop("rings")
    )


def explode_ring_edges(rings: DataFrame) -> DataFrame:
    """Explode each ring into one row per edge, from (`lon1`, `lat1`) to (`lon2`, `lat2`)."""
    n_edges = greatest(size("ring") - 1, lit(0))
    edges = arrays_zip(
        F.slice("ring", 1, n_edges).alias("start"),
        F.slice("ring", 2, n_edges).alias("end"),
    )
    start = col("edge.start")
    end = col("edge.end")
    return (
        rings.select("*", posexplode(edges).alias("edge_no", "edge"))
        .withColumns(
            {"lon1": start[0], "lat1": start[1], "lon2": end[0], "lat2": end[1]}
        )
        .drop("ring", "edge")
    )
