"""Point-in-polygon join using ray casting: count the edges crossed by an eastward ray."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    sequence,
    transform,
    when,
)

from sensorgrid.operators.keyed import join_lookup
from sensorgrid.sources.shapes import explode_polygon_rings, explode_ring_edges

# Points are joined only to edges in the same strip: a latitude band subdivided by longitude.
_BAND_DEGREES = 1 / 512
_STRIP_DEGREES = 2.0


def _explode_buckets(low: Column, high: Column, bucket_size: float) -> Column:
    return explode(sequence(floor(low / bucket_size), floor(high / bucket_size)))


def _edges_by_strip(shapes: DataFrame) -> DataFrame:
    """Replicate each edge to every strip within its ring's extent from which a ray can hit it."""
    ring_min_lon = array_min(transform("ring", lambda point: point[0]))
    edges = explode_ring_edges(
        explode_polygon_rings(shapes).withColumn("_west", ring_min_lon)
    ).withColumns(
        {
            "_south": least("lat1", "lat2"),
            "_north": greatest("lat1", "lat2"),
            "_east": greatest("lon1", "lon2"),
        }
    )
    return (
        edges.withColumn(
            "_band", _explode_buckets(col("_south"), col("_north"), _BAND_DEGREES)
        )
        .withColumn(
            "_strip", _explode_buckets(col("_west"), col("_east"), _STRIP_DEGREES)
        )
        .drop("edge_no")
    )


def join_containing_features(
    points: DataFrame, shapes: DataFrame, at: Sequence[str] = ("lat", "lon")
) -> DataFrame:
    """Join distinct point rows to each containing feature, adding `feature_id` and `area_name`.

    A point is contained if it is inside an outer ring and outside all of its holes. Edges are
    straight lines in lat/lon space. A point on any boundary of a feature counts as outside it.
    """
    lat, lon = (col(name) for name in at)
    bucketed = points.withColumns(
        {"_band": floor(lat / _BAND_DEGREES), "_strip": floor(lon / _STRIP_DEGREES)}
    )
    candidates = join_lookup(
        bucketed, _edges_by_strip(shapes), ["_band", "_strip"], "inner"
    ).where(
        lat.between(col("_south"), col("_north"))
        & lon.between(col("_west"), col("_east"))
    )

    lon1, lat1, lon2, lat2 = (col(name) for name in ("lon1", "lat1", "lon2", "lat2"))
    cross_product = (lon2 - lon1) * (lat - lat1) - (lat2 - lat1) * (lon - lon1)
    on_edge = (cross_product == 0) & (lon >= least(lon1, lon2))
    crosses = ((lat1 > lat) != (lat2 > lat)) & ((cross_product > 0) == (lat2 > lat1))

    # Repartition by point once, so the ring, polygon and feature aggregations share one shuffle.
    group_cols = [*points.columns, "feature_id", "area_name"]
    intersections = candidates.where(crosses | on_edge).select(
        *group_cols, "polygon_no", "ring_no", on_edge.alias("on_edge")
    )
    on_any_edge = F.max("on_edge").alias("on_edge")
    rings = (
        intersections.repartition(*points.columns)
        .groupBy(*group_cols, "polygon_no", "ring_no")
        .agg((count("*") % 2 == 1).alias("inside"), on_any_edge)
    )
    in_outer_only = F.max(when(col("inside"), col("ring_no"))).eqNullSafe(0)
    polygons = rings.groupBy(*group_cols, "polygon_no").agg(
        in_outer_only.alias("inside"), on_any_edge
    )
    features = polygons.groupBy(*group_cols).agg(
        F.max("inside").alias("inside"), on_any_edge
    )
    return features.where(col("inside") & ~col("on_edge")).select(*group_cols)
