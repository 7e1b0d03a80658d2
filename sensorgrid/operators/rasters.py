"""Pixel sampling and patch extraction for tiled rasters. Points are joined to unexploded tiles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from sensorgrid.functions import ColumnOrName, column
from sensorgrid.functions.geo import is_valid_position
from sensorgrid.operators.keyed import Dimension, join_lookup
from sensorgrid.operators.shaping import evaluate_once
from sensorgrid.runtime import run_in_parallel, get_shuffle_partitions

# Sentinel values that mark a missing pixel.
NO_DATA_VALUES = (-32767, -32768)

# The columns that identify a square pixel window: its raster, first row and first column.
WINDOW_KEY = ("_raster", "_top", "_left")

# Tiles of any size and alignment are indexed by the square pixel blocks that they overlap.
_BLOCK_PIXELS = 64
_BLOCK_KEY = ("_block_row", "_block_col")


def no_data_as_zero(pixel: ColumnOrName) -> Column:
    """Replace no-data values with 0."""
    return when(column(pixel).isin(*NO_DATA_VALUES), 0).otherwise(column(pixel))


def _block_index(pixel: Column) -> Column:
    return floor(pixel / _BLOCK_PIXELS)


def _blocks(start: Column, length: Column | int) -> Column:
    return explode(sequence(_block_index(start), _block_index(start + length - 1)))


@dataclass(frozen=True)
class Rasters:
    """Selected bands of named rasters, indexed for pixel lookups."""

    tiles: Dimension
    frames: dict[str, Row | None]
    bands: tuple[int, ...]

    @classmethod
    def of(
        cls, tiles: DataFrame, names: Sequence[str], bands: Sequence[int] = (1,)
    ) -> "Rasters":
        """Index the tiles by block and collect each raster's origin and pixel size."""
        selected_tiles = tiles.where(
            F.col("raster").isin(*names)
            & F.col("band").isin(*bands)
            & (F.size("pixels") > 0)
        )
        indexed_tiles = (
            selected_tiles.select(
                "raster", "band", "row_off", "col_off", "height", "width", "pixels"
            )
            .withColumn(_BLOCK_KEY[0], _blocks(F.col("row_off"), F.col("height")))
            .withColumn(_BLOCK_KEY[1], _blocks(F.col("col_off"), F.col("width")))
        )
        frame_aggs = [
            F.min(name).alias(name) for name in ("west", "north", "pixel_w", "pixel_h")
        ]
        frames_df = (
            tiles.where(F.col("raster").isin(*names)).groupBy("raster").agg(*frame_aggs)
        )
        tile_dim, frames = run_in_parallel(
            tiles.sparkSession, lambda: Dimension.of(indexed_tiles), frames_df.collect
        )
        return cls(
            tile_dim, dict.fromkeys(names) | {f.raster: f for f in frames}, tuple(bands)
        )

    def _pixel(self, name: str, lat_col: str, lon_col: str) -> Column:
        """Return the (row, col) of the pixel containing a position, or null for a missing raster."""
        frame = self.frames[name]
        if frame is None:
            return lit(None).cast("struct<row:bigint,col:bigint>")
        row = floor((frame.north - F.col(lat_col)) / frame.pixel_h)
        col = floor((F.col(lon_col) - frame.west) / frame.pixel_w)
        return when(
            is_valid_position(lat_col, lon_col),
            struct(row.alias("row"), col.alias("col")),
        )

    def sample(
        self, points: DataFrame, coord_cols: Sequence[str] = ("lat", "lon")
    ) -> DataFrame:
        """Add a column named after each raster with its first band's value at the point, or null."""
        for name in self.frames:
            points = self._sample_one(points, name, coord_cols)
        return points

    def _sample_one(
        self, points: DataFrame, name: str, coord_cols: Sequence[str]
    ) -> DataFrame:
        band_filter = (F.col("raster") == name) & (F.col("band") == self.bands[0])
        row = F.col("_pixel.row")
        col = F.col("_pixel.col")
        tile_row = row - F.col("row_off")
        tile_col = col - F.col("col_off")
        in_tile = (
            (_block_index(row) == F.col(_BLOCK_KEY[0]))
            & (_block_index(col) == F.col(_BLOCK_KEY[1]))
            & tile_row.between(0, F.col("height") - 1)
            & tile_col.between(0, F.col("width") - 1)
        )
        with_pixel = points.withColumn("_pixel", self._pixel(name, *coord_cols))
        joined = self.tiles.narrowed(lambda tiles: tiles.where(band_filter)).attach(
            with_pixel, in_tile
        )
        value = get("pixels", (tile_row * F.col("width") + tile_col).cast("int"))
        return joined.select(*points.columns, value.alias(name))

    def with_window(self, points: DataFrame, raster_col: str, size: int) -> DataFrame:
        """Add the `WINDOW_KEY` of the `size` by `size` window centred on each point's pixel.

        `raster_col` holds each point's raster name. For an even size, the extra row and column
        lie north and west of the point.
        """
        pixels = [
            when(F.col(raster_col) == n, self._pixel(n, "lat", "lon"))
            for n in self.frames
        ]
        centre = coalesce(*pixels)
        key_values = (
            F.col(raster_col),
            centre["row"] - size // 2,
            centre["col"] - size // 2,
        )
        return points.withColumns(dict(zip(WINDOW_KEY, key_values, strict=True)))

    def patches(self, points: DataFrame, raster_col: str, size: int) -> DataFrame:
        """Add each point's `patch`, dropping incomplete ones. Each window is extracted once."""
        windowed = self.with_window(points, raster_col, size)
        patches_df = self.cut(windowed.select(*WINDOW_KEY).distinct(), size)
        return join_lookup(windowed, patches_df, WINDOW_KEY, "inner").select(
            *points.columns, "patch"
        )

    def cut(self, windows: DataFrame, size: int) -> DataFrame:
        """Extract the `patch` of each distinct window, flattened in row, column, band order.

        Patches are assembled from row segments of the overlapping tiles. Windows with any missing
        pixel are dropped.
        """
        window_blocks = (
            windows.repartition(
                get_shuffle_partitions(windows.sparkSession), "_top", "_left"
            )
            .withColumn(_BLOCK_KEY[0], _blocks(F.col("_top"), size))
            .withColumn(_BLOCK_KEY[1], _blocks(F.col("_left"), size))
        )
        tiles = self.tiles.narrowed(
            lambda df: df.withColumnRenamed("raster", "_raster")
        )

        def intersect(
            edge_col: str, offset_col: str, size_col: str, block_col: str
        ) -> tuple[Column, Column]:
            spans = (
                (F.col(edge_col), size),
                (F.col(offset_col), F.col(size_col)),
                (F.col(block_col) * _BLOCK_PIXELS, _BLOCK_PIXELS),
            )
            ends = [start + length for start, length in spans]
            return greatest(*[start for start, _ in spans]), least(*ends)

        top, bottom = intersect("_top", "row_off", "height", _BLOCK_KEY[0])
        left, right = intersect("_left", "col_off", "width", _BLOCK_KEY[1])

        def slice_row(row: Column) -> Column:
            start = (row - F.col("row_off")) * F.col("width") + left - F.col("col_off")
            values = F.slice(
                "pixels", (start + 1).cast("int"), (right - left).cast("int")
            )
            sort_key = (F.col("band") * size + row) * size + left
            return struct(sort_key.alias("place"), values.alias("values"))

        overlapping = tiles.attach(window_blocks, ["_raster", *_BLOCK_KEY], "inner")
        # Slice in a separate step so that the aggregation does not have to sort whole tiles.
        segments = evaluate_once(
            overlapping.where((top < bottom) & (left < right)),
            segments=transform(sequence(top, bottom - 1), slice_row),
        )
        grouped = segments.groupBy(*windows.columns).agg(
            collect_list("segments").alias("pieces")
        )
        planes = evaluate_once(
            grouped, planes=flatten(sort_array(flatten("pieces"))["values"])
        )

        area = size * size
        bands = [f"band_{band}" for band in self.bands]
        by_pixel = arrays_zip(
            *[
                F.slice("planes", 1 + i * area, area).alias(band)
                for i, band in enumerate(bands)
            ]
        )
        patch = flatten(
            transform(by_pixel, lambda pixel: array([pixel[b] for b in bands]))
        )
        complete = planes.where(F.size("planes") == area * len(bands))
        return complete.select(*windows.columns, patch.alias("patch"))
