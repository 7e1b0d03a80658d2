"""Exact k-nearest-neighbour join, with the same results as a brute-force all-pairs comparison."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, get, unix_date, when
from pyspark.sql.types import ArrayType, DateType, DoubleType, StructField, StructType

from sensorgrid.operators.keyed import Dimension, first_per_key, join_lookup
from sensorgrid.operators.nearest.batch import TargetIndex, to_coordinate_matrix
from sensorgrid.operators.nearest.blocks import BlockSearch
from sensorgrid.operators.nearest.metrics import KILOMETRES, Metric, GroupedMetric
from sensorgrid.operators.ranking import top_n_per_group
from sensorgrid.runtime import ARROW_BATCH_SETTING, broadcast_object

POSITION = ("lat", "lon")

# Each Arrow batch of points scans all broadcast targets, so block search is cheaper once the
# ratio of targets to batch size exceeds this value.
_TARGETS_PER_POINT = 4


class Neighbors:
    """An index of targets for k-nearest-neighbour queries with no distance limit.

    Each neighbour has a `distance` and the target's `payload_cols`, the first of which must be a
    non-null id and is used to break ties. If `by` names a date, timestamp or integer column in both
    tables, a point only matches targets with the same value.

    Small target tables are broadcast, which avoids shuffling the points. Otherwise the distinct
    points are searched block by block and the results are joined back.
    """

    def __init__(
        self,
        targets: DataFrame,
        payload_cols: Sequence[str],
        k: int = 1,
        *,
        metric: Metric = KILOMETRES,
        at: Sequence[str] = POSITION,
        by: str | None = None,
        may_broadcast: bool = True,
    ) -> None:
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.carry, self.k, self.by = payload_cols, k, by
        self.metric = GroupedMetric(metric) if by else metric
        payload_fields = [
            StructField(name, targets.schema[name].dataType) for name in payload_cols
        ]
        self._listed = ArrayType(
            StructType([StructField("distance", DoubleType()), *payload_fields])
        )

        coordinates = self._coordinates(targets, at)
        axes = list(coordinates)
        valid_targets = targets.where(self.metric.accepts(list(coordinates.values())))
        valid_targets = valid_targets.withColumns(coordinates).select(
            *axes, *payload_cols
        )
        # Ties are broken by id, so only the k lowest ids at each location can ever be selected.
        if k == 1:
            eligible = first_per_key(valid_targets, axes, payload_cols[0])
        else:
            eligible = top_n_per_group(
                valid_targets, axes, payload_cols[:1], k, "_rank"
            ).drop("_rank")
        target_dim = Dimension.of(eligible)

        self._search_all = self._blocks = None
        batch_size = int(targets.sparkSession.conf.get(ARROW_BATCH_SETTING))
        within_limit = (
            batch_size <= 0 or target_dim.n_rows <= _TARGETS_PER_POINT * batch_size
        )
        if may_broadcast and target_dim.is_small and within_limit:
            self._search_all = _build_broadcast_search_udf(
                target_dim.rows, k, self.metric, self._listed
            )
        else:
            self._blocks = BlockSearch(
                target_dim.rows, target_dim.n_rows, axes, self.metric
            )

    def listed(
        self, points: DataFrame, output_col: str, at: Sequence[str] = POSITION
    ) -> DataFrame:
        """Add each point's neighbours as an array, nearest first; empty for invalid coordinates."""
        if self._search_all:
            axes = list(self._coordinates(points, at).values())
            is_valid = self.metric.accepts(axes)
            return points.withColumn(
                output_col, self._search_all(*[when(is_valid, a) for a in axes])
            )
        joined = join_lookup(
            points, self.of_places(points, output_col, at), self._place(at)
        )
        neighbors_or_empty = coalesce(output_col, array().cast(self._listed))
        return joined.select(*points.columns, neighbors_or_empty.alias(output_col))

    def of_places(
        self, points: DataFrame, output_col: str, at: Sequence[str] = POSITION
    ) -> DataFrame:
        """Return the distinct valid locations in `points`, each with its array of neighbours."""
        axes = self._coordinates(points, at)
        locations = points.where(self.metric.accepts(list(axes.values())))
        locations = locations.select(self._place(at)).distinct()
        if self._search_all:
            return self.listed(locations, output_col, at)
        output_field = StructField(output_col, self._listed)
        return self._blocks.answer(
            locations.withColumns(axes), self.k, output_field
        ).drop(*axes)

    def nearest(
        self,
        points: DataFrame,
        at: Sequence[str] = POSITION,
        distance: str | None = None,
    ) -> DataFrame:
        """Add the nearest target's columns and an optional `distance` column; null if unmatched."""
        closest = get("_nearest", 0)
        aliases = {name: name for name in self.carry} | (
            {"distance": distance} if distance else {}
        )
        target_cols = [closest[field].alias(name) for field, name in aliases.items()]
        return self.listed(points, "_nearest", at).select(*points.columns, *target_cols)

    def _place(self, at: Sequence[str]) -> list[str]:
        return [*at, self.by] if self.by else list(at)

    def _coordinates(self, df: DataFrame, at: Sequence[str]) -> dict[str, Column]:
        axes = [col(name) for name in at]
        if self.by:
            is_date = df.schema[self.by].dataType == DateType()
            axes.append(unix_date(self.by) if is_date else col(self.by))
        return {f"_axis_{i}": axis.cast("double") for i, axis in enumerate(axes)}


def _build_broadcast_search_udf(
    targets: DataFrame, k: int, metric: Metric, return_type: ArrayType
) -> Callable[..., Column]:
    n_axes = len(targets.columns) - len(return_type.elementType) + 1
    index = broadcast_object(
        targets.sparkSession, TargetIndex(targets.toArrow(), n_axes, metric)
    )

    @arrow_udf(return_type)
    def nearest_targets(*axes: pa.Array) -> pa.Array:
        # Sensors report repeatedly from the same location, so deduplicate before searching.
        points = to_coordinate_matrix(axes)
        order = np.lexsort(points)
        sorted_points = points.take(order, axis=1)
        is_first = np.ones(len(order), bool)
        is_first[1:] = (sorted_points[:, 1:] != sorted_points[:, :-1]).any(axis=0)
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = np.cumsum(is_first) - 1
        neighbors, _ = index.value.nearest_to(
            sorted_points.compress(is_first, axis=1), k
        )
        return neighbors.take(inverse_indices)

    return nearest_targets
