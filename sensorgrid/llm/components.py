"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from sensorgrid.llm.steps import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, given edges from `node` to a smaller `parent`.

    The root is the smallest node in the component and has no output row. In each iteration, a node
    keeps the edge to its smallest parent, shortcut to its grandparent, and every other edge is
    rewired to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows and
    path lengths halve. Each iteration is materialized, so losing an executor costs at most one
    iteration.
    """
    while True:
        min_parents = stored(edges.groupBy("node").agg(F.min("parent").alias("root")))
        grandparents = min_parents.select(
            col("node").alias("parent"), col("root").alias("above")
        )
        joined = edges.join(min_parents, "node").join(grandparents, "parent", "left")
        is_min_parent = col("parent") == col("root")
        src = when(is_min_parent, col("node")).otherwise(col("root"))
        dst = coalesce("above", "parent")
        rewired = joined.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("parent"),
            (~is_min_parent | col("above").isNotNull()).alias("changed"),
        ).where("node != parent")
        edges = stored(
            rewired.groupBy("node", "parent").agg(F.max("changed").alias("changed"))
        )
        if edges.where("changed").isEmpty():
            return min_parents
