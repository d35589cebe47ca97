"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from worthline.llm.tables import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` also has the columns ``node`` and ``root``, with ``node`` the larger endpoint. Roots
    get no output row. Each iteration keeps a node's edge to its parent (its smallest neighbour),
    redirects that edge to the grandparent, and reattaches all other edges to the parents. Path
    lengths halve in every iteration. The edges of a high-degree node are only aggregated or
    joined, never collected in a single task.
    """
    while True:
        parents = store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "beyond"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        dst = coalesce("beyond", "root")
        updated_edges = store(
            joined.filter(src != dst)
            .groupBy(*_orient_edge(src, dst))
            .agg(
                bool_or(~is_parent_edge | col("beyond").isNotNull()).alias("has_moved")
            )
        )
        edges = updated_edges.drop("has_moved")
        if not updated_edges.agg(bool_or("has_moved")).first()[0]:
            return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return greatest(src, dst).alias("node"), least(src, dst).alias("root")
