"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from quayload.llm.frames import prepare_for_join
from quayload.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in a two-column edge list. A root is its component's minimum node.

    The edge count never grows and the number of iterations is logarithmic. A node's neighbours are only aggregated
    to their minimum, so there is no limit on node degree.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = edges.toDF("node", "via").join(
        prepare_for_join(min_neighbours), "via", "left"
    )
    return joined.select("node", coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the node's minimum neighbour."""
    min_neighbours = prepare_for_join(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots or is both a root and a leaf."""

    def tag_endpoint(col_name: str) -> Column:
        return struct(
            col(col_name).alias("id"), lit(col_name == "node").alias("is_leaf")
        )

    endpoints = edges.select(inline(array(tag_endpoint("node"), tag_endpoint("root"))))
    node_status = endpoints.groupBy("id").agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").count() == 0
