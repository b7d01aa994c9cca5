"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, lit

from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges as two ID columns, return each ``node`` with its ``root``, the smallest ID in its component.

    Root nodes are omitted. The number of iterations is logarithmic in the component size, and each is materialized.
    Edges are only used in min aggregations and lookup joins, so a high-degree node's edges stay spread over partitions.
    """
    id_columns = edges.columns
    edges = edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = workspace.stage(edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = workspace.stage(_small_star(_large_star(edges, workspace), workspace))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edges."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("is_tangled")
    )
    return not node_flags.agg(bool_or("is_tangled")).first()[0]


def _find_min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.stage(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if that is smaller."""
    joined = join_lookup(
        edges,
        _find_min_neighbours(edges, workspace).toDF("root", "smallest"),
        ["root"],
        "left",
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges, workspace)
    neighbours = join_lookup(edges, min_neighbours, ["node"]).where(
        col("root") != col("smallest")
    )
    return (
        min_neighbours.union(neighbours.select("root", "smallest"))
        .toDF("node", "root")
        .distinct()
    )
