"""Connected components of a graph given as an edge list.

Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
MapReduce and beyond" (2014). The iteration count grows only logarithmically with component size,
the edge count never increases, and no step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.sources.storage import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each node of a ``left``/``right`` edge list to the smallest node in its component.

    Returns a materialized DataFrame of ``node`` and ``root``, excluding the roots themselves.
    Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges_df = pairs_df.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    # Materialize so adaptive query execution can split join partitions skewed by high-degree roots.
    min_neighbours_df = materialize(
        _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    )
    joined_df = edges_df.join(min_neighbours_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "node")
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("is_leaf")).union(
        edges_df.select("root", F.lit(False))
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.max("is_leaf") & (F.count("*") > 1)).alias("is_unsettled")
    )
    return not nodes_df.agg(F.max("is_unsettled")).first()[0]
