"""Compute exact silhouette scores for squared Euclidean distance without pairwise comparisons.

A point's mean squared distance to a cluster equals its squared distance to the centroid plus the
cluster's variance, so each point only needs to be compared with one summary per cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import steady_mean, steady_variance
from drillframe.sources.storage import materialize

SUMMARIES_PER_BLOCK = 1_000
MAX_BROADCAST_BLOCKS = 100


def silhouette_by_cluster(
    points: DataFrame, features: Sequence[str], cluster_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each cluster's size (``members``) and mean ``silhouette``.

    A point scores ``(b - a) / max(a, b)``, where ``a`` is its mean squared distance to the other
    members of its cluster and ``b`` is the smallest such mean to another cluster. Singleton
    clusters score 0, and the result is null if there is only one cluster. The ``by`` columns
    identify independent clusterings.
    """
    summaries = materialize(_summarize_clusters(points, features, cluster_col, by))
    # Hash the summaries into blocks of bounded size to support any number of clusters.
    num_blocks = max(1, math.ceil(summaries.count() / SUMMARIES_PER_BLOCK))
    blocks = summaries.groupBy(
        *by, F.pmod(F.xxhash64(cluster_col), num_blocks).alias("block")
    ).agg(
        F.collect_list(F.struct(cluster_col, "members", "mean", "variance")).alias(
            "summaries"
        )
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block")
    distances = (
        points.select(*by, cluster_col, *features, block_ids)
        .join(
            F.broadcast(blocks) if num_blocks <= MAX_BROADCAST_BLOCKS else blocks,
            [*by, "block"],
        )
        .withColumns(_distances_in_block(features, cluster_col))
    )
    if num_blocks > 1:
        distances = distances.groupBy(*by, cluster_col, *features).agg(
            F.min("a").alias("a"),
            F.min("b").alias("b"),
            F.sum("weight").alias("weight"),
        )
    weighted_score = _silhouette_score(F.col("a"), F.col("b")) * F.col("weight")
    scores = distances.groupBy(*by, cluster_col).agg(
        F.sum("weight").alias("members"),
        (F.sum(weighted_score) / F.sum("weight")).alias("silhouette"),
    )
    return materialize(scores)


def overall_silhouette() -> Column:
    """Aggregate the output of ``silhouette_by_cluster`` into the mean score over all points."""
    return F.sum(F.col("silhouette") * F.col("members")) / F.sum("members")


def _summarize_clusters(
    points: DataFrame, features: Sequence[str], cluster_col: str, by: Sequence[str]
) -> DataFrame:
    cluster_size = F.count("*")
    sample_variance = F.coalesce(sum(map(steady_variance, features)), F.lit(0.0))
    return points.groupBy(*by, cluster_col).agg(
        cluster_size.alias("members"),
        F.array(*map(steady_mean, features)).alias("mean"),
        (sample_variance * (cluster_size - 1) / cluster_size).alias("variance"),
    )


def _distances_in_block(features: Sequence[str], cluster_col: str) -> dict[str, Column]:
    """Compute ``a`` and ``b`` within a block; ``weight`` is 1 if it holds the point's cluster."""

    def mean_distance(summary: Column) -> Column:
        deltas = (
            F.col(name) - summary["mean"][axis] for axis, name in enumerate(features)
        )
        return sum((delta**2 for delta in deltas), summary["variance"])

    def intra_cluster_distance(summary: Column) -> Column:
        correction = F.try_divide(
            summary["members"], summary["members"] - 1
        )  # Exclude the point.
        return F.when(
            summary[cluster_col] == F.col(cluster_col),
            mean_distance(summary) * correction,
        )

    def inter_cluster_distance(summary: Column) -> Column:
        return F.when(
            summary[cluster_col] != F.col(cluster_col), mean_distance(summary)
        )

    return {
        "a": F.array_min(F.transform("summaries", intra_cluster_distance)),
        "b": F.array_min(F.transform("summaries", inter_cluster_distance)),
        "weight": F.array_contains(
            F.col("summaries")[cluster_col], F.col(cluster_col)
        ).cast("int"),
    }


def _silhouette_score(a: Column, b: Column) -> Column:
    score = F.when(a.isNull() | (a == b), 0.0).otherwise((b - a) / F.greatest(a, b))
    return F.when(b.isNotNull(), score)
