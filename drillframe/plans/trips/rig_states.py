"""Identify rig operating states by clustering load, flow and movement channels."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.operators.features import filter_valid_rows
from drillframe.operators.kmeans import (
    DEFAULT_K_VALUES,
    assign_clusters,
    fit_centres,
    fit_sweep,
    profile_sweep,
)
from drillframe.operators.scaling import standardize
from drillframe.operators.silhouette import overall_silhouette, silhouette_by_cluster

STATE_CHANNELS = ("hkld_avg", "flowout", "trippull_avg", "triprun_avg", "blockcomp")


def build_state_features(samples: DataFrame) -> DataFrame:
    """Filter to samples whose state channels are all finite, and standardize those channels."""
    return standardize(filter_valid_rows(samples, STATE_CHANNELS), STATE_CHANNELS)


def cluster_rig_states(samples: DataFrame, num_states: int = 4) -> DataFrame:
    """Cluster samples into operating states using k-means, ignoring the recorded activity code."""
    features_df = build_state_features(samples)
    centres = fit_centres(features_df, STATE_CHANNELS, num_states)
    return assign_clusters(features_df, STATE_CHANNELS, centres).select(
        "sample_id", "well_id", "cluster_no", "centre", "squared_distance"
    )


def compute_rig_state_costs(
    samples: DataFrame, k_values: Iterable[int] = DEFAULT_K_VALUES
) -> DataFrame:
    """Compute the elbow curve: total cost and smallest cluster size for each k."""
    features_df = build_state_features(samples)
    clusters = profile_sweep(
        features_df, STATE_CHANNELS, fit_sweep(features_df, STATE_CHANNELS, k_values)
    )
    return clusters.groupBy("k").agg(
        F.sum("cluster_cost").alias("cost"), F.min("members").alias("smallest_cluster")
    )


def compute_activity_silhouette(samples: DataFrame) -> DataFrame:
    """Compute silhouette scores for the recorded activity codes as a clustering baseline."""
    features_df = build_state_features(filter_valid_rows(samples, ["rigactivitycode"]))
    scores = silhouette_by_cluster(features_df, STATE_CHANNELS, "rigactivitycode")
    return scores.select(
        "rigactivitycode",
        F.col("members").alias("samples"),
        "silhouette",
        scores.agg(overall_silhouette()).scalar().alias("overall_silhouette"),
    )
