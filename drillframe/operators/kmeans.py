"""Euclidean k-means clustering on numeric feature columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillframe.execution import cached, run_concurrently
from drillframe.operators.features import feature_array
from drillframe.operators.splits import DEFAULT_SEED
from drillframe.sources.inline import create_dataframe

MAX_ITERATIONS = 20
DEFAULT_K_VALUES = range(2, 10)

Centres = Sequence[Sequence[float]]


def fit_centres(
    df: DataFrame, features: Sequence[str], k: int, seed: int = DEFAULT_SEED
) -> Centres:
    """Fit ``k`` cluster centres, or fewer if there are not enough distinct points."""
    return fit_sweep(df, features, [k], seed)[k]


def fit_sweep(
    df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int] = DEFAULT_K_VALUES,
    seed: int = DEFAULT_SEED,
    concurrent_fits: int = 8,
) -> dict[int, Centres]:
    """Fit cluster centres for each k, reading the input once and caching it for all fits.

    Up to ``concurrent_fits`` fits run in parallel, so one fit's straggler tasks do not block others.
    """
    vectors = df.select(array_to_vector(feature_array(features)).alias("features"))
    fit_jobs = {k: partial(_fit_kmeans, vectors, k, seed) for k in k_values}
    with cached(vectors):
        if not vectors.count():
            return {k: [] for k in fit_jobs}
        centres = run_concurrently(
            df.sparkSession, *fit_jobs.values(), at_once=concurrent_fits
        )
    return dict(zip(fit_jobs, centres, strict=True))


def refine_centres(
    df: DataFrame,
    features: Sequence[str],
    initial_centres: Centres,
    max_iterations: int = MAX_ITERATIONS,
) -> Centres:
    """Run k-means from the given initial centres, preserving their order.

    MLlib's estimator does not accept initial centres. The centre of an empty cluster is left
    unchanged. Each iteration is one aggregation, and the loop stops early once no centre changes.
    """
    centres = [tuple(map(float, centre)) for centre in initial_centres]
    with cached(df.select(*features)) as features_df:
        for _ in range(max_iterations):
            clusters = features_df.groupBy(
                _nearest_centre(features, centres)["cluster_no"]
            )
            means = {
                cluster_no: tuple(mean)
                for cluster_no, *mean in clusters.avg(*features).collect()
            }
            new_centres = [
                means.get(cluster_no, centre)
                for cluster_no, centre in enumerate(centres)
            ]
            if new_centres == centres:
                break
            centres = new_centres
    return centres


def assign_clusters(
    df: DataFrame, features: Sequence[str], centres: Centres
) -> DataFrame:
    """Add the nearest centre's ``cluster_no``, its coordinates and the ``squared_distance``."""
    coordinates = F.lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    return df.withColumn("nearest", _nearest_centre(features, centres)).select(
        *df.columns,
        "nearest.cluster_no",
        F.get(coordinates, F.col("nearest.cluster_no")).alias("centre"),
        "nearest.squared_distance",
    )


def assign_sweep(
    df: DataFrame, features: Sequence[str], centres_by_k: Mapping[int, Centres]
) -> DataFrame:
    """Return one row per point and ``k``, with its ``cluster_no`` and ``squared_distance``."""
    nearest = F.array(
        *[
            _nearest_centre_batched(features, centres)
            for centres in centres_by_k.values()
        ]
    )
    nearest_by_k = F.explode_outer(
        F.map_from_arrays(F.lit(list(centres_by_k)), nearest)
    ).alias("k", "nearest")
    return df.select("*", nearest_by_k).select(*df.columns, "k", "nearest.*")


def build_centre_table(
    spark: SparkSession, features: Sequence[str], centres_by_k: Mapping[int, Centres]
) -> DataFrame:
    """Return one row per centre, with ``k``, ``cluster_no`` and a column for each feature."""
    rows = [
        (k, cluster_no, *centre)
        for k, centres in centres_by_k.items()
        for cluster_no, centre in enumerate(centres)
    ]
    feature_schema = ", ".join(f"`{name}` double" for name in features)
    return create_dataframe(spark, rows, f"k int, cluster_no int, {feature_schema}")


def profile_sweep(
    df: DataFrame,
    features: Sequence[str],
    centres_by_k: Mapping[int, Centres],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute per-cluster statistics for every k in one scan, reporting zeros for empty clusters.

    Returns the centre table with the cluster size (``members``), the sums of ``sum_columns``, the
    within-cluster sum of squared distances (``cluster_cost``) and its total per k (``fit_cost``).
    """
    agg_exprs = {
        "members": F.count("*"),
        "cluster_cost": F.sum("squared_distance"),
        **{name: F.sum(name) for name in sum_columns},
    }
    cluster_stats_df = (
        assign_sweep(df, features, centres_by_k)
        .groupBy("k", "cluster_no")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return (
        build_centre_table(df.sparkSession, features, centres_by_k)
        .join(cluster_stats_df, ["k", "cluster_no"], "left")
        .fillna(0, list(agg_exprs))
        .withColumn("fit_cost", F.sum("cluster_cost").over(Window.partitionBy("k")))
    )


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return the nearest centre's ``squared_distance`` and ``cluster_no`` (the lowest on a tie)."""

    def build_candidate(cluster_no: int, centre: Sequence[float]) -> Column:
        deltas = [
            F.col(name) - coord for name, coord in zip(features, centre, strict=True)
        ]
        distance = sum(delta * delta for delta in deltas)
        return F.struct(
            distance.alias("squared_distance"), F.lit(cluster_no).alias("cluster_no")
        )

    candidates = F.array(
        *(build_candidate(*indexed_centre) for indexed_centre in enumerate(centres))
    )
    return F.array_min(
        candidates.cast("array<struct<squared_distance: double, cluster_no: int>>")
    )


def _nearest_centre_batched(features: Sequence[str], centres: Centres) -> Column:
    """Find the nearest centre like ``_nearest_centre``, using a vectorized Arrow UDF for sweeps.

    A native Spark expression for the distances to all centres in a sweep is too large for code
    generation and runs dozens of times slower.
    """
    centres_by_feature = np.reshape(centres, (-1, len(features))).T

    def find_nearest(*feature_columns: pa.Array) -> pa.Array:
        pairs = zip(feature_columns, centres_by_feature, strict=True)
        distances = sum(
            (values.to_numpy()[:, None] - coords) ** 2 for values, coords in pairs
        )
        result_arrays = [
            distances.argmin(axis=1).astype(np.int32),
            distances.min(axis=1),
        ]
        return pa.StructArray.from_arrays(
            result_arrays, ["cluster_no", "squared_distance"]
        )

    return F.arrow_udf(find_nearest, "cluster_no int, squared_distance double")(
        *features
    )


def _fit_kmeans(vectors: DataFrame, k: int, seed: int) -> Centres:
    estimator = KMeans(k=k, maxIter=MAX_ITERATIONS, seed=seed)
    model = estimator.fit(vectors)
    if len(model.clusterCenters()) < k and model.summary.trainingCost > 0:
        # With extreme outliers, the default two initialization steps may not find k candidates.
        model = estimator.setInitSteps(2 * k).fit(vectors)
    return sorted(tuple(centre.tolist()) for centre in model.clusterCenters())
