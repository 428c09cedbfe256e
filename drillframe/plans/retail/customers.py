"""Segment customers by recency, frequency and monetary value (RFM)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.operators import kmeans
from drillframe.operators.scaling import standardize
from drillframe.operators.silhouette import overall_silhouette, silhouette_by_cluster
from drillframe.plans.retail.lines import line_amount, is_sale, sum_money
from drillframe.sources.runs import find_current_run, new_run
from drillframe.sources.storage import materialize

_STANDARDIZED_COLUMNS = {
    "recency": "recency_z",
    "frequency": "frequency_z",
    "monetary": "monetary_z",
}
RFM_FEATURES = tuple(_STANDARDIZED_COLUMNS.values())

# Centres for lapsed, occasional, regular and top customers, as z-scores in RFM_FEATURES order.
INITIAL_CENTRES = (
    (1.5, -0.5, -0.5),
    (-0.5, -0.5, -0.5),
    (-0.5, 0.5, 0.0),
    (-0.5, 2.0, 2.0),
)


def build_rfm_features(lines: DataFrame) -> DataFrame:
    """Compute raw and standardized RFM features for each customer with a purchase.

    Recency is measured in calendar days before the latest purchase by any customer, and frequency
    is the distinct invoice count. The invoice lines are scanned once; downstream steps read the
    much smaller materialized customer aggregate.
    """
    has_customer_and_date = (
        F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    )
    customers = materialize(
        lines.filter(is_sale() & has_customer_and_date)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").cast("date").alias("last_purchase"),
            F.count_distinct("invoice_no").alias("frequency"),
            sum_money(line_amount()).alias("monetary"),
        )
    )
    (reference_date,) = customers.agg(F.max("last_purchase")).first()
    recency = F.date_diff(F.lit(reference_date), "last_purchase").alias("recency")
    rfm_df = customers.select("customer_id", recency, "frequency", "monetary")
    return standardize(rfm_df, _STANDARDIZED_COLUMNS)


def segment_customers(lines: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster customers into ``num_segments`` segments using k-means."""
    features_df = build_rfm_features(lines).select("customer_id", *RFM_FEATURES)
    centres = kmeans.fit_centres(features_df, RFM_FEATURES, num_segments)
    return kmeans.assign_clusters(features_df, RFM_FEATURES, centres)


def compute_segment_costs(
    lines: DataFrame, k_values: Iterable[int] = kmeans.DEFAULT_K_VALUES
) -> DataFrame:
    """Compute the elbow curve: segment centres, segment sizes and total cost for each k."""
    features_df = build_rfm_features(lines)
    centres_by_k = kmeans.fit_sweep(features_df, RFM_FEATURES, k_values)
    return kmeans.profile_sweep(features_df, RFM_FEATURES, centres_by_k).select(
        "k",
        "cluster_no",
        *RFM_FEATURES,
        F.col("members").alias("customers"),
        F.col("fit_cost").alias("cost"),
    )


def compute_segment_silhouettes(
    lines: DataFrame, k_values: Iterable[int] = kmeans.DEFAULT_K_VALUES
) -> DataFrame:
    """Compute the segment centres and silhouette score for each k, and flag the best k."""
    features_df = build_rfm_features(lines)
    centres_by_k = kmeans.fit_sweep(features_df, RFM_FEATURES, k_values)
    assignments = kmeans.assign_sweep(features_df, RFM_FEATURES, centres_by_k)
    cluster_scores = silhouette_by_cluster(
        assignments, RFM_FEATURES, "cluster_no", by=["k"]
    )
    overall_scores = cluster_scores.groupBy("k").agg(
        overall_silhouette().alias("silhouette")
    )
    best_k = overall_scores.dropna().agg(
        F.min_by("k", F.struct(-F.col("silhouette"), "k"))
    )
    return (
        kmeans.build_centre_table(lines.sparkSession, RFM_FEATURES, centres_by_k)
        .join(overall_scores, "k")
        .withColumn("is_best", F.col("k").eqNullSafe(best_k.scalar()))
    )


def refresh_segments(
    lines: DataFrame, output_dir: str, initial_centres: kmeans.Centres | None = None
) -> DataFrame:
    """Refit the segments with a warm start so that cluster numbers stay stable across runs.

    ``initial_centres`` defaults to the centres of the last run in ``output_dir``, falling back to
    ``INITIAL_CENTRES``. The new run contains the final ``centres`` and customer ``segments``.
    """
    spark = lines.sparkSession
    features_df = build_rfm_features(lines)
    initial_centres = (
        initial_centres or _read_previous_centres(spark, output_dir) or INITIAL_CENTRES
    )
    centres = kmeans.refine_centres(features_df, RFM_FEATURES, initial_centres)
    assignments = kmeans.assign_clusters(features_df, RFM_FEATURES, centres)
    with new_run(spark, output_dir) as run:
        centres_df = kmeans.build_centre_table(
            spark, RFM_FEATURES, {len(centres): centres}
        )
        run.write("centres", centres_df.drop("k").coalesce(1))
        return run.write(
            "segments",
            assignments.select("customer_id", "cluster_no", "squared_distance"),
        )


def _read_previous_centres(
    spark: SparkSession, output_dir: str
) -> kmeans.Centres | None:
    run = find_current_run(spark, output_dir)
    return (
        run
        and run.read("centres").orderBy("cluster_no").select(*RFM_FEATURES).collect()
    )
