"""Measure feature drift between training data and scoring data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillframe.functions.numbers import is_finite, sum_or_zero
from drillframe.operators.features import first_invalid_column, filter_valid_rows
from drillframe.sources.inline import create_dataframe
from drillframe.sources.storage import materialize

_SIDES = ("train", "new")


def compute_feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compare the valid rows of two DataFrames and return drift metrics per ``feature``.

    The metrics are ``train_rows`` and ``new_rows``; ``new_missing``, the number of rows in all of
    ``new_df`` where the feature is not finite; ``new_outside``, the number of valid new rows outside
    the training range; and the exact Kolmogorov-Smirnov ``distance``. The last two are null if
    either side has no valid rows.

    Distinct values are range-partitioned and materialized. Cumulative counts are computed within
    each partition and offset by the totals of preceding partitions, so no single task has to
    process all values of a feature.
    """
    counts_df = _unpivot_features(
        filter_valid_rows(train_df, features, label), features, "train"
    ).union(_unpivot_features(new_df, features, "new"))
    counts_df = counts_df.groupBy("feature", "value").agg(
        *(
            F.count_if(F.col("side") == side).alias(side)
            for side in (*_SIDES, "missing")
        )
    )
    partitioned_df = counts_df.repartitionByRange("feature", "value")
    counts_df = materialize(
        partitioned_df.withColumn("range_no", F.spark_partition_id())
    )

    feature_window = Window.partitionBy("feature")
    preceding_window = feature_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = counts_df.groupBy("feature", "range_no").agg(
        *(F.sum(s).alias(s) for s in _SIDES)
    )
    offsets_df = offsets_df.select(
        "feature",
        "range_no",
        *(
            F.zeroifnull(F.sum(side).over(preceding_window)).alias(f"{side}_before")
            for side in _SIDES
        ),
        *(F.sum(side).over(feature_window).alias(f"{side}_rows") for side in _SIDES),
    )

    range_window = Window.partitionBy("feature", "range_no").orderBy("value")
    cumulative_df = counts_df.join(offsets_df, ["feature", "range_no"]).withColumns(
        {
            f"{side}_up_to": F.col(f"{side}_before") + F.sum(side).over(range_window)
            for side in _SIDES
        }
    )
    cdf_diff = F.abs(
        F.try_divide("train_up_to", "train_rows")
        - F.try_divide("new_up_to", "new_rows")
    )
    is_out_of_range = F.expr("train_up_to = 0 OR train_up_to - train = train_rows")
    out_of_range_count = sum_or_zero(F.when(is_out_of_range, F.col("new")))
    metrics_df = cumulative_df.groupBy("feature").agg(
        F.max("train_rows").alias("train_rows"),
        F.max("new_rows").alias("new_rows"),
        F.sum("missing").alias("new_missing"),
        F.when(F.max(cdf_diff).isNotNull(), out_of_range_count).alias("new_outside"),
        F.max(cdf_diff).alias("distance"),
    )
    features_df = create_dataframe(
        train_df.sparkSession, {"feature": list(features)}, "feature string"
    )
    metrics_df = features_df.join(metrics_df, "feature", "left")
    return metrics_df.fillna(0, ["train_rows", "new_rows", "new_missing"])


def _unpivot_features(df: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    """Unpivot to one row per feature value.

    Values from valid rows are tagged with ``side``, non-finite values are tagged as missing, and
    all other values are dropped.
    """
    is_valid = first_invalid_column(features).isNull()
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            # The bigint field distinguishes integers too large for a double to represent exactly.
            F.struct(
                F.col(name).cast("double").alias("rounded"),
                F.col(name).try_cast("bigint").alias("whole"),
            ).alias("value"),
            F.when(is_valid, side)
            .when(~is_finite(F.col(name)), "missing")
            .alias("side"),
        )
        for name in features
    ]
    return df.select(F.inline(F.array(*feature_structs))).filter(
        F.col("side").isNotNull()
    )
