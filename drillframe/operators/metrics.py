"""Compute classification metrics from counts aggregated in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import ratio_or_zero, sum_or_zero
from drillframe.sources.inline import create_dataframe
from drillframe.sources.storage import materialize

_COUNT_COLUMNS = ("support", "predicted", "correct")
_RATIO_COLUMNS = ("precision", "recall", "f1")


def confusion_counts(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute binary confusion matrix counts and accuracy, treating class 1 as positive."""
    actual = F.col(label) == 1
    predicted = F.col("prediction") == 1
    counts_df = scored_df.groupBy(*by).agg(
        F.count("*").alias("test_rows"),
        F.count_if(actual & predicted).alias("true_pos"),
        F.count_if(~actual & predicted).alias("false_pos"),
        F.count_if(~actual & ~predicted).alias("true_neg"),
        F.count_if(actual & ~predicted).alias("false_neg"),
    )
    correct_count = F.col("true_pos") + F.col("true_neg")
    return counts_df.withColumn(
        "accuracy", ratio_or_zero(correct_count, F.col("test_rows"))
    )


def classification_report(
    scored_df: DataFrame, label: str, classes: Sequence[int] = ()
) -> DataFrame:
    """Compute per-class precision, recall and F1 for ``prediction``, their averages, and accuracy.

    The report covers ``classes`` plus every integer that appears as a label or prediction. The
    ``macro avg`` row weights classes equally and ``weighted avg`` weights them by support.
    Undefined ratios are treated as 0.
    """
    per_class_df = materialize(_count_by_class(scored_df, label, classes)).withColumns(
        {
            "precision": ratio_or_zero(F.col("correct"), F.col("predicted")),
            "recall": ratio_or_zero(F.col("correct"), F.col("support")),
            "f1": ratio_or_zero(
                2 * F.col("correct"), F.col("support") + F.col("predicted")
            ),
        }
    )
    averages = F.array(
        _average_metrics("macro avg", F.lit(1)),
        _average_metrics("weighted avg", F.col("support")),
    )
    accuracy_df = per_class_df.agg(ratio_or_zero(F.sum("correct"), F.sum("support")))
    return per_class_df.unionByName(
        per_class_df.agg(averages.alias("averages")).select(F.inline("averages"))
    ).withColumn("accuracy", accuracy_df.scalar())


def _count_by_class(
    scored_df: DataFrame, label: str, classes: Sequence[int]
) -> DataFrame:
    observed_df = scored_df.groupBy(F.col(label).alias("actual"), "prediction").count()
    zero_counts_df = create_dataframe(
        scored_df.sparkSession,
        [(value, value, 0) for value in classes],
        "actual bigint, prediction bigint, count bigint",
    )
    is_actual = F.col("class") == F.col("actual")
    is_predicted = F.col("class") == F.col("prediction")
    return (
        observed_df.unionByName(zero_counts_df)
        .withColumn(
            "class", F.explode(F.array_distinct(F.array("actual", "prediction")))
        )
        .groupBy(F.col("class").cast("string").alias("label"))
        .agg(
            sum_or_zero(F.when(is_actual, F.col("count"))).alias("support"),
            sum_or_zero(F.when(is_predicted, F.col("count"))).alias("predicted"),
            sum_or_zero(F.when(is_actual & is_predicted, F.col("count"))).alias(
                "correct"
            ),
        )
    )


def _average_metrics(name: str, weight: Column) -> Column:
    counts = [sum_or_zero(F.col(column)).alias(column) for column in _COUNT_COLUMNS]
    ratios = [
        ratio_or_zero(F.sum(F.col(column) * weight), F.sum(weight)).alias(column)
        for column in _RATIO_COLUMNS
    ]
    return F.struct(F.lit(name).alias("label"), *counts, *ratios)
