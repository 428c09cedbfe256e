"""Explode arrays and unpivot columns into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import finite_or_null


def unnest(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array column into one row per element, with its 1-based position."""
    # A non-outer explode makes Spark add a filter on the array size, which re-evaluates the array.
    other_cols = [name for name in df.columns if name != array_col]
    return (
        df.select(
            *other_cols, F.posexplode_outer(array_col).alias(position_col, element_col)
        )
        .filter(F.col(position_col).isNotNull())
        .withColumn(position_col, F.col(position_col) + 1)
    )


def aggregate_each(
    df: DataFrame, columns: Sequence[str], *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Apply the same aggregates to many numeric columns, one row per group and ``column_name``.

    The aggregates read ``value``, in which non-finite values are replaced by null. Unpivoting
    keeps the plan small enough for code generation regardless of the number of columns.
    """
    stacked = F.array(*columns).cast("array<double>")
    return (
        df.select(*by, F.posexplode(stacked).alias("column_name", "value"))
        .withColumn("value", finite_or_null(F.col("value")))
        .groupBy(*by, "column_name")
        .agg(*aggregates)
        .withColumn("column_name", F.get(F.lit(list(columns)), F.col("column_name")))
    )
