"""Standardize numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import finite_or_null, is_constant
from drillframe.operators.reshape import aggregate_each

# Outside this range, the squared terms of a standard deviation may underflow or overflow.
_TINY, _HUGE = 1e-100, 1e100


def standardize(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Convert columns to z-scores using the mean and sample standard deviation over all rows.

    A sequence replaces the columns; a mapping adds each result under a new name. Non-finite values
    become null and are excluded from the statistics, and constant columns become 0. The means and
    standard deviations are computed eagerly in a single scan.
    """
    output_cols = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    scores = _z_scores(df, {name: F.col(name).cast("double") for name in output_cols})
    return df.withColumns(
        {output_col: scores[name] for name, output_col in output_cols.items()}
    )


def _z_scores(df: DataFrame, values: dict[str, Column]) -> dict[str, Column]:
    stats_df = aggregate_each(
        df.withColumns(values),
        list(values),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("deviation"),
        F.max(F.abs("value")).alias("magnitude"),
        is_constant("value").alias("is_constant"),
    )
    non_constant_stats = stats_df.filter("magnitude > 0 AND NOT is_constant").collect()
    stats = {row.column_name: row for row in non_constant_stats}

    def z_score(name: str, value: Column) -> Column:
        if name not in stats:
            return F.when(value.isNotNull(), 0.0)
        if not _TINY < stats[name].magnitude < _HUGE:
            return _z_scores(df, {name: value / stats[name].magnitude})[name]
        return (value - stats[name].mean) / stats[name].deviation

    return {
        name: z_score(name, finite_or_null(value)) for name, value in values.items()
    }
