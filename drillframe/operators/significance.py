"""Compare the means of two groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import steady_variance


def welch_test(
    df: DataFrame, is_baseline: Column, measures: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on each measure, using the other group's mean minus the baseline mean.

    Returns one row per ``measure`` with ``baseline`` and ``other`` (structs of ``size``, ``mean``
    and ``variance``), ``t_statistic``, and the Welch-Satterthwaite ``degrees_of_freedom``. The
    last two are null if either group has fewer than two rows or both have zero variance.
    """
    group_stats = [
        F.struct(
            F.lit(name).alias("measure"),
            _moments(F.when(is_baseline, F.col(name))).alias("baseline"),
            _moments(F.when(~is_baseline, F.col(name))).alias("other"),
        )
        for name in measures
    ]
    baseline = F.col("baseline")
    other = F.col("other")
    squared_std_error = _squared_standard_error(baseline) + _squared_standard_error(
        other
    )
    t_statistic = F.try_divide(
        other["mean"] - baseline["mean"], F.sqrt(squared_std_error)
    )
    dof = F.try_divide(
        squared_std_error**2, _satterthwaite_term(baseline) + _satterthwaite_term(other)
    )
    return (
        df.agg(F.array(*group_stats).alias("sides"))
        .select(F.inline("sides"))
        .withColumns({"t_statistic": t_statistic, "degrees_of_freedom": dof})
    )


def _moments(value: Column) -> Column:
    return F.struct(
        F.count(value).alias("size"),
        F.try_divide(F.sum(value).cast("double"), F.count(value)).alias("mean"),
        steady_variance(value).alias("variance"),
    )


def _squared_standard_error(stats: Column) -> Column:
    return F.try_divide(stats["variance"], stats["size"])


def _satterthwaite_term(stats: Column) -> Column:
    return F.try_divide(_squared_standard_error(stats) ** 2, stats["size"] - 1)
