"""Resample irregular time series onto a regular time grid."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillframe.execution import repartition_and_apply
from drillframe.functions.times import DAY, MICROS_PER_SECOND, period_index

# Period length as a multiple of the maximum gap. About 4% of samples then fall into two periods.
_GAPS_PER_PERIOD = 48


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    states: Sequence[str],
    step_seconds: int,
    max_gap_seconds: int,
    deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Resample each key's series at every ``grid_time`` on a sample or within an allowed gap.

    Measures are linearly interpolated between the nearest non-null values, if those are at most
    ``max_gap_seconds`` apart; nothing is extrapolated. States are forward-filled from the latest
    sample. Timestamps must be unique per key, or ``deduplicate(df, columns)`` must return one row
    per distinct value of ``columns``: the keys, the timestamp and columns derived from it.

    No grid point depends on a sample more than ``max_gap_seconds`` away, so each series is
    partitioned into periods padded by that amount, which are resampled independently with one
    shuffle and one sort. Samples are pre-aggregated to the first and last value per grid step, so
    the size of a window partition is bounded by the period length alone.
    """
    step = step_seconds * MICROS_PER_SECOND
    max_gap = max_gap_seconds * MICROS_PER_SECOND
    period_seconds = max(DAY, _GAPS_PER_PERIOD * max_gap_seconds)
    partition_keys = [*keys, "period"]
    micros = F.unix_micros(time_col)

    def resample_periods(samples: DataFrame) -> DataFrame:
        samples = samples.withColumn("step_end", micros + F.pmod(-micros, F.lit(step)))
        if deduplicate:
            # This sort order is reused by the step aggregation and the window.
            samples = deduplicate(samples, [*partition_keys, "step_end", time_col])
        steps_df = samples.groupBy(*partition_keys, "step_end").agg(
            *_step_boundary_aggregates(micros, measures),
            *(F.max_by(name, micros).alias(name) for name in states),
        )
        return _build_grid_points(steps_df, partition_keys, measures, step, max_gap)

    periods = _periods_in_range(F.col(time_col), period_seconds, max_gap_seconds)
    grid_df = repartition_and_apply(
        df.withColumn("period", F.explode(periods)), partition_keys, resample_periods
    )
    grid_time = F.timestamp_micros("grid_at")
    return grid_df.filter(
        period_index(grid_time, period_seconds) == F.col("period")
    ).select(
        *keys,
        grid_time.alias("grid_time"),
        *(_interpolate(name, max_gap).alias(name) for name in measures),
        *states,
    )


def _periods_in_range(
    timestamp: Column, period_seconds: int, padding_seconds: int
) -> Column:
    seconds = F.unix_seconds(timestamp)
    return F.sequence(
        F.floor((seconds - padding_seconds) / period_seconds),
        F.floor((seconds + padding_seconds) / period_seconds),
    )


def _step_boundary_aggregates(micros: Column, measures: Sequence[str]) -> list[Column]:
    """Build aggregates for a step's time bounds and each measure's first/last non-null point."""
    aggregates = [F.min(micros).alias("first_at"), F.max(micros).alias("last_at")]
    for name in measures:
        value = F.col(name)
        point = F.when(
            value.isNotNull(), F.struct(micros.alias("at"), value.alias("value"))
        )
        aggregates += [
            F.min(point).alias(f"first_of_{name}"),
            F.max(point).alias(f"last_of_{name}"),
        ]
    return aggregates


def _build_grid_points(
    steps_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    step: int,
    max_gap: int,
) -> DataFrame:
    """Return one row per ``grid_at``, with the interpolation segment for each measure."""
    window = Window.partitionBy(*keys).orderBy("step_end")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    neighbours = {"next_at": F.lead("first_at").over(window)}
    for name in measures:
        neighbours[f"before_{name}"] = F.last(f"last_of_{name}", True).over(
            running_window
        )
        neighbours[f"after_{name}"] = F.expr(
            f"lead(`first_of_{name}`) IGNORE NULLS"
        ).over(window)
    segments_df = steps_df.withColumns(neighbours).withColumns(
        _interpolation_segments(measures)
    )
    end = F.when(
        F.col("next_at") - F.col("last_at") <= max_gap, F.col("next_at") - 1
    ).when(F.col("last_at") == F.col("step_end"), F.col("step_end"))
    return segments_df.withColumn(
        "grid_at", F.explode(F.sequence("step_end", end, F.lit(step)))
    )


def _interpolation_segments(measures: Sequence[str]) -> dict[str, Column]:
    """Build each measure's line segment between the non-null points on either side of a step end.

    Computing this per grid point instead makes Spark generate a method too large for the JVM to
    compile.
    """
    segments = {}
    for name in measures:
        before = F.col(f"before_{name}")
        after = F.col(f"after_{name}")
        segments |= {
            f"since_{name}": before["at"],
            f"start_{name}": before["value"],
            f"span_{name}": after["at"] - before["at"],
            # Halve before subtracting so the difference of two finite values cannot overflow.
            f"half_rise_{name}": after["value"] / 2 - before["value"] / 2,
        }
    return segments


def _interpolate(name: str, max_gap: int) -> Column:
    start_at = F.col(f"since_{name}")
    start = F.col(f"start_{name}")
    span = F.col(f"span_{name}")
    grid_at = F.col("grid_at")
    half_delta = F.col(f"half_rise_{name}") * ((grid_at - start_at) / span)
    return F.when(start_at == grid_at, start).when(
        span <= max_gap, start + half_delta + half_delta
    )
