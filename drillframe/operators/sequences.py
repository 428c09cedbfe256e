"""Gap detection, state intervals and sessionization for time series.

A window over a whole series would send all rows of a hot key to one task. To avoid this skew,
these operators first aggregate within short time periods and then merge only the period
boundaries, whose number depends on the time span rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from drillframe.functions.times import period_index, seconds_between


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, max_seconds: int
) -> DataFrame:
    """Find gaps longer than ``max_seconds`` between consecutive timestamps of each key.

    Returns the keys, ``gap_start``, ``gap_end`` and ``gap_seconds``. No such gap fits inside a
    period of ``max_seconds``, so only the first and last timestamp of each period are shuffled.
    """
    periods = df.groupBy(*keys, period_index(F.col(time_col), max_seconds)).agg(
        F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time")
    )
    window = Window.partitionBy(*keys).orderBy("first_time")
    return (
        periods.select(
            *keys,
            F.lag("last_time").over(window).alias("gap_start"),
            F.col("first_time").alias("gap_end"),
        )
        .withColumn(
            "gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end"))
        )
        .filter(F.col("gap_seconds") > max_seconds)
    )


def collapse_state_intervals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    max_gap_seconds: int,
    period_seconds: int = 60,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same state into intervals.

    Timestamps must be unique per key. An interval ends when the state changes or the gap exceeds
    ``max_gap_seconds``. Returns the keys, ``started_at``, ``ended_at``, the state and ``samples``.
    A window partition holds at most one period of a key's rows, or two rows per period of that key.
    """
    partial_intervals = _collapse_states_per_period(
        df, keys, time_col, state_col, min(period_seconds, max_gap_seconds)
    )
    # Intervals at a period boundary get a null ``lane`` so they are merged in one window partition
    # per key. Interior intervals are already complete and stay partitioned by period.
    subpartition = F.when(
        ~F.col("opens_period") & ~F.col("closes_period"), F.col("period")
    )
    window = Window.partitionBy(*keys, "lane").orderBy("started_at")
    is_continuation = (
        F.col("opens_period")
        & (F.lag(state_col).over(window) == F.col(state_col))
        & (_gap_before_seconds(window) <= max_gap_seconds)
    )
    return (
        partial_intervals.withColumn("lane", subpartition)
        .withColumn("interval", _consecutive_group_id(is_continuation, window))
        .groupBy(*keys, "lane", "interval", state_col)
        .agg(*_span_bound_aggregates(), F.sum("samples").alias("samples"))
        .select(*keys, "started_at", "ended_at", state_col, "samples")
    )


def merge_nearby_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that are less than ``gap_seconds`` apart.

    ``spans`` must be non-overlapping intervals bounded by ``started_at`` and ``ended_at``. Returns
    the keys, the bounds of each merged span, and ``aggregates`` over its input spans.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    return (
        spans.withColumn(
            "joined",
            _consecutive_group_id(_gap_before_seconds(window) < gap_seconds, window),
        )
        .groupBy(*keys, "joined")
        .agg(*_span_bound_aggregates(), *aggregates)
        .drop("joined")
    )


def _collapse_states_per_period(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    period_seconds: int,
) -> DataFrame:
    """Collapse runs of the same state within each period, which is too short to contain a gap."""
    window = Window.partitionBy(*keys, "period").orderBy(time_col)
    flagged_df = df.withColumn(
        "period", period_index(F.col(time_col), period_seconds)
    ).withColumns(
        {
            "opens_period": F.lag(time_col).over(window).isNull(),
            "closes_period": F.lead(time_col).over(window).isNull(),
            "piece": _consecutive_group_id(
                F.lag(state_col).over(window) == F.col(state_col), window
            ),
        }
    )
    return flagged_df.groupBy(*keys, "period", "piece", state_col).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        F.count("*").alias("samples"),
        F.bool_or("opens_period").alias("opens_period"),
        F.bool_or("closes_period").alias("closes_period"),
    )


def _consecutive_group_id(is_continuation: Column, window: WindowSpec) -> Column:
    """Assign group IDs to consecutive rows, starting a new group unless ``is_continuation``."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(F.when(is_continuation, 0).otherwise(1)).over(running_window)


def _gap_before_seconds(window: WindowSpec) -> Column:
    return seconds_between(F.lag("ended_at").over(window), F.col("started_at"))


def _span_bound_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
