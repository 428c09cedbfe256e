"""Aggregate irregularly sampled trip logs by trip, activity and hour, and detect sampling gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import is_finite
from drillframe.functions.times import HOUR, floor_time
from drillframe.operators.resampling import resample
from drillframe.operators.sequences import collapse_state_intervals, find_gaps
from drillframe.plans.trips.samples import get_latest_channel_values

MAX_GAP_SECONDS = 1_800
MODEL_CHANNELS = (
    "depth",
    "hkld_avg",
    "flowout",
    "trippvt",
    "trippull_avg",
    "triprun_avg",
)


def find_sampling_gaps(
    samples: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive samples of a trip."""
    valid_samples = samples.filter(
        F.col("sample_time").isNotNull() & is_finite(F.col("tripnum"))
    )
    return find_gaps(
        valid_samples, ["well_id", "tripnum"], "sample_time", max_gap_seconds
    )


def summarize_trips(samples: DataFrame) -> DataFrame:
    """Return each trip's time range, depths, peak loads and final mud-fill discrepancy."""
    values = get_latest_channel_values(
        samples,
        "tripnum",
        "depth",
        "hkld_max",
        "tripoverpull",
        "tripfill",
        "tripexpfill",
    )
    return (
        values.filter(F.col("tripnum").isNotNull())
        .groupBy("well_id", "tripnum")
        .agg(
            F.count("*").alias("samples"),
            F.min("sample_time").alias("started_at"),
            F.max("sample_time").alias("ended_at"),
            _first_non_null(F.col("depth")).alias("start_depth"),
            _last_non_null(F.col("depth")).alias("end_depth"),
            F.max("hkld_max").alias("max_hookload"),
            F.max("tripoverpull").alias("max_overpull"),
            _last_non_null(F.col("tripfill") - F.col("tripexpfill")).alias(
                "fill_difference"
            ),
        )
    )


def build_activity_intervals(
    samples: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Collapse each well's deduplicated samples into contiguous intervals of one rig activity."""
    activity_samples = get_latest_channel_values(samples, "rigactivitycode").filter(
        F.col("rigactivitycode").isNotNull()
    )
    return collapse_state_intervals(
        activity_samples, ["well_id"], "sample_time", "rigactivitycode", max_gap_seconds
    )


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Aggregate deduplicated samples by well and UTC hour, omitting hours without samples."""
    return (
        get_latest_channel_values(
            samples, "hkld_avg", "flowout", "hkld_min", "hkld_max", "depth"
        )
        .groupBy("well_id", floor_time(F.col("sample_time"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("samples"),
            F.avg("hkld_avg").alias("mean_hookload"),
            F.avg("flowout").alias("mean_flowout"),
            F.min("hkld_min").alias("min_hookload"),
            F.max("hkld_max").alias("max_hookload"),
            _last_non_null(F.col("depth")).alias("last_depth"),
        )
    )


def resample_channels(
    samples: DataFrame,
    channels: Sequence[str] = MODEL_CHANNELS,
    step_seconds: int = 300,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Resample each well's channels and activity, filling only gaps up to ``max_gap_seconds``."""

    def deduplicate_samples(df: DataFrame, key: Sequence[str]) -> DataFrame:
        return get_latest_channel_values(df, *channels, "rigactivitycode", key=key)

    column_args = ["well_id"], "sample_time", channels, ["rigactivitycode"]
    return resample(
        samples,
        *column_args,
        step_seconds,
        max_gap_seconds,
        deduplicate=deduplicate_samples,
    )


def _first_non_null(value: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), F.col("sample_time")))


def _last_non_null(value: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), F.col("sample_time")))
