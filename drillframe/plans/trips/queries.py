"""Queries on the trip samples landing table."""

from pyspark.sql import DataFrame, SparkSession

from drillframe.operators.scaling import standardize
from drillframe.plans.trips import channels, rig_states, timeline
from drillframe.sources.tables import TRIP_CHANNELS, read_table


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each channel per well to identify missing or flatlined sensors."""
    return channels.profile_channels(_read_samples(spark, data_dir))


def channel_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's 5th, 50th and 95th percentiles across all wells."""
    return channels.estimate_channel_percentiles(_read_samples(spark, data_dir))


def standardized_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize channels for clustering; constant channels become 0 and missing values null."""
    samples = _read_samples(spark, data_dir).select(
        "sample_id", "well_id", *TRIP_CHANNELS
    )
    return standardize(samples, TRIP_CHANNELS)


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sampling gaps longer than 30 minutes within each trip."""
    return timeline.find_sampling_gaps(_read_samples(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip: time span, depths, peak loads and the final mud-fill discrepancy."""
    return timeline.summarize_trips(_read_samples(spark, data_dir))


def activity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each well's samples into contiguous intervals with the same rig activity."""
    return timeline.build_activity_intervals(_read_samples(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logs into hourly metrics per well for charts and comparisons."""
    return timeline.hourly_rollup(_read_samples(spark, data_dir))


def regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the logs to 5-minute intervals for modelling, filling gaps of up to 30 minutes."""
    return timeline.resample_channels(_read_samples(spark, data_dir))


def rig_state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the samples into four operating states using k-means."""
    return rig_states.cluster_rig_states(_read_samples(spark, data_dir))


def rig_state_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost for two to nine operating states to help select k."""
    return rig_states.compute_rig_state_costs(_read_samples(spark, data_dir))


def activity_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the recorded activity codes separate the samples using silhouette scores."""
    return rig_states.compute_activity_silhouette(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_samples")
