"""Profile trip log channels before modelling. Reloaded samples are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.execution import spread
from drillframe.functions.numbers import is_constant, steady_mean, steady_variance
from drillframe.operators.percentiles import SKETCH_ACCURACY
from drillframe.operators.reshape import aggregate_each
from drillframe.sources.inline import create_dataframe
from drillframe.sources.tables import TRIP_CHANNELS

RANGE_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def profile_channels(
    samples: DataFrame, channels: Sequence[str] = TRIP_CHANNELS
) -> DataFrame:
    """Compute summary statistics per well and channel to identify missing or flatlined sensors."""
    return aggregate_each(
        samples,
        channels,
        F.count("value").alias("finite_values"),
        (F.count("*") - F.count("value")).alias("missing_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        steady_mean("value").alias("mean_value"),
        F.sqrt(steady_variance("value")).alias("stddev_value"),
        is_constant("value").alias("is_constant"),
        by=["well_id"],
    ).withColumnRenamed("column_name", "channel")


def estimate_channel_percentiles(
    samples: DataFrame, channels: Sequence[str] = TRIP_CHANNELS
) -> DataFrame:
    """Compute each channel's approximate 5th, 50th and 95th percentiles across all wells."""
    percentiles_df = aggregate_each(
        spread(samples.select(*channels)),
        channels,
        F.count("value").alias("finite_values"),
        F.percentile_approx(
            "value", list(RANGE_PERCENTILES.values()), SKETCH_ACCURACY
        ).alias("values"),
    )
    channels_df = create_dataframe(
        samples.sparkSession, {"column_name": channels}, "column_name string"
    )
    return channels_df.join(percentiles_df, "column_name", "left").select(
        F.col("column_name").alias("channel"),
        F.coalesce("finite_values", F.lit(0)).alias("finite_values"),
        *[
            F.get("values", index).alias(name)
            for index, name in enumerate(RANGE_PERCENTILES)
        ],
    )
