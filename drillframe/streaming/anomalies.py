"""Unsupervised anomaly detection for standpipe pressure, using a trailing baseline."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drillframe.execution import cached
from drillframe.operators.baselines import TrailingBaseline
from drillframe.sources.runs import Run, find_current_run
from drillframe.sources.storage import create_folder
from drillframe.streaming.readings import MESSAGE_KEY, filter_complete_readings
from drillframe.streaming.sinks import get_data_folder, read_batches, write_batches

BASELINE_READINGS = 20
MAX_DEVIATIONS = 4.0

_PARTITION_KEY = ("topic", "partition_no")
_READINGS_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, msg_time timestamp, spp double"
)
_ANOMALIES_SCHEMA = f"{_READINGS_SCHEMA}, baseline_mean double, baseline_stddev double"

log = logging.getLogger(__name__)


def start_anomaly_detection(
    messages: DataFrame,
    output: str,
    drain: bool = False,
    baseline_readings: int = BASELINE_READINGS,
    max_deviations: float = MAX_DEVIATIONS,
) -> StreamingQuery:
    """Append readings more than ``max_deviations`` standard deviations from the trailing mean.

    Readings are ordered by offset within each topic and partition, matching broker delivery order.
    If a file source delivers offsets at or below those of an earlier batch, the job quarantines
    those readings, logs a warning and continues. Along with its anomalies, each batch stores every
    partition's last readings as the baseline for the next batch. Unlike per-key state, this lets
    multiple tasks process a hot partition in parallel.
    """
    baseline = TrailingBaseline(_PARTITION_KEY, "msg_offset", "spp", baseline_readings)
    is_anomaly = F.abs(F.col("spp") - F.col("baseline_mean")) > max_deviations * F.col(
        "baseline_stddev"
    )

    def compute_slice_baselines(
        readings: DataFrame, carryover_df: DataFrame
    ) -> DataFrame:
        # Carried-over readings are too few to have their own baseline, so they are not rescored.
        sliced_df = baseline.within_slices(
            readings.unionByName(carryover_df, allowMissingColumns=True)
        )
        return sliced_df.filter(is_anomaly | F.col("is_edge") | _is_carried_over())

    def write_results(sliced_df: DataFrame, run: Run) -> None:
        scored_df = sliced_df.unionByName(baseline.across_slices(sliced_df))
        run.write("anomalies", scored_df.filter(is_anomaly).drop("is_edge"))
        run.write("baselines", baseline.last_rows(sliced_df))

    def detect_anomalies(batch_df: DataFrame, run: Run) -> None:
        previous_run = find_current_run(run.spark, run.output)
        carryover_df = (
            previous_run.read("baselines") if previous_run else batch_df.limit(0)
        )
        with cached(compute_slice_baselines(batch_df, carryover_df)) as sliced_df:
            if not _has_out_of_order_readings(sliced_df):
                create_folder(run.spark, run.path("quarantine"))
                return write_results(sliced_df, run)
        max_offsets_df = carryover_df.groupBy(*_PARTITION_KEY).agg(
            F.max("msg_offset").alias("reached")
        )
        joined_df = batch_df.join(max_offsets_df, list(_PARTITION_KEY), "left")
        is_late = (F.col("msg_offset") <= F.col("reached")).eqNullSafe(True)
        late_df = run.write("quarantine", joined_df.filter(is_late).drop("reached"))
        log.warning(
            "quarantined %d readings whose offsets were already passed", late_df.count()
        )
        with cached(
            compute_slice_baselines(
                joined_df.filter(~is_late).drop("reached"), carryover_df
            )
        ) as sliced_df:
            return write_results(sliced_df, run)

    readings = filter_complete_readings(messages, ["spp"]).select(
        *MESSAGE_KEY, "msg_time", "spp"
    )
    return write_batches(readings, detect_anomalies, output, drain)


def read_anomalies(spark: SparkSession, output: str) -> DataFrame:
    """Read the anomalies detected so far, each with its baseline mean and standard deviation."""
    return read_batches(spark, output, "anomalies", _ANOMALIES_SCHEMA)


def read_out_of_order(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined readings. To score them, rerun the job with a new output folder."""
    return read_batches(spark, output, "quarantine", _READINGS_SCHEMA)


def _is_carried_over() -> Column:
    return F.col("msg_time").isNull()


def _has_out_of_order_readings(readings: DataFrame) -> bool:
    max_carryover_offset = F.max(F.when(_is_carried_over(), F.col("msg_offset")))
    min_new_offset = F.min(F.when(~_is_carried_over(), F.col("msg_offset")))
    partitions = readings.groupBy(*_PARTITION_KEY).agg(
        (min_new_offset <= max_carryover_offset).alias("goes_back")
    )
    return not partitions.filter("goes_back").isEmpty()
