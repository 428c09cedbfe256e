"""Maintain per-well monitoring tables: window statistics, latest readings and alarm episodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drillframe.operators.sequences import merge_nearby_spans
from drillframe.plans.failure.model import SPP_ALARM_THRESHOLD
from drillframe.sources.merged_table import MergedTable, read_merged_table
from drillframe.streaming.readings import MEASURES, OK, parse_messages
from drillframe.streaming.sinks import get_data_folder, merge_batches

WINDOW_SECONDS = 300
QUIET_SECONDS = 60

_RECENCY_ORDER = ("msg_time", "partition_no", "msg_offset")


def start_window_stats(
    messages: DataFrame, output: str, drain: bool = False, max_delay: str | None = None
) -> StreamingQuery:
    """Maintain counts, means and maximums per topic over five-minute event-time windows.

    By default, late messages always update their window. To bound the state, set a watermark with
    ``max_delay``, such as ``"2 days"``; messages older than the watermark are then dropped.
    """
    return _start_window_aggregation(
        parse_messages(messages, ["spp", "rop", "torque", "temperature"]),
        WINDOW_SECONDS,
        [
            F.count_if(F.col("status") == OK).alias("readings"),
            F.avg("spp").alias("mean_spp"),
            F.max("spp").alias("max_spp"),
            F.avg("rop").alias("mean_rop"),
            F.max("torque").alias("max_torque"),
            F.max("temperature").alias("max_temperature"),
        ],
        output,
        drain,
        max_delay,
    )


def read_window_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read the current statistics for every window."""
    return read_merged_table(spark, get_data_folder(output))


def start_alarm_episodes(
    messages: DataFrame,
    output: str,
    drain: bool = False,
    max_delay: str | None = None,
    threshold: float = SPP_ALARM_THRESHOLD,
) -> StreamingQuery:
    """Track readings with standpipe pressure at or above ``threshold`` for grouping into episodes.

    Alarms in the same clock minute always share an episode, so the stream keeps one aggregate per
    topic and minute. Unlike a session window, this spreads a high-volume well across many tasks.
    See ``start_window_stats`` for ``max_delay``.
    """
    return _start_window_aggregation(
        parse_messages(messages, ["spp"]).filter(F.col("spp") >= threshold),
        QUIET_SECONDS,
        [
            F.min("msg_time").alias("started_at"),
            F.max("msg_time").alias("ended_at"),
            F.max("spp").alias("peak_spp"),
        ],
        output,
        drain,
        max_delay,
    )


def read_alarm_episodes(spark: SparkSession, output: str) -> DataFrame:
    """Read the episodes so far, grouping alarms less than a minute apart, including late data."""
    return merge_nearby_spans(
        read_merged_table(spark, get_data_folder(output)),
        ["topic"],
        QUIET_SECONDS,
        F.sum("messages").alias("alarms"),
        F.max("peak_spp").alias("peak_spp"),
    )


def start_latest_readings(
    messages: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Upsert each topic's latest reading by event time. Late data never overwrites a newer row."""
    readings = parse_messages(messages).filter(F.col("status") == OK)
    table = MergedTable(get_data_folder(output), ["topic"], _RECENCY_ORDER)
    return merge_batches(
        readings.select("topic", *_RECENCY_ORDER, *MEASURES), table, output, drain
    )


def read_latest_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest reading for each topic."""
    return read_merged_table(spark, get_data_folder(output))


def _start_window_aggregation(
    messages: DataFrame,
    window_seconds: int,
    aggregations: list[Column],
    output: str,
    drain: bool,
    max_delay: str | None,
) -> StreamingQuery:
    """Aggregate by topic and window, and upsert only the windows that each batch changes."""
    if max_delay:
        messages = messages.withWatermark("msg_time", max_delay)
    windowed_df = (
        messages.groupBy("topic", F.window("msg_time", f"{window_seconds} seconds"))
        .agg(F.count("*").alias("messages"), *aggregations)
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    table = MergedTable(
        get_data_folder(output), ["topic", "window_start"], ["messages"]
    )
    return merge_batches(windowed_df, table, output, drain)
