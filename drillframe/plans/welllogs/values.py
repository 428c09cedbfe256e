"""Map the fields of well-log records to their channels, in long or wide format."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.execution import get_shuffle_partitions
from drillframe.functions.numbers import parse_number
from drillframe.functions.text import name_key
from drillframe.functions.times import parse_instant
from drillframe.operators.reshape import unnest
from drillframe.plans.welllogs.blocks import (
    RECORD_KEY,
    filter_valid_blocks,
    explode_records,
    fits_header,
)

TIME_CHANNEL = "Time"
OVERLONG_COLUMNS = ("header", "record")


def column_name(channel: str) -> str:
    """Normalize a channel name to a column name: ``RES.DEEP`` becomes ``res_deep``."""
    return re.sub(r"\W+", "_", channel.strip()).lower()


def long_values(blocks: DataFrame, keep_overlong: bool = False) -> DataFrame:
    """Return one row per record and header position, so logs with any header share one schema.

    ``raw_value`` is the unparsed field, or null past the end of a short record. ``number_value`` is
    the parsed value if it is a finite decimal number. With ``keep_overlong``, a record with more
    fields than its header also produces one row; only these rows have ``header`` and ``record`` set.
    """
    records = _select_records(
        blocks.withColumn("names", F.split("header", ",")), keep_overlong
    )
    channel_values = _explode_channel_fields(records).filter(
        F.col("fits") | (F.col("channel_no") == 1)
    )
    columns = [
        *RECORD_KEY,
        "channel_no",
        "well_id",
        "channel",
        "raw_value",
        "number_value",
    ]
    return channel_values.select(*columns, *_overlong_columns(keep_overlong))


def build_wide_values(
    blocks: DataFrame, channels: Sequence[str], keep_overlong: bool = False
) -> DataFrame:
    """Return one row per record with ``sample_time`` and a double column per selected channel.

    Each channel resolves to the first matching name in the block's header, ignoring ASCII case and
    surrounding spaces. Missing channels and unparseable values are null. Positions are looked up
    once per block, with no pivot or shuffle. See ``long_values`` for ``keep_overlong``.
    """
    channel_columns = [column_name(channel) for channel in channels]
    id_columns = [*RECORD_KEY, "well_id"]
    all_columns = [
        *id_columns,
        "sample_time",
        *channel_columns,
        *OVERLONG_COLUMNS,
        "table",
    ]
    if len(set(all_columns)) < len(all_columns):
        raise ValueError(
            f"the channels {list(channels)} do not give distinct column names"
        )

    channel_keys = F.transform(F.lit([TIME_CHANNEL, *channels]), name_key)
    blocks_with_positions = blocks.withColumn(
        "names", F.transform(F.split("header", ","), name_key)
    ).withColumn(
        "positions",
        F.transform(
            channel_keys, lambda name: (F.array_position("names", name) - 1).cast("int")
        ),
    )

    def get_field(index: int) -> Column:
        return F.get("fields", F.col("positions")[index])

    return _select_records(blocks_with_positions, keep_overlong).select(
        *id_columns,
        parse_instant(get_field(0)).alias("sample_time"),
        *[
            parse_number(get_field(index)).alias(name)
            for index, name in enumerate(channel_columns, 1)
        ],
        *_overlong_columns(keep_overlong),
    )


def build_channel_catalog(blocks: DataFrame) -> DataFrame:
    """Compute each channel's well and file counts, non-empty and numeric value counts, and range.

    Value statistics do not depend on the file, so each task pre-aggregates them to one row per
    channel. Well and file counts depend only on the headers, which are shuffled intact and
    exploded only after a well's files with the same channel names have been aggregated.
    """
    value_aggs = [
        F.sum("filled").alias("filled"),
        F.sum("numbers").alias("numbers"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    file_count = F.sum("files").alias("files")
    channel_names = F.flatten(
        F.transform(F.collect_list("header"), lambda header: F.split(header, ","))
    )
    # A channel's statistics stay in their own group until the final aggregation combines them with
    # its well and file counts.
    group_key = ["channel", "well_id"]
    per_file = (
        _aggregate_stats_and_headers(blocks)
        .groupBy(*group_key, "file_path")
        .agg(F.sort_array(F.array_distinct(channel_names)).alias("names"), *value_aggs)
    )
    per_channel_set = per_file.groupBy(*group_key, "names").agg(
        F.count_if(F.col("channel").isNull()).alias("files"), *value_aggs
    )
    # The explode multiplies these rows, so their partitions must not be coalesced by size.
    per_well = (
        per_channel_set.repartition(
            get_shuffle_partitions(blocks.sparkSession), *group_key
        )
        .withColumn("name", F.explode_outer("names"))
        .groupBy(*group_key, "name")
        .agg(file_count, *value_aggs)
    )
    return per_well.groupBy(F.coalesce("channel", "name").alias("channel")).agg(
        F.count("well_id").alias("wells"), file_count, *value_aggs
    )


def _aggregate_stats_and_headers(blocks: DataFrame) -> DataFrame:
    """Return channel statistics and headers in a single pass to avoid parsing documents twice.

    A row with a ``channel`` holds its value counts and range across all files. A row with a null
    ``channel`` holds a ``header`` with its ``well_id`` and ``file_path``, and has zero counts.
    """
    # The outer explode keeps the headers of blocks without records.
    records = (
        filter_valid_blocks(blocks)
        .withColumn("names", F.split("header", ","))
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .withColumn(
            "fields", F.when(fits_header(F.col("record")), F.split("record", ","))
        )
    )
    # Append a null sentinel channel to each block's first record to produce the header row.
    channel_names = F.when(F.col("position") > 0, F.col("names")).otherwise(
        F.array_append("names", None)
    )
    header_key = [
        F.when(F.col("channel").isNull(), F.col(name)).alias(name)
        for name in ("well_id", "file_path", "header")
    ]
    return (
        _explode_channel_fields(records.withColumn("names", channel_names))
        .groupBy("channel", *header_key)
        .agg(
            F.count_if(F.col("raw_value") != "").alias("filled"),
            F.count("number_value").alias("numbers"),
            F.min("number_value").alias("min_value"),
            F.max("number_value").alias("max_value"),
        )
    )


def _select_records(blocks: DataFrame, keep_overlong: bool) -> DataFrame:
    records = explode_records(blocks).withColumns(
        {"fits": fits_header(F.col("record")), "fields": F.split("record", ",")}
    )
    return records if keep_overlong else records.filter("fits")


def _overlong_columns(keep_overlong: bool) -> list[Column]:
    names = OVERLONG_COLUMNS if keep_overlong else ()
    return [F.when(~F.col("fits"), F.col(name)).alias(name) for name in names]


def _explode_channel_fields(records: DataFrame) -> DataFrame:
    return (
        unnest(records, "names", "channel_no", "channel")
        .withColumn("raw_value", F.get("fields", F.col("channel_no") - 1))
        .withColumn("number_value", parse_number(F.col("raw_value")))
    )
