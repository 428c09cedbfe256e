"""Queries on the table of XML well logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.operators.reshape import unnest
from drillframe.plans.welllogs import blocks, loads, values
from drillframe.plans.welllogs.blocks import read_xml_table
from drillframe.sources.storage import new_scratch_path


def validated_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every file and block, with blank, short and overlong record counts."""
    return loads.validate_logs(
        read_xml_table(spark, data_dir), new_scratch_path(spark, "statuses")
    )


def header_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channel names of every block in header order."""
    return blocks.header_channels(
        blocks.parse_raw_xml_blocks(read_xml_table(spark, data_dir))
    )


def data_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw ``data`` elements, even blank or headerless ones, to trace dropped records."""
    raw_blocks = blocks.parse_raw_xml_blocks(read_xml_table(spark, data_dir))
    return unnest(raw_blocks, "data", "element_no", "text").select(
        "file_path", "block_no", "element_no", "status", "text"
    )


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the logs into their stripped, non-blank records, numbered in document order."""
    records = blocks.explode_records(
        blocks.parse_xml_blocks(read_xml_table(spark, data_dir))
    )
    return records.select(*blocks.RECORD_KEY, "record", "field_count")


def record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all records, including overlong ones, into raw fields with a 1-based ``field_no``."""
    records = log_records(spark, data_dir)
    fields = records.select(*blocks.RECORD_KEY, F.split("record", ",").alias("fields"))
    return unnest(fields, "fields", "field_no", "raw_value")


def long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logs with arbitrary headers into one long table of channel values."""
    return loads.load_long_table(
        read_xml_table(spark, data_dir), new_scratch_path(spark, "long")
    )


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default channels of logs with differing headers into one typed wide table."""
    return loads.load_wide_table(
        read_xml_table(spark, data_dir), new_scratch_path(spark, "wide")
    )


def channel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every channel with its well and file counts, value counts and value range."""
    return values.build_channel_catalog(
        blocks.parse_xml_blocks(read_xml_table(spark, data_dir))
    )
