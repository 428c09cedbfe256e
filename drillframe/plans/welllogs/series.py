"""Merge the overlapping numbered files of each log into one stored series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.plans.welllogs.blocks import explode_valid_records, parse_xml_blocks
from drillframe.sources.merged_table import MergedTable, read_merged_table

_SERIES_KEY = ("log_folder", "header", "index_value")
_DEDUP_ORDER = ("modified_at", "file_path", "block_no", "record_no")


def merge_log_files(files: DataFrame, folder: str) -> None:
    """Upsert a batch of XML files into the series stored in ``folder``.

    A log is identified by its files' parent folder, and its records are keyed by header and first
    field. Deduplication prefers the most recently modified file, then the greatest path, then the
    last record in the document. Merges are therefore order-independent and idempotent.

    Each batch is appended, so its cost does not grow with the stored history.
    """
    logs = files.withColumn(
        "log_folder", F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)
    )
    records = (
        explode_valid_records(parse_xml_blocks(logs))
        .withColumn("index_value", F.substring_index("record", ",", 1))
        .filter(F.col("index_value") != "")
        .select(*_SERIES_KEY, "record", *_DEDUP_ORDER)
    )
    MergedTable(folder, _SERIES_KEY, _DEDUP_ORDER).merge(records)


def read_log_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of each log record, with its source file path."""
    return read_merged_table(spark, folder).select(*_SERIES_KEY, "record", "file_path")
