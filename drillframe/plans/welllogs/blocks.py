"""Parse well-log files into blocks and records.

A block is a header and its records. Both are comma-separated without quoting. Every job starts
from a DataFrame of blocks, which has the file-level columns (``file_path`` and, for example,
``well_id``) plus:

- ``block_no``: 1-based in document order, or 0 in the single row of a file with no blocks
- ``status``: ``ok``, or the reason the file or block was rejected
- ``header`` and its ``width`` in fields
- ``records``: the non-blank records in document order, and the number of ``blank_records``

Each block is a single row, so numbering its records requires no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.execution import spread
from drillframe.functions.text import (
    count_fields,
    decode_utf8,
    extract_header_line,
    extract_record_lines,
    strip_white_space,
)
from drillframe.operators.reshape import unnest
from drillframe.sources.documents import read_documents
from drillframe.sources.log_xml import parse_log_xml
from drillframe.sources.tables import read_table

OK = "ok"
MALFORMED = "malformed"
NO_LOG = "no_log"
HEADER_MISSING = "header_missing"
HEADER_EMPTY = "header_empty"

XML_GLOB = "*.[xX][mM][lL]"
CSV_GLOB = "*.[cC][sS][vV]"
RECORD_KEY = ("file_path", "block_no", "record_no")


def extract_well_id(path: Column) -> Column:
    """Extract the well ID from the first folder named ``well-<number>``, or null if none exists."""
    return F.regexp_extract(path, r"(?:\A|/)well-(-?\d+)/", 1).try_cast("bigint")


def read_xml_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read XML files recursively as ``file_path``, ``well_id``, ``modified_at`` and ``xml_text``.

    ``xml_text`` holds the raw bytes, because each document declares its own encoding.
    """
    return read_documents(spark, folder, XML_GLOB).select(
        "file_path",
        extract_well_id(F.col("file_path")).alias("well_id"),
        "modified_at",
        F.col("content").alias("xml_text"),
    )


def read_xml_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``well_log_files``, with one document per row and the columns of ``read_xml_logs``."""
    return spread(read_table(spark, data_dir, "well_log_files"), "file_path")


def read_csv_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 CSV files recursively as ``file_path``, ``well_id`` and ``csv_text``."""
    return read_documents(spark, folder, CSV_GLOB).select(
        "file_path",
        extract_well_id(F.col("file_path")).alias("well_id"),
        decode_utf8(F.col("content")).alias("csv_text"),
    )


def profile_xml_files(files: DataFrame) -> DataFrame:
    """Report whether each XML file is well-formed, along with its root and element counts."""
    blocks = F.col("document.blocks")
    data_element_count = F.aggregate(
        blocks,
        F.lit(0).cast("bigint"),
        lambda total, block: total + F.size(block["data"]),
    )
    return files.withColumn("document", parse_log_xml(F.col("xml_text"))).select(
        "file_path",
        blocks.isNotNull().alias("well_formed"),
        "document.root_name",
        "document.namespace",
        "document.logs",
        F.array_size(blocks).alias("blocks"),
        data_element_count.alias("data_elements"),
    )


def parse_raw_xml_blocks(files: DataFrame) -> DataFrame:
    """Return each block's ``block_no``, ``status``, ``header`` and raw ``data`` strings."""
    file_columns = [name for name in files.columns if name != "xml_text"]
    status = (
        F.when(~F.col("well_formed"), MALFORMED)
        .when(F.col("position").isNull(), NO_LOG)
        .when(F.col("block.header").isNull(), HEADER_MISSING)
        .when(F.col("block.header") == "", HEADER_EMPTY)
        .otherwise(OK)
    )
    return (
        files.select(
            *file_columns, parse_log_xml(F.col("xml_text"))["blocks"].alias("blocks")
        )
        .withColumn("well_formed", F.col("blocks").isNotNull())
        .select("*", F.posexplode_outer("blocks").alias("position", "block"))
        .select(
            *file_columns,
            F.coalesce(F.col("position") + 1, F.lit(0)).alias("block_no"),
            status.alias("status"),
            "block.header",
            "block.data",
        )
    )


def parse_xml_blocks(files: DataFrame) -> DataFrame:
    """Parse ``xml_text`` into blocks, stripping leading and trailing whitespace from records."""
    stripped_records = F.transform("data", strip_white_space)
    return (
        parse_raw_xml_blocks(files)
        .withColumn("width", count_fields(F.col("header")))
        .withColumn("records", F.array_remove(stripped_records, ""))
        .withColumn("blank_records", F.array_size("data") - F.array_size("records"))
        .drop("data")
    )


def parse_csv_blocks(files: DataFrame) -> DataFrame:
    """Parse ``csv_text`` into one block per file, using the first line as the header."""
    text = F.col("csv_text")
    return (
        files.withColumns(
            {
                "block_no": F.lit(1),
                "status": F.lit(OK),
                "header": extract_header_line(text),
            }
        )
        .withColumn("width", count_fields(F.col("header")))
        .withColumn("records", extract_record_lines(text))
        .drop("csv_text")
    )


def filter_valid_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks with status ``ok``, meaning those that have a header."""
    return blocks.filter(F.col("status") == OK)


def rejected(blocks: DataFrame) -> DataFrame:
    """Return the invalid files and blocks with their rejection reasons."""
    return blocks.filter(F.col("status") != OK).select(
        "file_path", "block_no", F.col("status").alias("reason")
    )


def block_statuses(blocks: DataFrame) -> DataFrame:
    """Return each XML block's status and, if valid, its blank, short and overlong record counts."""
    counts = {
        "blank_records": F.col("blank_records"),
        "records": F.size("field_counts"),
        "short_records": F.size(
            F.filter("field_counts", lambda count: count < F.col("width"))
        ),
        "long_records": F.size(
            F.filter("field_counts", lambda count: count > F.col("width"))
        ),
    }
    is_ok = F.col("status") == OK
    return blocks.withColumn(
        "field_counts", F.transform("records", count_fields)
    ).select(
        "file_path",
        "block_no",
        "status",
        F.when(is_ok, F.col("width")).alias("channels"),
        *[
            F.when(is_ok, count).cast("bigint").alias(name)
            for name, count in counts.items()
        ],
    )


def header_channels(blocks: DataFrame) -> DataFrame:
    """List each block's raw channel names with a 1-based ``channel_no``."""
    channel_names = filter_valid_blocks(blocks).select(
        "file_path", "block_no", F.split("header", ",").alias("names")
    )
    return unnest(channel_names, "names", "channel_no", "channel")


def explode_records(blocks: DataFrame) -> DataFrame:
    """Return one row per record, with its ``record_no`` (1-based per block) and ``field_count``."""
    records = unnest(filter_valid_blocks(blocks), "records", "record_no", "record")
    return records.withColumn("field_count", count_fields(F.col("record")))


def fits_header(record: Column) -> Column:
    """Check whether a record has no more fields than its block's header."""
    return count_fields(record) <= F.col("width")


def explode_valid_records(blocks: DataFrame) -> DataFrame:
    """Return one row per record whose fields can be mapped to channels."""
    return explode_records(blocks).filter(fits_header(F.col("record")))


def overlong_records(blocks: DataFrame) -> DataFrame:
    """Return records to quarantine because extra fields make their channel mapping ambiguous."""
    records = explode_records(blocks).filter(~fits_header(F.col("record")))
    return records.select(*RECORD_KEY, "header", "record")
