"""Convert XML well logs to one CSV file per block, with the block's channel names as the header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.execution import run_concurrently
from drillframe.functions.text import count_fields, quote_csv_line
from drillframe.operators.reshape import unnest
from drillframe.plans.welllogs.blocks import (
    OK,
    RECORD_KEY,
    filter_valid_blocks,
    fits_header,
    read_xml_logs,
    rejected,
    parse_xml_blocks,
)
from drillframe.sources.documents import (
    read_documents,
    limit_arrow_batch_size,
    write_documents,
)
from drillframe.sources.runs import Run, get_current_run, new_run

_CSV_PATH_PATTERN = r"(?s)\A(.*)\.(\d+)\.csv\z"
_CSV_LINE_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'


def convert_xml_to_csv(spark: SparkSession, input_folder: str, output: str) -> Run:
    """Convert a folder tree of XML logs, or a single file, replacing any previous conversion.

    The run's ``csv`` folder mirrors the input tree: block 2 of ``a/b.xml`` becomes
    ``a/b.xml.2.csv``. Short records are padded with empty fields. The run also has three tables:
    ``index`` lists the CSV files, ``rejected`` lists invalid files and blocks with their reasons,
    and ``quarantine`` holds records with more fields than their header.

    The task that parses a document also writes its CSV files, so no content is shuffled or cached.
    It emits only a small ``outcome`` row per block, from which the three tables are derived.
    """
    is_ok = F.col("status") == OK
    csv_path = F.concat_ws(".", "file_path", "block_no", F.lit("csv"))
    documents = parse_xml_blocks(read_xml_logs(spark, input_folder)).select(
        "file_path",
        "block_no",
        "status",
        "header",
        _find_overlong_records().alias("overlong"),
        F.when(is_ok, csv_path).alias("csv_path"),
        F.when(is_ok, _build_csv_text()).alias("csv_text"),
    )
    with limit_arrow_batch_size(spark), new_run(spark, output) as run:
        outcomes = write_documents(documents, run.path("csv"), "csv_path", "csv_text")
        blocks = run.write("outcome", outcomes)
        overlong = blocks.select("*", F.inline("overlong"))
        index = filter_valid_blocks(blocks).select("file_path", "block_no", "csv_path")
        run_concurrently(
            spark,
            lambda: run.write("index", index),
            lambda: run.write("rejected", rejected(blocks)),
            lambda: run.write(
                "quarantine", overlong.select(*RECORD_KEY, "header", "record")
            ),
        )
    return run


def read_converted_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the current run's CSV files as one row per line; the header has ``line_no`` 0."""
    documents = read_documents(
        spark, get_current_run(spark, output).path("csv"), "*.csv"
    ).select(
        F.regexp_extract("file_path", _CSV_PATH_PATTERN, 1).alias("file_path"),
        F.regexp_extract("file_path", _CSV_PATH_PATTERN, 2)
        .cast("int")
        .alias("block_no"),
        F.regexp_extract_all(
            F.col("content").cast("string"), F.lit(_CSV_LINE_PATTERN), 0
        ).alias("lines"),
    )
    lines = unnest(documents, "lines", "line_no", "csv_line")
    return lines.withColumn("line_no", F.col("line_no") - 1)


def _find_overlong_records() -> Column:
    def build_overlong_entry(record: Column, index: Column) -> Column:
        entry = F.struct((index + 1).alias("record_no"), record.alias("record"))
        return F.when(~fits_header(record), entry)

    return F.array_compact(F.transform("records", build_overlong_entry))


def _build_csv_text() -> Column:
    def pad_record(record: Column) -> Column:
        return F.concat(
            record, F.repeat(F.lit(","), F.col("width") - count_fields(record))
        )

    lines = F.concat(
        F.array("header"), F.transform(F.filter("records", fits_header), pad_record)
    )
    return F.concat(F.array_join(F.transform(lines, quote_csv_line), "\n"), F.lit("\n"))
