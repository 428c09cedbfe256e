"""Read and write CSV files with headers. Quotes are escaped by doubling; backslashes are literal."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from drillframe.functions.numbers import parse_integer, parse_number
from drillframe.functions.text import is_full_match, split_csv_line
from drillframe.functions.times import (
    CLOCK_TIME_FORMAT,
    parse_clock_time,
    parse_instant,
)
from drillframe.sources.storage import scanned_file_path

MISSING_VALUE = "NA"

# Parsers for the candidate column types, narrowest first. Each returns null for invalid input.
_PARSERS = (
    lambda text: parse_integer(text, "int"),
    lambda text: parse_integer(text, "bigint"),
    parse_number,
    lambda text: F.when(is_full_match(text, r"\d{4}-\d\d-\d\d"), text.try_cast("date")),
    parse_clock_time,
    parse_instant,
    lambda text: F.when(
        is_full_match(text, "(?i)true|false"), text.try_cast("boolean")
    ),
)

# Without charToEscapeQuoteEscaping, the reader drops NUL characters adjacent to a quote.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Recursively read plain or gzip CSV files, with all columns as strings.

    A file's first line is its header, and every other non-empty line is a record, even if it is
    only whitespace. Lines end in LF or CRLF; a lone CR is part of its field. Spark's CSV reader
    handles both cases differently, so the lines are streamed as text and split here.

    ``columns`` names the fields by position and defaults to the header names. Extra fields are
    ignored, and empty or missing fields are null. ``file_path`` identifies each record's source
    file.
    """
    if columns is None:
        columns = _read_header(spark, folder)
    # The explode prevents Spark from inlining this expression into every filter that uses it.
    fields = F.when(
        ~_is_header() & (_strip_carriage_return() != ""),
        F.array(split_csv_line(_strip_carriage_return())),
    )
    lines = _read_lines(spark, folder).select(scanned_file_path(spark, folder), fields)
    records = lines.toDF("path", "fields").select(
        "path", F.explode_outer("fields").alias("fields")
    )
    string_columns = [
        F.nullif(F.get("fields", index), F.lit("")) for index in range(len(columns))
    ]
    return (
        records.filter("fields IS NOT NULL")
        .select("path", *string_columns)
        .toDF("file_path", *columns)
    )


def read_csv_inferring_types(spark: SparkSession, folder: str) -> DataFrame:
    """Read with ``read_csv`` and infer the narrowest type that fits all of each column's values.

    Fields are trimmed of spaces and tabs, and ``NA`` becomes null. Schema inference requires an
    extra pass over the files.
    """
    column_names = _read_header(spark, folder)
    if not column_names:
        return spark.range(0).select()
    fields = [f"field_{index}" for index in range(len(column_names))]
    cleaned_columns = [clean_field(F.col(field)).alias(field) for field in fields]
    string_df = read_csv(spark, folder, fields).select(*cleaned_columns)

    def infer_parser_index(text: Column) -> Column:
        type_checks = (
            F.count(parse(text)) == F.nullifzero(F.count(text)) for parse in _PARSERS
        )
        return F.coalesce(
            *(F.when(all_parsed, index) for index, all_parsed in enumerate(type_checks))
        )

    parser_indices = string_df.agg(
        *(infer_parser_index(F.col(field)) for field in fields)
    ).first()
    typed_columns = (
        F.col(field) if parser_index is None else _PARSERS[parser_index](F.col(field))
        for field, parser_index in zip(fields, parser_indices, strict=True)
    )
    return string_df.select(*typed_columns).toDF(*column_names)


def clean_field(field: Column) -> Column:
    """Trim spaces and tabs, then convert empty strings and ``NA`` to null."""
    trimmed = F.btrim(field, F.lit(" \t"))
    return F.when(~trimmed.isin("", MISSING_VALUE), trimmed)


def write_csv(df: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    """Write a DataFrame as CSV files to a new folder, and read it back with string columns.

    Strings are preserved exactly, including surrounding spaces and line breaks. Nulls and empty
    strings both become empty fields. ``TIMESTAMP_NTZ`` values are truncated to whole seconds.
    """
    df.write.options(**_CSV_OPTIONS, timestampNTZFormat=CLOCK_TIME_FORMAT).csv(
        folder,
        compression=compression,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    string_schema = StructType([StructField(name, StringType()) for name in df.columns])
    reader = df.sparkSession.read.options(**_CSV_OPTIONS).schema(string_schema)
    return reader.csv(folder, multiLine=True, lineSep="\n")


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)


def _strip_carriage_return() -> Column:
    value = F.col("value")
    return F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )


def _is_header() -> Column:
    """Flag each file's first line. Relies on tasks reading one split at a time, in line order."""

    @F.arrow_udf("boolean")
    def is_split_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.append(split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    split_offset = F.col("_metadata.file_block_start")
    split_id = F.xxhash64("_metadata.file_path", split_offset)
    return is_split_start.asNondeterministic()(split_id) & (split_offset == 0)


def _read_header(spark: SparkSession, folder: str) -> list[str]:
    """Return the column names from one file's header, or an empty list if there is none."""
    lines = _read_lines(spark, folder).filter(F.col("_metadata.file_block_start") == 0)
    first_row = lines.select(split_csv_line(_strip_carriage_return())).first()
    return first_row[0] if first_row else []
