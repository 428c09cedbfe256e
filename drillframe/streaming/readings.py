"""Parse telemetry messages into typed readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drillframe.functions.numbers import finite_or_null
from drillframe.sources.payloads import with_json_numbers
from drillframe.streaming.sinks import append_rows, read_appended_rows

MEASURES = ("spp", "rop", "torque", "mud_weight", "temperature", "pressure")
MESSAGE_KEY = ("topic", "partition_no", "msg_offset")

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"

_RAW_COLUMNS = ("msg_key", "msg_value")
_STORED_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, msg_time timestamp, status string, "
    "msg_key binary, msg_value binary, "
    + ", ".join(f"{name} double" for name in MEASURES)
)


def parse_messages(
    messages: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add ``status`` and one double column per measure to a batch or streaming DataFrame.

    A message is ``ok`` if its value is a single UTF-8 JSON object, ``empty`` if it has no bytes,
    and ``malformed`` otherwise. Each measure is read from the JSON field of the same name, and is
    null unless that field is a finite number.
    """
    status = (
        F.when(F.col("reading").isNotNull(), OK)
        .when(F.octet_length("msg_value") > 0, MALFORMED)
        .otherwise(EMPTY)
    )
    measure_columns = {
        name: finite_or_null(F.col("reading")[name]) for name in measures
    }
    parsed_df = with_json_numbers(messages, "msg_value", measures, "reading")
    return parsed_df.withColumns({"status": status, **measure_columns}).drop("reading")


def filter_complete_readings(messages: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse messages and return the readings where all the given measures are non-null."""
    return parse_messages(messages, measures).dropna(subset=list(measures))


def start_parser(
    messages: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Append valid readings to a table and quarantine invalid messages with their raw bytes.

    Both go to a single sink partitioned by ``status``, so each message is parsed once and a
    batch's readings and quarantined messages are committed together.
    """
    raw_columns = [
        F.when(F.col("status") != OK, F.col(name)).alias(name) for name in _RAW_COLUMNS
    ]
    parsed_df = parse_messages(messages).select(
        *MESSAGE_KEY, "msg_time", "status", *raw_columns, *MEASURES
    )
    return append_rows(parsed_df, output, drain, partition_by=["status"])


def read_parsed(spark: SparkSession, output: str) -> DataFrame:
    """Read the status and measures of every message written by the parser."""
    df = read_appended_rows(spark, output, _STORED_SCHEMA)
    return df.select(*MESSAGE_KEY, "msg_time", "status", *MEASURES)


def read_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read the successfully parsed readings."""
    return read_parsed(spark, output).filter(F.col("status") == OK).drop("status")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the empty and malformed messages with their raw bytes."""
    invalid_df = read_appended_rows(spark, output, _STORED_SCHEMA).filter(
        F.col("status") != OK
    )
    return invalid_df.select(*MESSAGE_KEY, "msg_time", "status", *_RAW_COLUMNS)
