"""Jobs that validate well logs and load them into Parquet tables.

Each job writes a new run to its output folder, replacing the previous run, and returns its main
table read back from storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.plans.welllogs.blocks import (
    RECORD_KEY,
    block_statuses,
    parse_csv_blocks,
    rejected,
    parse_xml_blocks,
)
from drillframe.plans.welllogs.values import (
    OVERLONG_COLUMNS,
    long_values,
    build_wide_values,
)
from drillframe.sources.runs import new_run
from drillframe.sources.tables import TRIP_CHANNELS

DEFAULT_CHANNELS = (
    "Depth",
    "SPP",
    "ROP",
    "Torque",
    "Mud_Weight",
    "HKLD_AVG",
    "FLOWOUT",
    "RES.DEEP",
)


def validate_logs(files: DataFrame, output: str) -> DataFrame:
    """Write the ``statuses`` of all XML files and blocks, and rejected ones to ``quarantine``."""
    with new_run(files.sparkSession, output) as run:
        statuses = run.write("statuses", block_statuses(parse_xml_blocks(files)))
        run.write("quarantine", rejected(statuses))
    return statuses


def load_long_table(files: DataFrame, output: str) -> DataFrame:
    """Write XML logs to ``values`` in long format, and overlong records to ``quarantine``."""
    return _write_values_and_overlong(
        long_values(parse_xml_blocks(files), keep_overlong=True), output
    )


def load_wide_table(
    files: DataFrame, output: str, channels: Sequence[str] = DEFAULT_CHANNELS
) -> DataFrame:
    """Write selected channels of XML logs to ``values``, and overlong records to ``quarantine``."""
    return _write_values_and_overlong(
        build_wide_values(parse_xml_blocks(files), channels, keep_overlong=True), output
    )


def load_csv_logs(
    files: DataFrame, output: str, channels: Sequence[str] = TRIP_CHANNELS
) -> DataFrame:
    """Load CSV logs into ``values`` and ``quarantine``, parsing each file with its own header."""
    values = build_wide_values(parse_csv_blocks(files), channels, keep_overlong=True)
    return _write_values_and_overlong(values, output, without=["block_no"])


def _write_values_and_overlong(
    df: DataFrame, output: str, without: Sequence[str] = ()
) -> DataFrame:
    """Write values and overlong records in a single pass to avoid reparsing or caching the logs."""
    target_table = F.when(F.col("record").isNull(), "values").otherwise("quarantine")
    columns_by_table = {
        "values": df.drop(*OVERLONG_COLUMNS, *without).columns,
        "quarantine": [*RECORD_KEY, *OVERLONG_COLUMNS],
    }
    with new_run(df.sparkSession, output) as run:
        run.write_together(df.withColumn("table", target_table), columns_by_table)
    return run.read("values")
