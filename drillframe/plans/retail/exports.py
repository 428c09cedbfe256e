"""Read, validate, load and write retail CSV exports.

Gzip files are not splittable, so reads are parallelized across files.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.execution import run_concurrently
from drillframe.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_decimal,
    parse_integer,
)
from drillframe.functions.text import (
    extract_header_line,
    is_full_match,
    extract_record_lines,
    split_csv_line,
)
from drillframe.functions.times import parse_clock_time
from drillframe.operators.counting import count_rows, distinct_values
from drillframe.operators.reshape import unnest
from drillframe.plans.retail.lines import LINE_COLUMNS
from drillframe.sources.csv_files import clean_field, read_csv, write_csv
from drillframe.sources.runs import new_run
from drillframe.sources.storage import list_hidden_files, materialize

PREVIEW_ROWS = 100
SAMPLE_ROWS = 5

_PARSERS = {
    "quantity": lambda text: parse_integer(text, "int"),
    "invoice_date": parse_clock_time,
    "unit_price": lambda text: parse_decimal(text, "decimal(12,3)"),
    "customer_id": lambda text: parse_integer(text, "bigint"),
}
# Value type codes, ordered so that a column's type can be inferred from its min and max code.
_INTEGER, _DOUBLE, _TIMESTAMP, _TEXT = range(4)

log = logging.getLogger(__name__)


def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exports in a folder, returning ``file_path`` and the eight fields as raw strings.

    Spark skips files whose names start with a dot or an underscore; a warning is logged for each.
    """
    return _scan_folder(spark, folder)[0]


def summarize_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Show sample records and count rows, distinct customers and distinct customers per country.

    A null customer ID counts as one customer in ``total_customers`` but is excluded from
    ``country_count``. All metrics derive from one scan, aggregated by country and customer.
    """
    customer_row_counts, _ = run_concurrently(
        spark,
        lambda: materialize(
            scan_exports(spark, folder).groupBy("country", "customer_id").count()
        ),
        lambda: read_csv(spark, folder)
        .drop("file_path")
        .show(SAMPLE_ROWS, truncate=False),
    )
    totals = {
        "total_rows": customer_row_counts.agg(F.sum("count")).scalar(),
        "total_customers": count_rows(
            distinct_values(customer_row_counts, "customer_id"), "customers"
        ).scalar(),
    }
    country_counts = customer_row_counts.groupBy("country").agg(
        F.count("customer_id").alias("country_count")
    )
    return country_counts.withColumns(totals)


def cast_records(records: DataFrame) -> DataFrame:
    """Clean raw records and cast them to their target types without dropping any rows.

    Values that fail to parse become null. ``bad_fields`` counts them, and ``unreadable`` maps each
    affected column to its unparsed string.
    """
    cleaned_df = records.withColumns(
        {name: clean_field(F.col(name)) for name in LINE_COLUMNS}
    )
    typed_df = cleaned_df.withColumn("texts", F.struct(*_PARSERS)).withColumns(
        {name: parse(F.col(name)) for name, parse in _PARSERS.items()}
    )
    unparsed_values = [
        F.when(F.col(name).isNull(), F.col("texts")[name]) for name in _PARSERS
    ]
    parse_failures = F.map_filter(
        F.map_from_arrays(F.lit(list(_PARSERS)), F.array(*unparsed_values)),
        lambda _, text: text.isNotNull(),
    )
    return (
        typed_df.withColumn(
            "bad_fields", sum(text.isNotNull().cast("int") for text in unparsed_values)
        )
        .withColumn("unreadable", F.when(F.col("bad_fields") > 0, parse_failures))
        .drop("texts")
    )


def load_exports(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Load the exports into a typed ``transactions`` table, replacing any previous load.

    The run also contains a ``preview`` and the parse failures in ``unreadable_values``. Its notes
    record the ``row_count`` and the ``skipped_files``, which Spark treats as hidden by name.
    """
    with new_run(spark, output_dir) as run:
        records, run.notes["skipped_files"] = _scan_folder(spark, folder)
        written_df = run.write("transactions", cast_records(records))
        parse_failures = F.explode("unreadable").alias("column_name", "text")
        transactions = written_df.drop("unreadable")
        run.notes["row_count"], *_ = run_concurrently(
            spark,
            transactions.count,
            lambda: run.write(
                "unreadable_values", written_df.select("file_path", parse_failures)
            ),
            lambda: run.write("preview", transactions.limit(PREVIEW_ROWS)),
        )
    log.info("loaded %d transactions", run.notes["row_count"])
    return transactions


def export_lines(
    lines: DataFrame, output_dir: str, compression: str | None = None
) -> DataFrame:
    """Write invoice lines as CSV, replacing any previous export, and return the written records."""
    with new_run(lines.sparkSession, output_dir) as run:
        return write_csv(lines.select(*LINE_COLUMNS), run.path("csv"), compression)


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer column types from each file's ``csv_text`` to help detect schema drift.

    The inferred type is the first of ``empty``, ``integer``, ``double``, ``timestamp`` and
    ``string`` that matches every value. The header determines a file's column count.
    """
    min_type, max_type = F.min("kind"), F.max("kind")
    inferred_type = (
        F.when(max_type.isNull(), "empty")
        .when(max_type == _INTEGER, "integer")
        .when(max_type == _DOUBLE, "double")
        .when((min_type == _TIMESTAMP) & (max_type == _TIMESTAMP), "timestamp")
        .otherwise("string")
    )
    return (
        _explode_cells(files_df)
        .withColumn("kind", _infer_value_type(F.col("value")))
        .groupBy("file_path", "column_no", "column_name")
        .agg(
            F.count("kind").alias("filled"),
            (F.count("line") - F.count("kind")).alias("missing"),
            inferred_type.alias("inferred_type"),
        )
    )


def _scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Return the folder's CSV records and the paths of the hidden files that were skipped."""
    records = read_csv(spark, folder, LINE_COLUMNS)
    skipped_files = list_hidden_files(records, folder)
    for path in skipped_files:
        log.warning(
            "skipped %s in %s: Spark hides its name; rename it to load it", path, folder
        )
    return records, skipped_files


def _explode_cells(files_df: DataFrame) -> DataFrame:
    """Explode to one row per line and header column; a file with no records has one null line."""
    csv_text = F.col("csv_text")
    parsed_df = files_df.select(
        "file_path",
        split_csv_line(extract_header_line(csv_text)).alias("names"),
        extract_record_lines(csv_text).alias("lines"),
    )
    records = parsed_df.withColumn("line", F.explode_outer("lines"))
    records = records.withColumn("fields", split_csv_line(F.col("line")))
    cells = unnest(records, "names", "column_no", "column_name")
    return cells.withColumn(
        "value", clean_field(F.get("fields", F.col("column_no") - 1))
    )


def _infer_value_type(value: Column) -> Column:
    return (
        F.when(is_full_match(value, INTEGER_PATTERN), _INTEGER)
        .when(is_full_match(value, NUMBER_PATTERN), _DOUBLE)
        .when(parse_clock_time(value).isNotNull(), _TIMESTAMP)
        .when(value.isNotNull(), _TEXT)
    )
