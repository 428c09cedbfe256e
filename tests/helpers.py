"""Helpers to build test inputs and compare results against SQL or plain Python references."""

import inspect
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drillframe.execution import default_settings
from drillframe.sources.tables import SCHEMAS

NAN = math.nan
INF = math.inf


def at(seconds):
    """Return the timestamp ``seconds`` after a fixed UTC midnight."""
    return datetime(2024, 9, 2, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named schema; omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def store_table(folder, table_name, rows, num_files=5):
    """Write a table to a data folder as multiple Parquet files, so that multiple tasks read it."""
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir()
    for part in range(num_files):
        pq.write_table(
            make_arrow_table(table_name, rows[part::num_files]),
            path / f"{part}.parquet",
        )
    return str(folder)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_files(folder, contents):
    """Write files from a mapping of relative path to text or bytes, and return the folder."""
    for relative_path, content in contents.items():
        path = Path(folder) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, with timezone-aware timestamps."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_rows_equal(result, expected):
    """Assert that the rows are equal, ignoring row order and floating-point rounding."""
    actual = sorted(
        result if isinstance(result, list) else collect_tuples(result), key=_order
    )
    expected = sorted(map(tuple, expected), key=_order)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_sql_path(query):
    return Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"


def assert_matches_sql(spark, query, data_dir):
    """Assert that a query returns the same columns and rows as its reference SQL in DuckDB."""
    statement = get_sql_path(query).read_text("utf-8")
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.register(path.stem, pq.read_table(path))
        expected = connection.sql(statement).to_arrow_table()
    result_df = query(spark, str(data_dir))
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_tuples(expected))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    with default_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _order(row):
    """Sort by exact values first, so that rounding cannot change which rows are paired."""
    exact = [
        (value is None, value)
        for value in row
        if not isinstance(value, float | list | None)
    ]
    rounded = [
        f"{value:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return [value is None for value in row], exact, rounded


def _close(found, wanted):
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
