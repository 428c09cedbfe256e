"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import importlib
from pathlib import Path

import pytest

from drillframe import plans
from drillframe.sources.tables import SCHEMAS
from tests.helpers import assert_matches_sql, store_table

QUERIES = [
    getattr(
        importlib.import_module(f"{plans.__name__}.{path.parts[-3]}.queries"), path.stem
    )
    for path in sorted(Path(plans.__file__).parent.glob("*/sql/*.sql"))
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(spark, query, data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, query):
    for table_name in SCHEMAS:
        store_table(tmp_path, table_name, [])
    assert_matches_sql(spark, query, tmp_path)
