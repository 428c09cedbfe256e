"""Tests for filtering rows by join key."""

import pytest

from drillframe.llm.joins import filter_by_keys
from drillframe.sources.storage import materialize
from tests.helpers import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("wanted, is_shuffled", [(5, False), (95, False), (50, True)])
def test_shuffles_only_when_included_and_excluded_keys_both_exceed_broadcast_threshold(
    spark, no_broadcasts, wanted, is_shuffled
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 10 * 8)
    df = spark.range(200).selectExpr("id % 100 AS id")
    filtered_df = filter_by_keys(df, materialize(spark.range(wanted)), df, 8)
    assert ("hashpartitioning" in get_physical_plan(filtered_df)) == is_shuffled
    assert_rows_equal(filtered_df, 2 * [(key,) for key in range(wanted)])
