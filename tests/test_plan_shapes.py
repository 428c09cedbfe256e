"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from drillframe.execution import default_settings, spread
from drillframe.plans.failure import queries as failure
from drillframe.plans.retail import queries as retail
from drillframe.plans.trips import queries as trips
from drillframe.plans.welllogs import blocks, values
from drillframe.plans.welllogs import queries as welllogs
from drillframe.sources.tables import read_table
from drillframe.streaming.readings import (
    MEASURES,
    parse_messages,
    filter_complete_readings,
)
from tests.helpers import get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)


@pytest.mark.parametrize(
    "step",
    [
        blocks.block_statuses,
        blocks.header_channels,
        blocks.overlong_records,
        values.long_values,
        lambda parsed_df: values.long_values(parsed_df, keep_overlong=True),
        lambda parsed_df: values.build_wide_values(parsed_df, ["SPP", "ROP"]).dropna(),
    ],
)
def test_logs_are_parsed_once_and_never_shuffled(spark, data_dir, step):
    plan = get_physical_plan(
        step(blocks.parse_xml_blocks(read_table(spark, data_dir, "well_log_files")))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("array_remove(") <= 1
    assert not re.search(r"Generate .*, \[[^\]]*blocks#", plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [welllogs.channel_catalog, failure.log_record_scores, retail.export_column_types],
)
def test_documents_are_scanned_once(spark, small_data_dir, query):
    assert get_physical_plan(query(spark, small_data_dir)).count("FileScan") == 1


def test_segment_assignment_uses_no_python_udfs(spark, small_data_dir):
    assert "Python" not in get_physical_plan(
        retail.customer_segments(spark, small_data_dir)
    )


def test_well_id_filter_is_pushed_down_to_scan(spark, data_dir):
    long_df = values.long_values(
        blocks.parse_xml_blocks(read_table(spark, data_dir, "well_log_files"))
    )
    assert "EqualTo(well_id,7)" in get_physical_plan(long_df.filter("well_id = 7"))


def test_filtering_readings_does_not_reparse_json(spark, data_dir):
    def count_initial_parses(df):
        return len(
            re.findall(r"from_json\(StructField\(items,[^ ]*spp", get_physical_plan(df))
        )

    messages_df = read_table(spark, data_dir, "rig_messages")
    assert count_initial_parses(parse_messages(messages_df)) == 1
    assert count_initial_parses(filter_complete_readings(messages_df, MEASURES)) == 1


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (retail.country_customers, {"country", "customer_id"}, ""),
        (
            retail.order_size_test,
            {"invoice_no", "quantity", "unit_price", "country"},
            "GreaterThan(quantity,0)",
        ),
        (
            trips.sampling_gaps,
            {"well_id", "sample_time", "tripnum"},
            "IsNotNull(sample_time)",
        ),
        (
            failure.training_table,
            {"spp", "rop", "torque", "mud_weight", "failure"},
            "In(failure, [0,1])",
        ),
    ],
)
def test_single_scan_prunes_columns_and_pushes_down_filters(
    spark, data_dir, query, columns, pushed
):
    plan = get_physical_plan(query(spark, data_dir))
    ((filters, schema),) = re.findall(r"PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert pushed in filters


@pytest.mark.parametrize(
    "query",
    [
        trips.channel_profile,
        trips.sampling_gaps,
        trips.trip_summary,
        trips.activity_intervals,
        trips.hourly_rollup,
        retail.country_customers,
        retail.uk_revenue_by_period,
        retail.cancellation_rates,
        retail.product_features,
    ],
)
def test_rows_are_aggregated_before_first_shuffle(spark, data_dir, query):
    before_first_shuffle = get_physical_plan(query(spark, data_dir)).rpartition(
        "Exchange"
    )[2]
    assert "Aggregate(" in before_first_shuffle


def test_resampling_shuffles_and_sorts_once_by_well_and_period(spark, data_dir):
    plan = get_physical_plan(trips.regular_series(spark, data_dir))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert re.search(r"hashpartitioning\(well_id#\w+, period#", plan)


def test_resampling_codegen_stays_below_jit_method_size_limit(spark, data_dir, capsys):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        trips.regular_series(spark, data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8_000


def test_spread_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(100, numPartitions=4 * parallelism))
    )
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )
