"""Tests for the trip jobs, using random samples concentrated around boundary values."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from drillframe import execution
from drillframe.functions.times import DAY
from drillframe.operators.scaling import standardize
from drillframe.plans.trips import queries, timeline
from drillframe.plans.trips.samples import upsert_samples
from drillframe.sources.inline import create_dataframe
from drillframe.sources.merged_table import read_merged_table
from drillframe.sources.tables import TRIP_CHANNELS
from tests.helpers import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_physical_plan,
    store_table,
    read_stored_rows,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(4)
    time_steps = [0, 0, 1, 60, 300, 300, 300, 1799.999999, 1800, 1800.000001, 40_000]
    elapsed_by_well, rows = {1: 0, 2: 0, 3: 0}, []
    for sample_id in rng.sample(range(10_000), 1_500):
        well_id = rng.choice([1, 1, 1, 2, 3])
        elapsed_by_well[well_id] += rng.choice(time_steps)
        values = [None, NAN, INF, -INF, 0.0, *[rng.uniform(-5, 5) for _ in range(8)]]
        rows.append(
            {
                **{channel: rng.choice(values) for channel in TRIP_CHANNELS},
                "sample_id": sample_id,
                "well_id": well_id,
                "loaded_at": at(rng.randint(0, 2)),
                "sample_time": (
                    at(elapsed_by_well[well_id]) if rng.random() < 0.95 else None
                ),
                "tripnum": rng.choice([1.0] * 12 + [0.0, -0.0, 2.5, NAN, None]),
                "rigactivitycode": rng.choice([21.0] * 12 + [22.0, 35.0, NAN, None]),
                "swab": 0.1,
                "surge": None,
                "editflag": 7.0 if not rows else NAN,
            }
        )
    return rows


@pytest.fixture(scope="module")
def folder(samples, tmp_path_factory):
    return store_table(tmp_path_factory.mktemp("trips"), "trip_samples", samples)


@pytest.mark.parametrize(
    "query",
    [
        queries.channel_profile,
        queries.standardized_channels,
        queries.sampling_gaps,
        queries.trip_summary,
        queries.activity_intervals,
        queries.hourly_rollup,
        queries.regular_series,
    ],
)
def test_query_matches_sql_on_edge_case_samples(spark, folder, query):
    assert_matches_sql(spark, query, folder)


@pytest.mark.parametrize("midnight", [0, -at(0).timestamp()])
def test_resampling_interpolates_across_midnight_with_null_and_duplicate_keys(
    spark, midnight
):
    def make_sample(sample_id, well_id, loaded_at, seconds, depth, activity_code=21.0):
        return {
            "sample_id": sample_id,
            "well_id": well_id,
            "loaded_at": loaded_at,
            "sample_time": None if seconds is None else at(midnight + seconds),
            "depth": depth,
            "rigactivitycode": activity_code,
        }

    rows = [
        make_sample(1, 1, at(0), -300, 0.0),
        make_sample(2, 1, at(0), -100, 99.0),
        make_sample(2, 1, at(1), -100, NAN, 22.0),
        make_sample(4, 1, None, 300, 99.0),
        make_sample(3, 1, at(0), 300, 6.0, None),
        make_sample(5, 1, at(0), None, 99.0),
        make_sample(6, None, at(0), -1500, 0.0),
        make_sample(7, None, at(0), 300, 6.0),
        make_sample(8, 2, at(0), -1500.000001, 0.0),
        make_sample(9, 2, at(0), 300, 6.0),
    ]
    expected = [
        (1, at(midnight - 300), 0.0, 21.0),
        (1, at(midnight), 3.0, 22.0),
        (1, at(midnight + 300), 6.0, None),
        *[
            (None, at(midnight - 1500 + 300 * step), float(step), 21.0)
            for step in range(7)
        ],
        (2, at(midnight + 300), 6.0, 21.0),
    ]
    for input_rows, expected_rows in ((rows * 2, expected), ([], [])):
        assert_rows_equal(
            timeline.resample_channels(
                table(spark, "trip_samples", input_rows), ["depth"]
            ),
            expected_rows,
        )


@pytest.mark.parametrize(
    ("step", "max_gap"), [(420, 1_800), (300, 7_000), (2 * DAY, 1_800)]
)
def test_resampling_multi_day_series_emits_each_grid_point_once(spark, step, max_gap):
    times = range(1, 9 * DAY, max_gap)
    rows = [
        {"well_id": 1, "sample_time": at(time), "depth": float(time)} for time in times
    ]
    grid_times = [
        time for time in range(1, times[-1] + 1) if at(time).timestamp() % step == 0
    ]
    resampled_df = timeline.resample_channels(
        table(spark, "trip_samples", rows), ["depth"], step, max_gap
    )
    assert_rows_equal(
        resampled_df, [(1, at(time), float(time), None) for time in grid_times]
    )


def test_large_daily_groups_are_aggregated_before_shuffle(spark, folder, monkeypatch):
    monkeypatch.setattr(execution, "SMALL_GROUP_ROWS", 20)
    plan = get_physical_plan(queries.regular_series(spark, folder))
    assert "Union" in plan and "Aggregate(" in plan.rpartition("Exchange")[2]
    assert_matches_sql(spark, queries.regular_series, folder)


def test_constant_channel_has_exactly_zero_stddev(spark, folder):
    profile_df = queries.channel_profile(spark, folder).filter("channel = 'swab'")
    assert set(collect_tuples(profile_df.select("mean_value", "stddev_value"))) == {
        (0.1, 0.0)
    }
    assert set(
        collect_tuples(queries.standardized_channels(spark, folder).select("swab"))
    ) == {(0.0,)}


def test_approximate_percentiles_are_within_rank_tolerance(spark, folder, data_root):
    for data_dir in (folder, str(data_root / "sf0.1")):
        rows = read_stored_rows(data_dir, "trip_samples")
        ranges = collect_tuples(queries.channel_ranges(spark, data_dir))
        assert sorted(row[0] for row in ranges) == sorted(TRIP_CHANNELS)
        for channel, count, *estimates in ranges:
            values = np.array([row[channel] for row in rows], float)
            values = np.sort(values[np.isfinite(values)])
            assert count == len(values)
            if not count:
                assert estimates == [None] * 3
                continue
            for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                tol = 0.001 * count + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tol <= quantile * count <= max_rank + tol
                )


@pytest.mark.parametrize(
    ("factor", "shift"), [(1, 0), (3, 1e6), (1e-300, 0), (5e307, 0)]
)
def test_standardize_is_scale_and_shift_invariant(spark, factor, shift):
    values = [value * factor + shift for value in (1.0, 2.0, 3.0)]
    df = create_dataframe(spark, {"x": [*values, NAN]}, "x double")
    assert_rows_equal(standardize(df, ["x"]), [(-1.0,), (0.0,), (1.0,), (None,)])


def test_upserts_are_idempotent_and_order_independent(spark, samples, output):
    for batch in (samples[1::2], samples[::2], samples[::3]):
        upsert_samples(table(spark, "trip_samples", batch), output)

    sorted_samples = sorted(
        samples, key=lambda row: (row["loaded_at"], row["sample_id"])
    )
    latest_by_key = {
        (row["well_id"], row["sample_time"]): row for row in sorted_samples
    }
    expected = {
        "samples": [row for row in latest_by_key.values() if row["sample_time"]],
        "quarantine": [row for row in samples if not row["sample_time"]],
    }
    for table_name, rows in expected.items():
        merged_df = read_merged_table(spark, f"{output}/{table_name}")
        assert set(merged_df.columns) == set(samples[0])
        assert_rows_equal(
            merged_df, [[row[column] for column in merged_df.columns] for row in rows]
        )
