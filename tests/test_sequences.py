"""Test that state intervals and trailing baselines are independent of period length and slice width."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from drillframe.operators.baselines import TrailingBaseline
from drillframe.operators.sequences import collapse_state_intervals
from drillframe.sources.inline import create_dataframe
from tests.helpers import assert_rows_equal, at


@pytest.mark.parametrize("period_seconds", [1, 7, 30, 1_000])
def test_state_intervals_match_sequential_reference(spark, period_seconds):
    rng = random.Random(12)
    times = accumulate(rng.choices([0.5, 1, 2, 30, 30.5], [9, 9, 9, 1, 1], k=600))
    samples = [(time, rng.choice("aaab")) for time in times]
    expected = []
    for time, state in samples:
        if expected and expected[-1][2] == state and time - expected[-1][1] <= 30:
            start, _, _, count = expected.pop()
            expected.append((start, time, state, count + 1))
        else:
            expected.append((time, time, state, 1))

    rows = [("k", at(time), state) for time, state in samples]
    series_df = create_dataframe(
        spark, rows, "key string, time timestamp, state string"
    )
    actual_df = collapse_state_intervals(
        series_df, ["key"], "time", "state", 30, period_seconds
    )
    assert_rows_equal(
        actual_df, [("k", at(start), at(end), *rest) for start, end, *rest in expected]
    )


@pytest.mark.parametrize("slice_width", [1, 7, 40, 10_000])
def test_trailing_baselines_are_independent_of_slice_width(spark, slice_width):
    rng = random.Random(10)
    positions = sorted(rng.sample(range(-100, 300), 150))
    values = [rng.random() for _ in positions]
    df = create_dataframe(
        spark, {"position": positions, "x": values}, "position bigint, x double"
    )
    baseline = TrailingBaseline(["key"], "position", "x", 5, slice_width)
    sliced_df = baseline.within_slices(df.withColumn("key", F.lit("k")))

    actual_df = sliced_df.unionByName(baseline.across_slices(sliced_df)).dropna()
    windows = [values[start : start + 5] for start in range(145)]
    expected = zip(
        positions[5:], map(statistics.mean, windows), map(statistics.stdev, windows)
    )
    assert_rows_equal(
        actual_df.select("position", "baseline_mean", "baseline_stddev"), expected
    )
    assert_rows_equal(
        baseline.last_rows(sliced_df).drop("key"), zip(positions[-5:], values[-5:])
    )
