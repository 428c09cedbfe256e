"""Tests that random splits and samples are unbiased, deterministic and exact where specified."""

import math

import pytest
from pyspark.sql import functions as F

from drillframe.operators import splits
from drillframe.operators.splits import (
    TEST,
    exact_split,
    random_split,
    sample_exactly,
    subset,
)
from drillframe.plans.failure.model import split_without_ids
from drillframe.plans.failure.queries import record_split
from drillframe.plans.fault.queries import reading_split
from drillframe.sources.inline import create_dataframe
from tests.helpers import assert_rows_equal, read_stored_rows, collect_tuples


def held_out(split_df):
    return {row.id for row in subset(split_df, TEST).collect()}


@pytest.mark.parametrize(
    ("rows", "share", "expected"),
    [
        (0, 0.3, 0),
        (1, 0.3, 1),
        (10, 0.3, 3),
        (11, 0.3, 4),
        (100, 0.07, 7),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_exact_split_rounds_test_size_up(spark, rows, share, expected):
    assert len(held_out(exact_split(spark.range(rows), "id", share))) == expected


def test_exact_split_matches_exact_sample_after_multiple_histogram_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "_MAX_SORTED_ROWS", 1)
    df = spark.range(50_001).select(F.format_string("key-%d", "id").alias("id"))
    sampled_ids = {row.id for row in sample_exactly(df, "id", 15_001).collect()}
    assert held_out(exact_split(df, "id", 0.3)) == sampled_ids


@pytest.mark.parametrize("split", [random_split, exact_split])
def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark, split):
    df = spark.range(2_000)
    test_ids = held_out(split(df, "id", 0.3))
    assert (
        held_out(split(df.orderBy(F.desc("id")).repartition(3), "id", 0.3)) == test_ids
    )
    assert len(held_out(split(df, "id", 0.3, seed=7)) & test_ids) < 0.4 * len(test_ids)


@pytest.mark.parametrize("split", [random_split, exact_split])
def test_split_is_uniform_across_id_ranges_and_strides(spark, split):
    test_ids = held_out(split(spark.range(20_000), "id", 0.3))
    id_ranges = [range(start, start + 2_000) for start in range(0, 20_000, 2_000)]
    for ids in id_ranges + [range(start, 20_000, 10) for start in range(10)]:
        assert abs(len(test_ids.intersection(ids)) - 600) < 4 * math.sqrt(0.21 * 2_000)


@pytest.mark.parametrize("split", [random_split, exact_split])
def test_split_rejects_out_of_range_fraction(spark, split):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split(spark.range(1), "id", 30)


@pytest.mark.parametrize(
    ("query", "name"),
    [(reading_split, "sensor_readings"), (record_split, "drilling_records")],
)
def test_split_preserves_all_rows(spark, data_dir, query, name):
    rows = read_stored_rows(data_dir, name)
    assert_rows_equal(
        query(spark, data_dir).drop("subset"), [row.values() for row in rows]
    )


def test_split_without_ids_is_deterministic_and_assigns_duplicates_separately(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "_COPIES_PER_BLOCK", 300)
    records = (
        [(float(n // 2),) for n in range(2, 4002)]
        + [(None,)] * 2000
        + [(-0.0,), (0.0,)]
    )
    df = create_dataframe(spark, records, "value double")
    split_df = split_without_ids(df)
    assert_rows_equal(split_df.select("value"), records)
    assert_rows_equal(split_without_ids(df.repartition(5)), collect_tuples(split_df))

    pdf = split_df.toPandas()
    assert (pdf.exact_subset == TEST).sum() == math.ceil(0.3 * len(records))
    assert sorted(math.copysign(1, zero) for zero in pdf.value[pdf.value == 0]) == [
        -1,
        1,
    ]
    for column in ("exact_subset", "chance_subset"):
        assert (pdf[column][pdf.value.isna()] == TEST).sum() == pytest.approx(
            600, abs=80
        )
        in_both_subsets = pdf.groupby("value")[column].nunique() == 2
        assert in_both_subsets.sum() == pytest.approx(0.42 * 2000, abs=80)
