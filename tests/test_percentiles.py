"""Test percentiles and percentile-based feature grids against NumPy."""

import numpy as np
import pytest

from drillframe.operators import percentiles
from drillframe.operators.dependence import build_feature_grids
from drillframe.sources.inline import create_dataframe
from tests import plain_models as plain


def make_double_df(spark, columns):
    return create_dataframe(
        spark, columns, ", ".join(f"{name} double" for name in columns)
    )


@pytest.mark.parametrize(
    ("size", "accuracy"), [(1, 10_000), (5_002, 10_000), (5_002, 20)]
)
def test_percentiles_are_exact_regardless_of_sketch_accuracy(
    spark, monkeypatch, size, accuracy
):
    monkeypatch.setattr(percentiles, "SKETCH_ACCURACY", accuracy)
    rng = np.random.default_rng(7)
    columns = {
        "smooth": rng.standard_cauchy(size),
        "mostly_zero": rng.normal(size=size) * (rng.random(size) < 0.2),
        "constant": np.full(size, 0.1),
    }
    quantiles = [0.0, 0.05, 0.5, 1.0]
    actual = percentiles.compute_percentiles(
        make_double_df(spark, columns), list(columns), quantiles, size
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(np.quantile(values, quantiles), rel=1e-12)


@pytest.mark.parametrize(("size", "rank_error"), [(100, 0), (3_000, 0), (200_000, 20)])
def test_approximate_percentiles_are_within_rank_error_bound(spark, size, rank_error):
    df = spark.range(size).repartition(5)
    actual = percentiles.compute_percentiles(
        df, ["id"], [0.05, 0.95], size, exact=False
    )
    expected = [0.05 * (size - 1), 0.95 * (size - 1)]
    assert actual["id"] == pytest.approx(expected, rel=1e-12, abs=rank_error)


def test_grid_uses_up_to_99_distinct_values_then_even_spacing(spark):
    columns = {f"has_{count}": np.arange(500.0) % count for count in (1, 99, 100)}
    grids = build_feature_grids(make_double_df(spark, columns), list(columns))
    assert [len(grid) for grid in grids.values()] == [1, 99, 100]
    for name, values in columns.items():
        assert grids[name] == pytest.approx(plain.grid(values))
