"""Test k-means and silhouette scores against brute-force reference implementations."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from drillframe.operators import kmeans, silhouette
from drillframe.plans.retail import customers
from drillframe.plans.retail import queries as retail
from drillframe.plans.retail.customers import RFM_FEATURES, INITIAL_CENTRES
from drillframe.plans.retail.products import PRODUCT_FEATURES
from drillframe.plans.trips import queries as trips
from drillframe.plans.trips.rig_states import STATE_CHANNELS
from drillframe.sources.inline import create_dataframe
from drillframe.sources.runs import get_current_run
from drillframe.sources.tables import read_table
from tests import plain_models as plain
from tests.helpers import assert_rows_equal, store_table, collect_tuples

XY = ["x", "y"]


def make_points_df(spark, points):
    return create_dataframe(spark, points, "x double, y double")


def assert_converged(points, centres):
    updated_centres = plain.update_centres(points, centres)
    assert plain.cost(points, updated_centres) >= 0.97 * plain.cost(points, centres)


def assert_assigned_to_nearest(assignments, points, cluster_col, k):
    cluster_centres = {
        (n, tuple(c))
        for n, c in zip(assignments[cluster_col], assignments.centre, strict=True)
    }
    cluster_ids, centres = zip(*sorted(cluster_centres))
    assert cluster_ids == tuple(range(k))
    distances = plain.squared_distances(points, centres)
    assert (assignments[cluster_col] == distances.argmin(axis=1)).all()
    np.testing.assert_allclose(
        assignments.squared_distance, distances.min(axis=1), atol=1e-9
    )
    assert_converged(points, centres)


def extract_fits(result_df, features, cluster_col="cluster_no"):
    fits = dict(list(result_df.toPandas().sort_values(cluster_col).groupby("k")))
    assert {k: list(fit[cluster_col]) for k, fit in fits.items()} == {
        k: list(range(k)) for k in range(2, 10)
    }
    return [(fit, fit[list(features)].to_numpy()) for fit in fits.values()]


@pytest.fixture(scope="module")
def rfm(spark, data_dir):
    rows = retail.customer_rfm(spark, data_dir).toPandas().sort_values("customer_id")
    return rows[list(RFM_FEATURES)].to_numpy()


@pytest.fixture(scope="module")
def products(spark, data_dir):
    rows = retail.product_features(spark, data_dir).toPandas().sort_values("stock_code")
    features = rows[["mean_price", "units_sold", "invoices"]].to_numpy()
    return rows, plain.standardize(np.log(features))


def load_state_samples(spark, data_dir, *extra_cols):
    rows = read_table(spark, data_dir, "trip_samples").select(
        "sample_id", *STATE_CHANNELS, *extra_cols
    )
    rows = rows.toPandas().sort_values("sample_id")
    rows = rows[np.isfinite(rows).all(axis=1)]
    return rows, plain.standardize(rows[list(STATE_CHANNELS)].to_numpy())


def test_assigns_customers_to_nearest_of_four_centres(spark, data_dir, rfm):
    assignments = (
        retail.customer_segments(spark, data_dir).toPandas().sort_values("customer_id")
    )
    assert_assigned_to_nearest(assignments, rfm, "cluster_no", 4)


def test_assigns_products_to_nearest_of_five_centres(spark, data_dir, products):
    assignments = (
        retail.product_categories(spark, data_dir).toPandas().sort_values("stock_code")
    )
    np.testing.assert_allclose(
        assignments[list(PRODUCT_FEATURES)], products[1], atol=1e-10
    )
    assert_assigned_to_nearest(assignments, products[1], "category", 5)


def test_assigns_samples_to_nearest_of_four_rig_states(spark, data_dir):
    assignments = (
        trips.rig_state_clusters(spark, data_dir).toPandas().sort_values("sample_id")
    )
    assert_assigned_to_nearest(
        assignments, load_state_samples(spark, data_dir)[1], "cluster_no", 4
    )
    costs = {row.k: row for row in trips.rig_state_costs(spark, data_dir).collect()}
    assert sorted(costs) == list(range(2, 10))
    assert costs[4].cost == pytest.approx(assignments.squared_distance.sum())
    assert costs[4].smallest_cluster == assignments.cluster_no.value_counts().min()


def test_elbow_curve_cluster_sizes_and_costs_match_reference(spark, data_dir, rfm):
    for fit, centres in extract_fits(
        retail.segment_costs(spark, data_dir), RFM_FEATURES
    ):
        nearest = plain.squared_distances(rfm, centres).argmin(axis=1)
        assert list(fit.customers) == list(np.bincount(nearest, minlength=len(centres)))
        np.testing.assert_allclose(fit.cost, plain.cost(rfm, centres))
        assert_converged(rfm, centres)


def test_category_profiles_aggregate_assigned_products(spark, data_dir, products):
    rows, points = products
    profiles = retail.category_profiles(spark, data_dir)
    for fit, centres in extract_fits(profiles, PRODUCT_FEATURES, "category"):
        distances = plain.squared_distances(points, centres)
        for profile in fit.itertuples():
            mask = distances.argmin(axis=1) == profile.category
            totals = mask.sum(), rows.units_sold[mask].sum(), rows.revenue[mask].sum()
            assert (profile.products, profile.units_sold, profile.revenue) == totals
            assert profile.cost == pytest.approx(
                distances[mask, profile.category].sum()
            )
        assert_converged(points, centres)


def test_best_k_has_highest_silhouette_score(spark, data_dir, rfm):
    fits = extract_fits(retail.segment_silhouettes(spark, data_dir), RFM_FEATURES)
    expected = [
        plain.silhouette_scores(
            rfm, plain.squared_distances(rfm, centres).argmin(axis=1)
        ).mean()
        for _, centres in fits
    ]
    for (fit, _), score in zip(fits, expected, strict=True):
        np.testing.assert_allclose(fit.silhouette, score)
        assert set(fit.is_best) == {score == max(expected)}


def test_refresh_runs_twenty_iterations_and_warm_starts_from_previous_run(
    spark, data_dir, rfm, output
):
    invoice_lines, centres = (
        read_table(spark, data_dir, "invoice_lines"),
        INITIAL_CENTRES,
    )
    for _ in range(2):
        for _ in range(20):
            centres = plain.update_centres(rfm, centres)
        segments = (
            customers.refresh_segments(invoice_lines, output)
            .toPandas()
            .sort_values("customer_id")
        )
        distances = plain.squared_distances(rfm, centres)
        assert (segments.cluster_no == distances.argmin(axis=1)).all()
        np.testing.assert_allclose(
            segments.squared_distance, distances.min(axis=1), atol=1e-10
        )
        saved_centres = get_current_run(spark, output).read("centres")
        assert_rows_equal(
            saved_centres, [(i, *centre) for i, centre in enumerate(centres)]
        )


def test_ties_use_lowest_cluster_no_and_empty_clusters_keep_their_centres(spark):
    points = make_points_df(spark, [(0.0, 0.0), (0.0, 2.0)])
    centres = kmeans.refine_centres(points, XY, [(9, 9), (1, 1), (-1, 1)])
    assert centres == [(9, 9), (0, 1), (-1, 1)]


def test_centre_count_is_min_of_k_and_distinct_points(spark):
    points = [(0.0, 0.0)] * 50 + [(1e3**power, 0.0) for power in range(6)]
    fits = kmeans.fit_sweep(make_points_df(spark, points), XY)
    assert {k: len(set(centres)) for k, centres in fits.items()} == {
        k: min(k, 7) for k in range(2, 10)
    }


@pytest.mark.parametrize(
    "query",
    [
        retail.customer_segments,
        retail.refreshed_segments,
        retail.segment_costs,
        retail.segment_silhouettes,
        retail.category_profiles,
        trips.rig_state_clusters,
        trips.activity_silhouette,
    ],
)
def test_empty_input_returns_no_clusters(spark, tmp_path, query):
    for name in ("invoice_lines", "trip_samples"):
        store_table(tmp_path, name, [])
    assert collect_tuples(query(spark, str(tmp_path))) == []


def test_identical_customers_form_one_segment_with_null_silhouette(spark, tmp_path):
    purchase = {
        "invoice_no": "1",
        "stock_code": "A",
        "quantity": 1,
        "invoice_date": datetime(2024, 1, 1),
        "unit_price": Decimal("0.1"),
    }
    invalid_overrides = [
        {"customer_id": None},
        {"invoice_date": None},
        {"quantity": -1},
        {"unit_price": 0},
    ]
    invoice_lines = [
        {**purchase, "customer_id": customer_id} for customer_id in range(17)
    ]
    invoice_lines += [
        {**purchase, "customer_id": 99, **override} for override in invalid_overrides
    ]
    input_dir = store_table(tmp_path, "invoice_lines", invoice_lines)

    origin = [0.0, 0.0, 0.0]
    segments = retail.customer_segments(spark, input_dir)
    assert_rows_equal(
        segments, [(customer_id, *origin, 0, origin, 0.0) for customer_id in range(17)]
    )
    costs = retail.segment_costs(spark, input_dir)
    assert_rows_equal(
        costs, [(k, 0, *origin, 17, 0.0) for k in kmeans.DEFAULT_K_VALUES]
    )
    silhouettes = retail.segment_silhouettes(spark, input_dir)
    assert_rows_equal(
        silhouettes, [(k, 0, *origin, None, False) for k in kmeans.DEFAULT_K_VALUES]
    )


def test_activity_silhouette_matches_pairwise_reference(spark, small_data_dir):
    rows, points = load_state_samples(spark, small_data_dir, "rigactivitycode")
    rows = rows.assign(score=plain.silhouette_scores(points, rows.rigactivitycode))
    expected = [
        (code, len(group), group.score.mean(), rows.score.mean())
        for code, group in rows.groupby("rigactivitycode")
    ]
    assert_rows_equal(trips.activity_silhouette(spark, small_data_dir), expected)


@pytest.mark.parametrize("summaries_per_block", [1_000, 3])
def test_silhouette_handles_singletons_duplicates_and_coincident_clusters(
    spark, monkeypatch, summaries_per_block
):
    monkeypatch.setattr(silhouette, "SUMMARIES_PER_BLOCK", summaries_per_block)
    rng = np.random.default_rng(8)
    random_rows = [(*rng.normal(i % 9, 2, 2), i % 9) for i in range(120)]
    rows = (
        random_rows
        + random_rows[:30]
        + [(0.1, 0.7, 20)] * 3
        + [(0.1, 0.7, 21)] * 7
        + [(5, 5, 22)]
    )
    clusters = np.array([row[2] for row in rows])
    scores = plain.silhouette_scores(np.array([row[:2] for row in rows]), clusters)
    expected = [
        (
            cluster_no,
            int((clusters == cluster_no).sum()),
            scores[clusters == cluster_no].mean(),
        )
        for cluster_no in set(clusters.tolist())
    ]
    points = create_dataframe(spark, rows, "x double, y double, cluster int")
    assert_rows_equal(silhouette.silhouette_by_cluster(points, XY, "cluster"), expected)


def test_single_cluster_has_null_silhouette(spark):
    points = create_dataframe(
        spark, [(0, 0, 1), (1, 1, 1)], "x double, y double, cluster int"
    )
    assert_rows_equal(
        silhouette.silhouette_by_cluster(points, XY, "cluster"), [(1, 2, None)]
    )


def test_fit_sweep_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    points = make_points_df(spark, [(n % 17, n % 5) for n in range(200)])
    fits = kmeans.fit_sweep(points.mapInArrow(count_rows, points.schema), XY, [2, 3, 4])
    assert list(map(len, fits.values())) == [2, 3, 4]
    assert rows_read.value == 200
