"""Test the failure random forest's holdout accuracy, and its explanations against brute-force scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from drillframe.execution import default_settings
from drillframe.operators import classifiers, responses
from drillframe.operators.classifiers import fit_forest, fit_logistic, load_classifier
from drillframe.operators.dependence import Explainer
from drillframe.operators.forest import (
    compute_feature_importances,
    extract_forest_nodes,
)
from drillframe.plans.failure import model, queries
from drillframe.plans.failure.model import FEATURES, LABEL, ForestSettings
from drillframe.plans.failure.tuning import tune_forest
from drillframe.plans.scoring import score_with_stored_model
from drillframe.sources.inline import create_dataframe
from drillframe.sources.runs import get_current_run
from drillframe.sources.tables import SCHEMAS, read_table
from tests import plain_logs
from tests import plain_models as plain
from tests.helpers import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    store_table,
    read_stored_rows,
    collect_tuples,
)

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def score_points(spark, classifier, points):
    df = create_dataframe(
        spark, dict(zip(FEATURES, np.asarray(points).T, strict=True)), FEATURE_SCHEMA
    )
    return classifier.score(df).toArrow()["probability"].to_numpy()


def score_curves(spark, classifier, points, axis, grid):
    perturbed_points = np.concatenate(
        [plain.with_feature(points, axis, value) for value in grid]
    )
    return (
        score_points(spark, classifier, perturbed_points)
        .reshape(len(grid), len(points))
        .T
    )


def get_feature_curves(curves, feature):
    return np.stack(curves[curves.feature == feature].sort_values("id").curve)


@pytest.fixture(scope="module")
def known(data_dir):
    return plain.load_valid_rows(data_dir, "drilling_records", FEATURES, LABEL)


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    labelled_df, new_df = (
        read_table(spark, data_dir, n) for n in ("drilling_records", "drilling_new")
    )
    return model.run_failure_workflow(
        labelled_df, new_df, str(tmp_path_factory.mktemp("workflow"))
    )


@pytest.fixture(scope="module")
def forest(spark, run):
    return load_classifier(spark, run.output)


@pytest.fixture(scope="module")
def scores(run):
    return run.read("scores").toPandas().sort_values("id")


def test_workflow_scores_all_valid_rows_and_holds_out_30_percent(
    scores, known, data_dir
):
    assert list(scores[~scores.is_new].id) == list(known[0])
    new_ids = plain.load_valid_rows(data_dir, "drilling_new", FEATURES)[0]
    assert list(scores[scores.is_new].id) == list(new_ids)
    assert (scores.subset == "test").sum() == math.ceil(3 * len(known[0]) / 10)
    assert (scores.prediction == (scores.probability > 0.5)).all()


def test_forest_beats_majority_baseline_and_is_competitive_with_threshold_rules(
    run, scores, known
):
    test = scores[scores.subset == "test"]
    points, labels = (values[np.isin(known[0], test.id)] for values in known[1:])
    accuracy = (test.prediction == test.failure).mean()
    best_rule_accuracy = max(
        ((col >= cutoff) == labels).mean() for col in points.T for cutoff in col
    )
    assert accuracy > max(labels.mean(), 1 - labels.mean())
    assert accuracy >= best_rule_accuracy - 0.02
    assert run.notes["accuracy"] == pytest.approx(accuracy)
    assert_rows_equal(
        run.read("report"), plain.report(test.failure, test.prediction, [0, 1])
    )


def test_importances_sum_to_one_and_rank_irrelevant_feature_last(run):
    features, importances, ranks = zip(*collect_tuples(run.read("importances")))
    assert (features[0], features[-1], ranks) == ("spp", "rop", (1, 2, 3, 4))
    assert sum(importances) == pytest.approx(1)
    assert list(importances) == sorted(importances, reverse=True)


def test_ice_curves_match_brute_force_and_average_to_partial_dependence(
    spark, run, forest, scores, known
):
    train = scores[scores.subset == "train"]
    points = known[1][np.isin(known[0], train.id)]
    curves = run.read("individual_curves").toPandas().sort_values("id")
    dependence = run.read("partial_dependence").toPandas().sort_values("grid_no")
    for axis, feature in enumerate(FEATURES):
        grid = plain.grid(points[:, axis])
        actual = get_feature_curves(curves, feature)
        expected = score_curves(spark, forest, points[::40], axis, grid)
        np.testing.assert_allclose(actual[::40], expected, atol=1e-11, rtol=0)
        original_probabilities = curves[curves.feature == feature].own_probability
        np.testing.assert_allclose(
            original_probabilities, train.probability, atol=1e-11, rtol=0
        )
        feature_dependence = dependence[dependence.feature == feature]
        np.testing.assert_allclose(feature_dependence.grid_value, grid, rtol=1e-12)
        np.testing.assert_allclose(
            feature_dependence.mean_probability, actual.mean(axis=0), rtol=1e-12
        )


def test_lookup_and_leaf_responses_match_exactly_even_at_thresholds(
    spark, forest, known, monkeypatch
):
    lookup = responses.build_response(spark, forest)
    monkeypatch.setattr(responses, "MAX_LOOKUP_CELLS", 10)
    leaf_response = responses.build_response(spark, forest)
    assert isinstance(lookup, responses.LookupResponse)
    assert isinstance(leaf_response, responses.LeafResponse)

    boundary_points = np.column_stack(
        [np.resize(thresholds, 70) for thresholds in lookup.thresholds]
    )
    points = np.concatenate([known[1][:600], boundary_points, [[-1e9] * 4, [1e9] * 4]])
    assert (lookup.probabilities(points) == leaf_response.probabilities(points)).all()
    expected = score_points(spark, forest, points)
    np.testing.assert_allclose(
        lookup.probabilities(points), expected, atol=1e-11, rtol=0
    )
    for axis, grid in enumerate(lookup.thresholds):
        assert (
            lookup.curves(points, axis, grid)
            == leaf_response.curves(points, axis, grid)
        ).all()


def test_node_table_traversal_reproduces_forest_scores(spark, forest, known):
    nodes = {
        (n.tree_no, n.node_no): n for n in extract_forest_nodes(spark, forest).collect()
    }

    def find_leaf(tree_no, point):
        node = nodes[tree_no, 0]
        while not node.is_leaf:
            goes_left = point[FEATURES.index(node.feature)] <= node.threshold
            child = nodes[tree_no, node.left_no if goes_left else node.right_no]
            assert (child.parent_no, child.depth) == (node.node_no, node.depth + 1)
            node = child
        return node

    points = known[1][:25]
    actual = [
        np.mean([find_leaf(tree, point).probability for tree in range(100)])
        for point in points
    ]
    assert actual == pytest.approx(score_points(spark, forest, points))
    assert {tree_no for tree_no, _ in nodes} == set(range(100))
    assert max(node.depth for node in nodes.values()) == 8


def test_saved_forest_reproduces_scores_and_agrees_with_knn(
    spark, data_dir, run, scores, known, output
):
    new_df = read_table(spark, data_dir, "drilling_new")
    result = (
        score_with_stored_model(new_df, run.output, output).toPandas().sort_values("id")
    )
    scored = result.dropna(subset="probability")
    assert len(scored) < len(result) == new_df.count()
    assert list(scored.probability) == list(scores[scores.is_new].probability)
    knn_predictions = plain.predict_knn(*known[1:], scored[list(FEATURES)])
    assert (scored.prediction == knn_predictions).mean() >= 0.85


def test_scores_log_records_with_all_four_features(spark, data_dir, forest):
    expected = []
    for block in plain_logs.parse_blocks(read_stored_rows(data_dir, "well_log_files")):
        names = [name.strip(" ").lower() for name in block.names]
        for record_no, _, fields in (
            block.fitting if set(FEATURES) <= set(names) else []
        ):
            point = [plain_logs.number(fields[names.index(name)]) for name in FEATURES]
            if None not in point:
                expected.append((*block.key, record_no, *point))
    probs = score_points(spark, forest, [row[3:] for row in expected])
    actual_df = model.score_log_records(
        read_table(spark, data_dir, "well_log_files"), forest
    )
    assert_rows_equal(
        actual_df,
        [(*row, p, int(p > 0.5)) for row, p in zip(expected, probs, strict=True)],
    )


def test_models_are_compared_on_same_test_set(spark, data_dir, scores):
    test = scores[scores.subset == "test"]
    metrics = {
        row.model: row for row in queries.compare_models(spark, data_dir).collect()
    }
    for row in metrics.values():
        assert row.true_pos + row.false_neg == test.failure.sum()
        assert row.true_neg + row.false_pos == row.test_rows - test.failure.sum()
        assert row.test_rows == len(test)
    assert metrics["majority"].true_pos == metrics["majority"].false_pos == 0
    assert metrics["forest"].accuracy == pytest.approx(
        (test.prediction == test.failure).mean()
    )
    assert metrics["forest"].accuracy >= metrics["logistic"].accuracy - 0.02


def test_sampled_partial_dependence_approximates_full_dataset(spark, data_dir, known):
    valid_df = model.filter_valid_records(
        read_table(spark, data_dir, "drilling_records")
    )
    sort_cols = ["feature", "grid_no"]
    estimate = (
        model.estimate_partial_dependence(valid_df, 2_000)
        .toPandas()
        .sort_values(sort_cols)
    )
    assert set(estimate.sample_rows) == {2_000}
    grids = {
        name: estimate[estimate.feature == name].grid_value.to_numpy()
        for name in FEATURES
    }
    for axis, grid in enumerate(grids.values()):
        np.testing.assert_allclose(grid, plain.grid(known[1][:, axis]), rtol=1e-3)
    response = responses.build_response(spark, model.fit_failure_model(valid_df))
    exact = (
        Explainer(response, grids)
        .partial_dependence(valid_df)
        .toPandas()
        .sort_values(sort_cols)
    )
    np.testing.assert_allclose(
        estimate.mean_probability, exact.mean_probability, atol=0.02
    )


def test_ice_curves_align_with_grid_and_match_score_at_observed_value(
    spark, small_data_dir, output
):
    records_df = read_table(spark, small_data_dir, "drilling_records")
    curves_df = model.write_individual_curves(records_df, output).where(
        "feature = 'rop'"
    )
    grid_df = get_current_run(spark, output).read("grid").where("feature = 'rop'")
    grid_no_by_value = {row.grid_value: row.grid_no for row in grid_df.collect()}
    rows = curves_df.join(records_df, "id").collect()
    assert len(rows) == model.filter_valid_records(records_df).count()
    for row in rows:
        assert row.grid_points == len(row.curve) == len(grid_no_by_value)
        assert row.curve[grid_no_by_value[row.rop] - 1] == row.own_probability


def test_logistic_ice_curves_match_brute_force(spark, small_data_dir):
    valid_df = model.filter_valid_records(
        read_table(spark, small_data_dir, "drilling_records")
    )
    points = plain.load_valid_rows(small_data_dir, "drilling_records", FEATURES, LABEL)[
        1
    ]
    classifier = fit_logistic(valid_df, FEATURES, LABEL)
    explainer = Explainer.of(classifier, valid_df, points=5)
    curves = explainer.individual_curves(valid_df, "id").toPandas()
    for axis, (feature, grid) in enumerate(explainer.grids.items()):
        expected = score_curves(spark, classifier, points, axis, grid)
        np.testing.assert_allclose(
            get_feature_curves(curves, feature), expected, atol=1e-12
        )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_forest_has_zero_importances_and_constant_scores(spark, label):
    records = [(n, 3000 + n, 50, 1000, 10.0, label) for n in range(3)]
    df = create_dataframe(spark, records, SCHEMAS["drilling_records"])
    classifier = fit_forest(df, FEATURES, LABEL)
    assert_rows_equal(
        classifier.score(df).select("probability", "prediction"),
        [(float(label), label)] * 3,
    )
    expected_importances = [
        (name, 0.0, rank) for rank, name in enumerate(sorted(FEATURES), start=1)
    ]
    assert_rows_equal(
        compute_feature_importances(spark, classifier), expected_importances
    )
    dependence_df = Explainer.of(classifier, df).partial_dependence(df)
    assert_rows_equal(dependence_df.select("mean_probability"), [(float(label),)] * 6)


def test_forest_learns_synthetic_rule_despite_duplicate_and_invalid_records(
    spark, tmp_path
):
    rng = random.Random(13)
    valid_records = [
        {"spp": spp, "rop": 50, "torque": rng.randrange(9), "mud_weight": rng.random()}
        | {"failure": int(spp >= 3200)}
        for spp in rng.choices(range(3000, 3400, 10), k=300)
    ] * 2
    invalid_fields = [
        {"spp": None},
        {"mud_weight": NAN},
        {"mud_weight": INF},
        {"failure": 9},
    ]
    records = valid_records + [
        valid_records[0] | field for field in [*invalid_fields, {"failure": None}]
    ]
    rows = [{"id": record_id, **record} for record_id, record in enumerate(records)]
    input_dir = store_table(tmp_path, "drilling_records", rows)

    importances = {
        row[0]: row[1:]
        for row in collect_tuples(queries.feature_importance(spark, input_dir))
    }
    assert importances["spp"] == (pytest.approx(1, abs=0.1), 1, 600)
    assert importances["rop"] == (0.0, 4, 600)
    for feature, _, value, probability in collect_tuples(
        queries.partial_dependence(spark, input_dir)
    ):
        expected = (
            value >= 3200
            if feature == "spp"
            else np.mean([r["failure"] for r in valid_records])
        )
        assert probability == pytest.approx(float(expected), abs=0.15)


def test_report_matches_workflow_holdout_scores(spark, data_dir, scores):
    test = scores[scores.subset == "test"]
    expected = plain.report(test.failure, test.prediction, [0, 1])
    assert_rows_equal(queries.evaluate_on_test_set(spark, data_dir), expected)


def test_forest_is_independent_of_file_layout_and_holdout_labels(
    spark, small_data_dir, tmp_path
):
    def get_holdout_scores(input_dir):
        scored_df = model.score_holdout(
            read_table(spark, input_dir, "drilling_records")
        )
        return dict(collect_tuples(scored_df.select("id", "probability")))

    expected = get_holdout_scores(small_data_dir)
    flipped_rows = [
        row | {LABEL: 1 - row[LABEL]} if row["id"] in expected else row
        for row in reversed(read_stored_rows(small_data_dir, "drilling_records"))
    ]
    assert (
        get_holdout_scores(store_table(tmp_path, "drilling_records", flipped_rows, 8))
        == expected
    )


def test_stored_and_what_if_scores_match_forest_fit_on_all_records(
    spark, small_data_dir
):
    classifier = model.fit_failure_model(
        read_table(spark, small_data_dir, "drilling_records")
    )
    expected = classifier.score(read_table(spark, small_data_dir, "drilling_new"))
    assert_rows_equal(
        queries.get_stored_model_scores(spark, small_data_dir), collect_tuples(expected)
    )
    cases = list(zip(*queries.WHAT_IF_CASES.values(), strict=True))
    scored_cases = enumerate(
        zip(cases, score_points(spark, classifier, cases), strict=True), start=1
    )
    expected = [
        (case_no, *case, prob, int(prob > 0.5))
        for case_no, (case, prob) in scored_cases
    ]
    assert_rows_equal(queries.score_what_if_cases(spark, small_data_dir), expected)


def test_tuning_selects_first_forest_with_highest_accuracy(
    spark, small_data_dir, output
):
    best = ForestSettings(("torque", "spp"), trees=7, max_depth=3)
    records_df = read_table(spark, small_data_dir, "drilling_records")
    run = tune_forest(
        records_df, output, [ForestSettings(("rop",), 3, 2), best, best], test_share=0.5
    )
    scores = run.read("scores").toPandas()
    assert (scores.groupby("id").subset.nunique() == 1).all()
    assert set(scores[scores.is_best].setting_no) == {2}
    for setting in run.read("settings").collect():
        test = scores[
            (scores.setting_no == setting.setting_no) & (scores.subset == "test")
        ]
        assert len(test) == math.ceil(len(scores) / 3 / 2)
        assert set(test.accuracy) == {setting.accuracy}
        assert setting.accuracy == (test.prediction == test.failure).mean()
    classifier = load_classifier(spark, output)
    assert (classifier.features, classifier.model.getNumTrees) == (best.features, 7)
    assert run.notes["settings"]["max_depth"] == 3


def test_drift_matches_sql_with_ties_missing_values_and_empty_table(spark, tmp_path):
    rng = random.Random(14)

    def make_records(count, shift):
        return [
            {
                "spp": rng.randrange(40) + shift,
                "rop": 50,
                "torque": rng.choice([1, 2, None]),
            }
            | {"mud_weight": rng.choice([NAN, INF, -0.0, 0.0, rng.gauss(0, 1 + shift)])}
            | {"failure": rng.choice([0, 1, 1, 9, None])}
            for _ in range(count)
        ]

    store_table(tmp_path, "drilling_records", make_records(900, 0))
    store_table(tmp_path, "drilling_new", make_records(400, 5))
    store_table(tmp_path, "sensor_readings", [])
    store_table(
        tmp_path,
        "sensor_new",
        [{"temperature": 1.0, "pressure": 2.0}, {"pressure": 2.0}],
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_matches_sql(spark, queries.input_drift, tmp_path)


def make_synthetic_records(spark, count):
    feature_exprs = [
        f"id % {modulus} AS {name}" for modulus, name in zip((7, 11, 13, 17), FEATURES)
    ]
    return spark.range(count).selectExpr(
        "id", *feature_exprs, f"pmod(hash(id), 2) AS {LABEL}"
    )


@pytest.mark.parametrize("count", [10_000, 60_000])
def test_training_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, count
):
    sizes = []

    def record_partition_sizes(_, df):
        sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(classifiers, "FOREST_PARTITION_ROWS", 1_000)
    monkeypatch.setattr(
        classifiers.RandomForestClassifier, "fit", record_partition_sizes
    )
    model.fit_failure_model(make_synthetic_records(spark, count))
    assert sum(sizes) == count
    assert max(sizes) < 1_150
