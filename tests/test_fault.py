"""Test the logistic regression fault model against a NumPy reference fit using Newton's method."""

import numpy as np
import pytest

from drillframe.operators.classifiers import TrainingDataError, fit_logistic
from drillframe.operators.features import (
    assemble_features,
    count_invalid_rows,
    filter_valid_rows,
)
from drillframe.operators.metrics import classification_report
from drillframe.plans.fault import model, queries
from drillframe.plans.fault.model import FEATURES, LABEL
from drillframe.plans.scoring import score_with_stored_model
from drillframe.sources.inline import create_dataframe
from drillframe.sources.tables import SCHEMAS, read_table
from tests import plain_models as plain
from tests.helpers import INF, NAN, assert_rows_equal, read_stored_rows, collect_tuples

EDGE_CASE_READINGS = [
    (1, 0.0, 0.0, 0),
    (2, 80.0, 100.0, 1),
    (3, NAN, None, 1),
    (4, 80.0, -INF, 0),
    (5, 80.0, 100.0, 9),
    (6, 80.0, 100.0, None),
]


def readings(spark, rows):
    return create_dataframe(spark, rows, SCHEMAS["sensor_readings"])


@pytest.fixture(scope="module")
def known(data_dir):
    return plain.load_valid_rows(data_dir, "sensor_readings", FEATURES, LABEL)


@pytest.fixture(scope="module")
def best_fit(known):
    return plain.fit_logistic_regression(*known[1:])


def test_features_are_assembled_in_given_order(spark):
    assembled_df = assemble_features(
        readings(spark, EDGE_CASE_READINGS[:4]), ["pressure", "temperature"]
    )
    expected = [
        (1, [0.0, 0.0], None),
        (2, [100.0, 80.0], None),
        (3, None, "pressure"),
        (4, None, "pressure"),
    ]
    assert_rows_equal(assembled_df.select("id", "features", "bad_feature"), expected)


def test_strict_assembly_raises_on_invalid_feature(spark):
    assert (
        assemble_features(
            readings(spark, EDGE_CASE_READINGS[:2]), FEATURES, strict=True
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="NaN or infinite: temperature"):
        assemble_features(
            readings(spark, EDGE_CASE_READINGS[:3]), FEATURES, strict=True
        ).count()


def test_every_row_is_valid_or_counted_as_invalid(spark):
    df = readings(spark, EDGE_CASE_READINGS)
    assert_rows_equal(filter_valid_rows(df, FEATURES, LABEL), EDGE_CASE_READINGS[:2])
    invalid_counts_df = count_invalid_rows(df, FEATURES, LABEL)
    assert_rows_equal(
        invalid_counts_df, [("temperature", 1), ("pressure", 1), ("fault", 2)]
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        (EDGE_CASE_READINGS[:1], "fault is 0 in every training row"),
        (EDGE_CASE_READINGS[1:], "fault is 1 in every training row"),
        (EDGE_CASE_READINGS[2:], "no usable rows"),
    ],
)
def test_training_requires_both_classes(spark, rows, message):
    with pytest.raises(TrainingDataError, match=message):
        model.fit_fault_model(readings(spark, rows))


def test_report_includes_unpredicted_predicted_only_and_absent_classes(spark):
    labels = [0, 0, 0, 9, -1]
    predictions = [0, 0, 1, 0, 1]
    scored_df = create_dataframe(
        spark, zip(labels, predictions, strict=True), "y bigint, prediction int"
    )
    report_df = classification_report(scored_df, "y", classes=[5])
    assert_rows_equal(report_df, plain.report(labels, predictions, [-1, 0, 1, 5, 9]))


def test_coefficients_maximize_likelihood(spark, data_dir, known, best_fit):
    _, points, labels = known
    probs = plain.logistic_probability(best_fit, points)
    margins = best_fit[0] + points @ best_fit[1:]
    loss = np.mean(np.logaddexp(0, margins) - labels * margins)
    terms, coefficients, row_counts, losses = zip(
        *collect_tuples(queries.coefficients(spark, data_dir))
    )
    assert terms == ("intercept", *FEATURES)
    assert coefficients == pytest.approx(best_fit, rel=1e-6)
    assert row_counts == (len(probs),) * 3
    assert losses == pytest.approx([loss] * 3, rel=1e-10)


def test_workflow_fits_on_training_set_only(spark, data_dir, known, output):
    labelled_df, new_df = (
        read_table(spark, data_dir, n) for n in ("sensor_readings", "sensor_new")
    )
    run = model.run_fault_workflow(labelled_df, new_df, output)
    scores = run.read("scores").toPandas()
    train, test, unlabelled = (
        scores[scores.subset == name] for name in ("train", "test", "new")
    )

    assert sorted([*train.id, *test.id]) == list(known[0])
    assert sorted(unlabelled.id) == list(
        plain.load_valid_rows(data_dir, "sensor_new", FEATURES)[0]
    )
    assert (scores.is_new == scores.fault.isna()).all()
    assert len(train) / len(known[0]) == pytest.approx(0.7, abs=0.03)
    reference_fit = plain.fit_logistic_regression(
        train[list(FEATURES)].to_numpy(), train.fault.to_numpy()
    )
    expected = plain.logistic_probability(reference_fit, scores[list(FEATURES)])
    assert scores.probability.to_numpy() == pytest.approx(expected, abs=1e-6)
    assert (scores.prediction == (scores.probability > 0.5)).all()

    invalid_counts = {
        name: sum(counts.values()) for name, counts in run.notes["set_aside"].items()
    }
    assert invalid_counts["labelled"] == labelled_df.count() - len(known[0])
    assert invalid_counts["new"] == new_df.count() - len(unlabelled)
    expected_report = plain.report(test.fault, test.prediction, [0, 1])
    assert_rows_equal(run.read("report"), expected_report)
    assert_rows_equal(queries.evaluate_on_test_set(spark, data_dir), expected_report)


def test_saved_model_scores_valid_rows_and_returns_null_for_invalid(
    spark, data_dir, best_fit
):
    scores = queries.get_stored_model_scores(spark, data_dir).toPandas()
    assert len(scores) == len(read_stored_rows(data_dir, "sensor_new"))
    is_finite = np.isfinite(scores[list(FEATURES)]).all(axis=1)
    expected = plain.logistic_probability(best_fit, scores[is_finite][list(FEATURES)])
    assert scores[is_finite].probability.to_numpy() == pytest.approx(expected, abs=1e-6)
    assert not is_finite.all()
    assert scores[~is_finite][["probability", "prediction"]].isna().all(axis=None)


def test_saved_model_preserves_feature_order_and_scores(
    spark, small_data_dir, tmp_path, output
):
    model_dir = str(tmp_path / "model")
    classifier = model.train_fault_model(
        read_table(spark, small_data_dir, "sensor_readings"), model_dir
    )
    reordered_df = read_table(spark, small_data_dir, "sensor_new").select(
        *reversed(FEATURES), "id"
    )
    actual_df = score_with_stored_model(reordered_df, model_dir, output).select(
        "id", "probability"
    )
    assert dict(collect_tuples(actual_df)) == dict(
        collect_tuples(classifier.score(reordered_df).select("id", "probability"))
    )


def test_what_if_cases_accept_rows_or_named_columns(spark, data_dir, best_fit):
    scored_rows = collect_tuples(queries.score_what_if_cases(spark, data_dir))
    assert [row[:3] for row in scored_rows] == list(queries.WHAT_IF_CASES)
    expected = plain.logistic_probability(best_fit, [row[1:3] for row in scored_rows])
    assert [row[3] for row in scored_rows] == pytest.approx(expected, abs=1e-6)
    columns = dict(zip(["id", *FEATURES], zip(*queries.WHAT_IF_CASES)))
    assert_rows_equal(
        queries.score_what_if_cases(spark, data_dir, columns), scored_rows
    )


def test_partial_dependence_averages_over_all_rows(spark, data_dir, known, best_fit):
    points = known[1]
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.partial_dependence(spark, data_dir))
    }
    assert len(actual) == 200
    for axis, feature in enumerate(FEATURES):
        for grid_no, value in enumerate(plain.grid(points[:, axis]), start=1):
            probs = plain.logistic_probability(
                best_fit, plain.with_feature(points, axis, value)
            )
            assert actual[feature, grid_no] == pytest.approx(
                (value, probs.mean()), abs=1e-7
            )


def fit_and_predict_probabilities(spark, data_dir, extra_rows, points):
    train_df = read_table(spark, data_dir, "sensor_readings").union(
        readings(spark, extra_rows)
    )
    lr_model = model.fit_fault_model(train_df).model
    return plain.logistic_probability(
        np.append(lr_model.intercept, lr_model.coefficients), points
    )


@pytest.mark.parametrize("huge", [1e15, 3.4e38, 1e300])
def test_outlier_consistent_with_trend_does_not_change_fit(
    spark, data_dir, known, best_fit, huge
):
    actual = fit_and_predict_probabilities(
        spark, data_dir, [(-1, huge, 107.0, 1)], known[1]
    )
    np.testing.assert_allclose(
        actual, plain.logistic_probability(best_fit, known[1]), atol=1e-4
    )


def test_outlier_contradicting_trend_suppresses_only_its_feature(
    spark, data_dir, known
):
    _, points, labels = known
    consistent_row = (-1, 1e15, 107.0, 1)
    contradicting_row = (-2, 86.0, 3.4e38, 0)
    actual = fit_and_predict_probabilities(
        spark, data_dir, [consistent_row, contradicting_row], points
    )
    temperature_only_fit = plain.fit_logistic_regression(points[:, :1], labels)
    expected = plain.logistic_probability(temperature_only_fit, points[:, :1])
    np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_fit_raises_if_not_converged_within_max_iterations(spark, data_dir):
    valid_df = model.filter_valid_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    with pytest.raises(TrainingDataError, match="no optimum in 1 steps"):
        fit_logistic(valid_df, FEATURES, LABEL, max_iterations=1)
