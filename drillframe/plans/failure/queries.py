"""Queries on labelled and new drilling records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from drillframe.operators.counting import count_rows
from drillframe.operators.dependence import Explainer
from drillframe.operators.drift import compute_feature_drift
from drillframe.operators.features import CLASSES
from drillframe.operators.forest import (
    compute_feature_importances,
    extract_forest_nodes,
)
from drillframe.operators.metrics import classification_report, confusion_counts
from drillframe.plans.failure import model
from drillframe.plans.failure.tuning import tune_forest
from drillframe.plans.fault import model as fault
from drillframe.plans.scoring import score_with_stored_model
from drillframe.plans.welllogs.blocks import read_xml_table
from drillframe.sources.storage import new_scratch_path
from drillframe.sources.tables import read_table

# Typical, high-load and intermediate operating points.
WHAT_IF_CASES = {
    "spp": (3100, 3200, 3150),
    "rop": (52, 48, 50),
    "torque": (1050, 1120, 1085),
    "mud_weight": (10.4, 11.2, 10.9),
}


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of the valid training records."""
    return model.filter_valid_records(_read_records(spark, data_dir)).select(
        *model.FEATURES, model.LABEL
    )


def record_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split with exactly 30% of the records held out for testing."""
    return model.split_records(_read_records(spark, data_dir))


def keyless_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exact and Bernoulli splits to the records without their IDs, keeping duplicates."""
    return model.split_without_ids(_read_records(spark, data_dir).drop("id"))


def tuning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the records with four forest configurations and flag the best on the holdout set."""
    return tune_forest(
        _read_records(spark, data_dir), new_scratch_path(spark, "tuning")
    ).read("scores")


def score_what_if_cases(
    spark: SparkSession, data_dir: str, cases: Mapping[str, Sequence] = WHAT_IF_CASES
) -> DataFrame:
    """Score what-if drilling cases with the forest trained on the whole table."""
    return model.score_cases(_read_records(spark, data_dir), cases)


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between training and new data for the fault and failure models."""
    sensor_dfs = (
        read_table(spark, data_dir, name) for name in ("sensor_readings", "sensor_new")
    )
    drilling_dfs = _read_records(spark, data_dir), read_table(
        spark, data_dir, "drilling_new"
    )
    return compute_feature_drift(*sensor_dfs, fault.FEATURES, fault.LABEL).union(
        compute_feature_drift(*drilling_dfs, model.FEATURES, model.LABEL)
    )


def get_workflow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and explain the forest, and return scores for labelled and new records."""
    new_df = read_table(spark, data_dir, "drilling_new")
    output = new_scratch_path(spark, "failure-workflow")
    return model.run_failure_workflow(
        _read_records(spark, data_dir), new_df, output
    ).read("scores")


def describe_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on all valid records and list its splits and leaves for inspection."""
    return extract_forest_nodes(
        spark, model.fit_failure_model(_read_records(spark, data_dir))
    )


def get_stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then reload it and score the new records."""
    scratch_dir = new_scratch_path(spark, "failure")
    model.train_failure_model(_read_records(spark, data_dir), f"{scratch_dir}/model")
    new_df = read_table(spark, data_dir, "drilling_new")
    return score_with_stored_model(
        new_df, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    )


def evaluate_on_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forest's accuracy, precision, recall and F1 on the test set."""
    scored_df = model.score_holdout(_read_records(spark, data_dir))
    return classification_report(scored_df, model.LABEL, CLASSES)


def pressure_alarm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standpipe pressure alarm's classification report, including invalid labels."""
    return classification_report(
        model.predict_pressure_baseline(_read_records(spark, data_dir)), model.LABEL
    )


def pressure_alarm_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pressure alarm's confusion matrix counts on the valid records."""
    predictions = model.predict_pressure_baseline(
        model.filter_valid_records(_read_records(spark, data_dir))
    )
    return confusion_counts(predictions, model.LABEL)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest, logistic regression and majority-class models on the same test set."""
    return model.compare_models(_read_records(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four drilling features by their importance in the forest."""
    valid_df = model.filter_valid_records(_read_records(spark, data_dir))
    importances = compute_feature_importances(spark, model.fit_failure_model(valid_df))
    return importances.withColumn(
        "rows_used", count_rows(valid_df, "rows_used").scalar()
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of failure probability on each drilling feature."""
    valid_df = model.filter_valid_records(_read_records(spark, data_dir))
    explainer = Explainer.of(model.fit_failure_model(valid_df), valid_df)
    return explainer.partial_dependence(valid_df).drop("row_count")


def estimated_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partial dependence from a random sample and approximate percentiles."""
    return model.estimate_partial_dependence(_read_records(spark, data_dir))


def individual_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual conditional expectation (ICE) curve for each record and feature."""
    return model.write_individual_curves(
        _read_records(spark, data_dir), new_scratch_path(spark, "curves")
    )


def log_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw XML logs and score their drilling records."""
    forest = model.fit_failure_model(_read_records(spark, data_dir))
    return model.score_log_records(read_xml_table(spark, data_dir), forest)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drilling_records")
