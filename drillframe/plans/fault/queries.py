"""Queries on the labelled and new sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from drillframe.operators.dependence import Explainer
from drillframe.operators.features import CLASSES, assemble_features
from drillframe.operators.metrics import classification_report
from drillframe.operators.splits import DEFAULT_SEED
from drillframe.plans.fault import model
from drillframe.plans.scoring import score_with_stored_model
from drillframe.sources.inline import InlineData
from drillframe.sources.storage import new_scratch_path
from drillframe.sources.tables import read_table

# Operating points as (id, temperature, pressure), in ascending order of temperature.
WHAT_IF_CASES = ((1, 78.5, 104.0), (2, 88.0, 106.5), (3, 93.5, 109.0), (4, 98.0, 117.0))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each reading's feature vector, or report which feature is invalid."""
    assembled_df = assemble_features(_read_readings(spark, data_dir), model.FEATURES)
    return assembled_df.select("id", "features", "bad_feature", model.LABEL)


def reading_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the readings into about 70% for training and 30% for testing."""
    return model.split_readings(_read_readings(spark, data_dir), seed)


def get_workflow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on about 70% of the labelled readings, then score the train, test and new readings."""
    new_df = read_table(spark, data_dir, "sensor_new")
    output_dir = new_scratch_path(spark, "fault-workflow")
    return model.run_fault_workflow(
        _read_readings(spark, data_dir), new_df, output_dir
    ).read("scores")


def coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all labelled readings and report its coefficients and log loss."""
    return model.build_coefficient_table(_read_readings(spark, data_dir))


def evaluate_on_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and per-class precision, recall and F1 on the test set."""
    scored_df = model.score_test_set(_read_readings(spark, data_dir))
    return classification_report(scored_df, model.LABEL, CLASSES)


def get_stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then reload it and score the new readings."""
    scratch_dir = new_scratch_path(spark, "fault")
    model.train_fault_model(_read_readings(spark, data_dir), f"{scratch_dir}/model")
    new_df = read_table(spark, data_dir, "sensor_new")
    return score_with_stored_model(
        new_df, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    )


def score_what_if_cases(
    spark: SparkSession, data_dir: str, cases: InlineData = WHAT_IF_CASES
) -> DataFrame:
    """Score what-if cases with a model trained on the full table."""
    return model.score_cases(_read_readings(spark, data_dir), cases)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of fault probability on temperature and on pressure."""
    valid_df = model.filter_valid_readings(_read_readings(spark, data_dir))
    explainer = Explainer.of(model.fit_fault_model(valid_df), valid_df)
    return explainer.partial_dependence(valid_df).drop("row_count")


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")
