"""Train, evaluate and apply the logistic regression fault model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.execution import run_concurrently
from drillframe.operators.classifiers import Classifier, fit_logistic
from drillframe.operators.features import CLASSES, filter_valid_rows
from drillframe.operators.metrics import classification_report
from drillframe.operators.splits import DEFAULT_SEED, TEST, TRAIN, random_split, subset
from drillframe.plans.holdout import log_invalid_row_counts, score_split_and_new
from drillframe.sources.inline import InlineData, create_dataframe
from drillframe.sources.runs import Run, new_run

FEATURES = ("temperature", "pressure")
LABEL = "fault"
TEST_FRACTION = 0.3


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings with finite features and a label of 0 or 1."""
    return filter_valid_rows(readings, FEATURES, LABEL)


def split_readings(readings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split readings into train and test sets, assigning each to test with 30% probability."""
    return random_split(readings, "id", TEST_FRACTION, seed)


def fit_fault_model(readings: DataFrame) -> Classifier:
    """Fit the model on the valid readings, raising an error if they contain only one class."""
    return fit_logistic(filter_valid_readings(readings), FEATURES, LABEL)


def train_fault_model(readings: DataFrame, output: str) -> Classifier:
    """Fit the model on all valid readings and save it for downstream scoring jobs."""
    with new_run(readings.sparkSession, output) as run:
        return fit_fault_model(readings).save(run)


def score_test_set(readings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on the training set and score the test set."""
    split_df = split_readings(filter_valid_readings(readings), seed)
    return fit_fault_model(subset(split_df, TRAIN)).score(subset(split_df, TEST))


def run_fault_workflow(
    labelled_df: DataFrame, new_df: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> Run:
    """Train on about 70% of the labelled readings, then score the train, test and new readings.

    The run contains the ``model``, the ``scores`` for all valid rows and the test set ``report``.
    Invalid row counts are recorded in the run notes.
    """
    with new_run(labelled_df.sparkSession, output) as run:
        split_df = split_readings(filter_valid_readings(labelled_df), seed)
        classifier, _ = run_concurrently(
            run.spark,
            lambda: fit_fault_model(subset(split_df, TRAIN)),
            lambda: log_invalid_row_counts(run, labelled_df, new_df, FEATURES, LABEL),
        )

        def score_and_evaluate() -> None:
            scores = run.write(
                "scores", score_split_and_new(classifier, split_df, new_df)
            )
            run.write(
                "report", classification_report(subset(scores, TEST), LABEL, CLASSES)
            )

        run_concurrently(run.spark, score_and_evaluate, lambda: classifier.save(run))
    return run


def build_coefficient_table(readings: DataFrame) -> DataFrame:
    """Fit on all valid readings and return the log-odds coefficients and mean log loss."""
    model = fit_fault_model(readings).model
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True))
    margin = sum(
        (F.col(name) * weight for name, weight in weights.items()),
        F.lit(model.intercept),
    )
    # Numerically stable form of log(1 + exp(margin)) that avoids overflow on outliers.
    softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    fit_metrics = filter_valid_readings(readings).agg(
        F.count("*").alias("rows_used"),
        F.avg(softplus - F.col(LABEL) * margin).alias("log_loss"),
    )
    coefficient_map = F.map_from_arrays(
        F.lit(["intercept", *weights]), F.lit([model.intercept, *weights.values()])
    )
    return fit_metrics.select(
        F.explode(coefficient_map).alias("term", "coefficient"), "*"
    )


def score_cases(readings: DataFrame, cases: InlineData) -> DataFrame:
    """Score what-if cases, given as ``(id, temperature, pressure)`` rows or as named columns."""
    schema = "id bigint, temperature double, pressure double"
    return fit_fault_model(readings).score(
        create_dataframe(readings.sparkSession, cases, schema)
    )
