"""Train, save and apply binary classifiers with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.operators.features import CLASSES, feature_array, first_invalid_column
from drillframe.operators.newton import FeatureRange, maximize_likelihood
from drillframe.operators.splits import DEFAULT_SEED
from drillframe.sources.runs import Run, get_current_run

DECISION_THRESHOLD = 0.5
MIN_FOREST_PARTITIONS = 8
FOREST_PARTITION_ROWS = 250_000

_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (LogisticRegressionModel, RandomForestClassificationModel)
}
# Declaring both classes saves MLlib a pass and keeps class 1 even if no row has that label.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
_FEATURES_COLUMN = "_model_input"
_PROBABILITY_COLUMN = "_model_output"
# Internal names prevent collisions between MLlib's columns and the input columns.
_COLUMN_PARAMS = {
    "featuresCol": _FEATURES_COLUMN,
    "probabilityCol": _PROBABILITY_COLUMN,
    "rawPredictionCol": "_model_margin",
    "predictionCol": "_model_class",
}


class TrainingDataError(ValueError):
    """Raised when the training data cannot produce a meaningful model."""


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its feature order, which keeps training and scoring consistent."""

    features: tuple[str, ...]
    model: LogisticRegressionModel | RandomForestClassificationModel
    stored_at: str | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the class 1 ``probability`` and the ``prediction`` to a batch or streaming DataFrame.

        Both are null for rows with a null, NaN or infinite feature.
        """
        is_valid = first_invalid_column(self.features).isNull()
        placeholder = F.lit([0.0] * len(self.features))
        values = F.when(is_valid, feature_array(self.features)).otherwise(placeholder)
        scored_df = self.model.transform(
            df.withColumn(_FEATURES_COLUMN, array_to_vector(values))
        )
        probability = F.when(is_valid, vector_to_array(F.col(_PROBABILITY_COLUMN))[1])
        return (
            scored_df.withColumn("probability", probability)
            .withColumn(
                "prediction", (F.col("probability") > DECISION_THRESHOLD).cast("int")
            )
            .drop(*_COLUMN_PARAMS.values())
        )

    def save(self, run: Run) -> "Classifier":
        """Save the model and its feature order to a run, for loading with ``load_classifier``."""
        self.model.save(run.path("model"))
        run.notes.update(model_type=type(self.model).__name__, features=self.features)
        return replace(self, stored_at=run.path("model"))


def load_classifier(spark: SparkSession, output: str) -> Classifier:
    """Load the model saved by the current run of a training job."""
    run = get_current_run(spark, output)
    model = _MODEL_TYPES[run.notes["model_type"]].load(run.path("model"))
    return Classifier(tuple(run.notes["features"]), model, run.path("model"))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, max_iterations: int = 100
) -> Classifier:
    """Fit an unregularized logistic regression with an intercept. Expects valid rows.

    MLlib's solution is checked against the gradient over all rows and refined if it has not
    converged. If a feature has extreme outliers, which MLlib cannot scale, the optimization starts
    from zero instead.
    """
    min_label, max_label, *quantiles = df.agg(
        F.min(label), F.max(label), *map(FeatureRange.aggregate, features)
    ).first()
    if min_label is None:
        raise _no_training_rows_error(label)
    if min_label == max_label:
        raise TrainingDataError(
            "cannot fit a logistic regression on only one class: "
            f"{label} is {min_label} in every training row"
        )
    ranges = list(map(FeatureRange.of, features, quantiles))
    initial_coefficients = np.zeros(len(features) + 1)
    if not any(stats.has_far_values for stats in ranges):
        estimator = LogisticRegression(
            **_COLUMN_PARAMS, maxIter=max_iterations, tol=1e-10
        )
        model = estimator.fit(_prepare_training_data(df, features, label))
        initial_coefficients = np.append(model.intercept, model.coefficients.toArray())
    coefficients = maximize_likelihood(
        df, ranges, label, initial_coefficients, max_iterations
    )
    if coefficients is None:
        raise TrainingDataError(
            f"the fit of {label} found no optimum in {max_iterations} steps"
        )
    return Classifier(
        tuple(features), _build_logistic_model(df.sparkSession, coefficients)
    )


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 100,
    max_depth: int = 8,
    max_bins: int = 64,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> Classifier:
    """Fit a random forest with bootstrap sampling and Gini impurity. Expects valid rows.

    Each split considers sqrt(p) of the p features, with thresholds taken from ``max_bins``
    quantiles per feature. Each tree level requires one pass over the data.

    MLlib draws bootstrap samples per partition, so the input is always hash-partitioned by ``key``,
    or by the features and label if no key is given. There is one partition per
    ``FOREST_PARTITION_ROWS`` rows, with a minimum of ``MIN_FOREST_PARTITIONS``. The same data and
    seed therefore produce the same forest regardless of file layout or cluster configuration.
    """
    estimator = RandomForestClassifier(
        **_COLUMN_PARAMS,
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        cacheNodeIds=True,
        seed=seed,
    )
    if not (row_count := df.count()):
        raise _no_training_rows_error(label)
    num_partitions = max(
        MIN_FOREST_PARTITIONS, math.ceil(row_count / FOREST_PARTITION_ROWS)
    )
    partitioned_df = df.repartition(
        num_partitions, *([key] if key else [*features, label])
    )
    # Sorting ensures a retried task draws the same bootstrap sample. It also groups similar rows,
    # which follow the same paths through the trees, reducing training time by about 20%.
    sorted_df = partitioned_df.select(*features, label).sortWithinPartitions(
        *features, label
    )
    return Classifier(
        tuple(features),
        estimator.fit(_prepare_training_data(sorted_df, features, label)),
    )


def majority_class(df: DataFrame, label: str) -> int:
    """Return the most frequent class, or 0 on a tie. Expects valid rows."""
    positive_count, row_count = df.agg(
        F.count_if(F.col(label) == 1), F.count("*")
    ).first()
    return int(2 * positive_count > row_count)


def _no_training_rows_error(label: str) -> TrainingDataError:
    return TrainingDataError(f"there are no usable rows to learn {label} from")


def _build_logistic_model(
    spark: SparkSession, coefficients: np.ndarray
) -> LogisticRegressionModel:
    """Build an MLlib model from coefficients (intercept first) for saving and scoring."""
    intercept, *weights = coefficients.tolist()
    ml = spark._jvm.org.apache.spark.ml
    vector = spark._jvm.org.apache.spark.mllib.linalg.Vectors.parse(str(weights)).asML()
    java_model = ml.classification.LogisticRegressionModel(
        "logistic", vector, intercept
    )
    return (
        LogisticRegressionModel(java_model)._resetUid("logistic")._set(**_COLUMN_PARAMS)
    )


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    return df.select(
        array_to_vector(feature_array(features)).alias(_FEATURES_COLUMN),
        F.col(label).cast("double").alias("label", metadata=_LABEL_METADATA),
    )
