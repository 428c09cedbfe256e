"""Train, evaluate, explain and apply the random forest failure model."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.execution import cached, run_concurrently, spread
from drillframe.operators.classifiers import (
    Classifier,
    fit_forest,
    fit_logistic,
    majority_class,
)
from drillframe.operators.dependence import Explainer, build_feature_grids
from drillframe.operators.features import CLASSES, filter_valid_rows
from drillframe.operators.forest import compute_feature_importances
from drillframe.operators.metrics import classification_report, confusion_counts
from drillframe.operators.responses import build_response
from drillframe.operators.splits import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    exact_split,
    random_split,
    sample_exactly,
    subset,
    with_row_keys,
)
from drillframe.plans.holdout import log_invalid_row_counts, score_split_and_new
from drillframe.plans.welllogs.blocks import RECORD_KEY, parse_xml_blocks
from drillframe.plans.welllogs.values import build_wide_values
from drillframe.sources.inline import create_dataframe
from drillframe.sources.runs import Run, new_run
from drillframe.sources.storage import materialize

FEATURES = ("spp", "rop", "torque", "mud_weight")
LABEL = "failure"
TEST_FRACTION = 0.3
SPP_ALARM_THRESHOLD = 3200
DEPENDENCE_SAMPLE_SIZE = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForestSettings:
    """Feature selection and hyperparameters for the random forest."""

    features: Sequence[str] = FEATURES
    trees: int = 100
    max_depth: int = 8
    max_bins: int = 64

    def __post_init__(self) -> None:
        if not self.features or not set(self.features) <= set(FEATURES):
            raise ValueError(
                f"choose the features from {FEATURES}, not {self.features}"
            )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep the records with finite features and a label of 0 or 1."""
    return filter_valid_rows(records, FEATURES, LABEL)


def split_records(
    records: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Hold out exactly ``test_fraction`` of the records, rounded up, for testing."""
    return exact_split(records, "id", test_fraction, seed)


def split_without_ids(
    records: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an exact (``exact_subset``) and a Bernoulli (``chance_subset``) split to a keyless table.

    Duplicate records are assigned individually, and the result is reproducible regardless of
    storage layout.
    """
    keyed_df = materialize(with_row_keys(records, "row_key"))
    exact_df = exact_split(keyed_df, "row_key", test_fraction, seed)
    exact_df = exact_df.withColumnRenamed("subset", "exact_subset")
    split_df = random_split(exact_df, "row_key", test_fraction, seed)
    return split_df.withColumnRenamed("subset", "chance_subset").drop("row_key")


def fit_failure_model(
    records: DataFrame,
    seed: int = DEFAULT_SEED,
    settings: ForestSettings = ForestSettings(),
) -> Classifier:
    """Fit the random forest on the valid records."""
    key = "id" if "id" in records.columns else None
    return fit_forest(
        filter_valid_records(records),
        label=LABEL,
        seed=seed,
        key=key,
        **asdict(settings),
    )


def train_failure_model(
    records: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
    settings: ForestSettings = ForestSettings(),
) -> Classifier:
    """Fit the random forest on all valid records and save it for later scoring jobs."""
    with new_run(records.sparkSession, output) as run:
        run.notes["settings"] = asdict(settings)
        return fit_failure_model(records, seed, settings).save(run)


def score_cases(records: DataFrame, cases: Mapping[str, Sequence]) -> DataFrame:
    """Score what-if cases, given as a mapping of feature name to values, numbering them from 1."""
    numbered_cases = {"case_no": range(1, len(cases[FEATURES[0]]) + 1), **cases}
    schema = "case_no int, spp bigint, rop bigint, torque bigint, mud_weight double"
    return fit_failure_model(records).score(
        create_dataframe(records.sparkSession, numbered_cases, schema)
    )


def score_holdout(records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on the training set and score the test set."""
    split_df = split_records(filter_valid_records(records), seed)
    return fit_failure_model(subset(split_df, TRAIN), seed).score(
        spread(subset(split_df, TEST))
    )


def run_failure_workflow(
    labelled_df: DataFrame,
    new_df: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
    settings: ForestSettings = ForestSettings(),
    test_fraction: float = TEST_FRACTION,
) -> Run:
    """Split the labelled records, train, evaluate and explain the model, and score new records.

    The run contains the ``model``, the ``scores`` of all valid rows, the test set ``report``, the
    ``importances``, and the training set's ``partial_dependence`` (with its grid) and
    ``individual_curves``. The run notes record the accuracy and the invalid row counts.
    """
    spark = labelled_df.sparkSession
    with cached(labelled_df.select("id", *FEATURES, LABEL)) as labelled_df, new_run(
        spark, output
    ) as run:
        run.notes["settings"] = asdict(settings)
        split_df = split_records(filter_valid_records(labelled_df), seed, test_fraction)
        train_df = subset(split_df, TRAIN)
        forest, grids, _ = run_concurrently(
            spark,
            lambda: fit_failure_model(train_df, seed, settings),
            lambda: build_feature_grids(train_df, settings.features),
            lambda: log_invalid_row_counts(run, labelled_df, new_df, FEATURES, LABEL),
        )
        scored_df = score_split_and_new(forest, split_df, new_df).drop(*FEATURES)

        def evaluate() -> None:
            test_df = subset(run.write("scores", scored_df), TEST)
            report = run.write("report", classification_report(test_df, LABEL, CLASSES))
            run.notes["accuracy"] = report.first().accuracy
            log.info("test accuracy: %.4f", run.notes["accuracy"])
            run.write(
                "importances", compute_feature_importances(spark, forest).coalesce(1)
            )

        def save_and_explain() -> None:
            response = build_response(spark, forest.save(run))
            Explainer(response, grids).write_explanation(run, train_df, "id")

        run_concurrently(spark, evaluate, save_and_explain)
    return run


def write_individual_curves(records: DataFrame, output: str) -> DataFrame:
    """Fit on all valid records and write their ICE curves (``individual_curves``) and ``grid``."""
    valid_df = filter_valid_records(records)
    explainer = Explainer.of(fit_failure_model(valid_df), valid_df)
    with new_run(records.sparkSession, output) as run:
        run.write("grid", explainer.grid_table(records.sparkSession).coalesce(1))
        return run.write(
            "individual_curves", explainer.individual_curves(valid_df, "id")
        )


def estimate_partial_dependence(
    records: DataFrame, sample_size: int = DEPENDENCE_SAMPLE_SIZE
) -> DataFrame:
    """Fit on all valid records and estimate partial dependence from a uniform sample of them."""
    valid_df = filter_valid_records(records)
    explainer = Explainer.of(fit_failure_model(valid_df), valid_df, exact=False)
    dependence = explainer.partial_dependence(
        sample_exactly(valid_df, "id", sample_size)
    )
    return dependence.withColumnRenamed("row_count", "sample_rows")


def predict_pressure_baseline(
    records: DataFrame, threshold: float = SPP_ALARM_THRESHOLD
) -> DataFrame:
    """Predict failure when standpipe pressure is at least ``threshold``, as a baseline model."""
    non_null_df = records.filter(F.col("spp").isNotNull() & F.col(LABEL).isNotNull())
    return non_null_df.withColumn("prediction", (F.col("spp") >= threshold).cast("int"))


def compare_models(records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Evaluate random forest, logistic regression and majority-class models on one test set."""
    split_df = split_records(filter_valid_records(records), seed)
    train_df = subset(split_df, TRAIN)
    classifiers = {
        "logistic": fit_logistic(train_df, FEATURES, LABEL),
        "forest": fit_failure_model(train_df, seed),
    }
    test_df = spread(subset(split_df, TEST)).withColumn(
        "majority", F.lit(majority_class(train_df, LABEL))
    )
    for name, classifier in classifiers.items():
        test_df = classifier.score(test_df).withColumnRenamed("prediction", name)
    predictions = test_df.unpivot(
        LABEL, [*classifiers, "majority"], "model", "prediction"
    )
    return confusion_counts(predictions, LABEL, by=["model"])


def score_log_records(files: DataFrame, forest: Classifier) -> DataFrame:
    """Score the XML well log records that have a value for every model feature."""
    records = build_wide_values(parse_xml_blocks(files), forest.features)
    return forest.score(records.select(*RECORD_KEY, *forest.features).dropna())
