"""Shared steps for the train, test and score workflows of the fault and failure models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.execution import spread
from drillframe.operators.classifiers import Classifier
from drillframe.operators.features import count_invalid_rows, filter_valid_rows
from drillframe.sources.runs import Run

NEW = "new"

log = logging.getLogger(__name__)


def log_invalid_row_counts(
    run: Run,
    labelled_df: DataFrame,
    new_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> None:
    """Log each table's invalid row counts by first invalid column and add them to the run notes."""
    run.notes["set_aside"] = {
        "labelled": dict(
            count_invalid_rows(labelled_df, feature_cols, label_col).collect()
        ),
        NEW: dict(count_invalid_rows(new_df, feature_cols).collect()),
    }
    log.info("rows set aside, by first bad column: %s", run.notes["set_aside"])


def score_split_and_new(
    classifier: Classifier, split_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Score the train, test and valid new rows with one model; ``is_new`` flags the new rows."""
    unlabelled_df = filter_valid_rows(new_df, classifier.features).withColumn(
        "subset", F.lit(NEW)
    )
    combined_df = spread(split_df.unionByName(unlabelled_df, allowMissingColumns=True))
    return classifier.score(
        combined_df.select((F.col("subset") == NEW).alias("is_new"), "*")
    )
