"""Tune the failure random forest's features, tree count and depth on a single holdout set."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.execution import cached, spread
from drillframe.operators.metrics import confusion_counts
from drillframe.operators.splits import DEFAULT_SEED, TEST, TRAIN, subset
from drillframe.plans.failure import model
from drillframe.plans.failure.model import LABEL, TEST_FRACTION, ForestSettings
from drillframe.sources.inline import create_dataframe
from drillframe.sources.runs import Run, new_run
from drillframe.sources.storage import materialize

CANDIDATE_SETTINGS = (
    ForestSettings(trees=100, max_depth=8),
    ForestSettings(trees=100, max_depth=3),
    ForestSettings(trees=20, max_depth=12),
    ForestSettings(features=("spp", "torque"), trees=100, max_depth=8),
)

_REPORT_SCHEMA = (
    "setting_no int, features array<string>, trees int, max_depth int, max_bins int, "
    "accuracy double, is_best boolean"
)

log = logging.getLogger(__name__)


def tune_forest(
    records: DataFrame,
    output_dir: str,
    candidates: Sequence[ForestSettings] = CANDIDATE_SETTINGS,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Fit a random forest per candidate on the same training set and save the most accurate one.

    The run contains each candidate's ``settings`` and test accuracy, each candidate's ``scores``
    for all valid records, and the best ``model``, whose settings are recorded in the run notes.
    Ties are broken in favour of the earlier candidate.
    """
    split_df = model.split_records(
        model.filter_valid_records(records), seed, test_share
    )
    split_df = spread(split_df.select("id", *model.FEATURES, LABEL, "subset"), "id")
    with cached(split_df), new_run(records.sparkSession, output_dir) as run:
        accuracies, all_scores, best_forest = [], None, None
        for setting_no, settings in enumerate(candidates, start=1):
            forest = model.fit_failure_model(subset(split_df, TRAIN), seed, settings)
            scored_df = materialize(forest.score(split_df).drop(*model.FEATURES))
            accuracy = confusion_counts(subset(scored_df, TEST), LABEL).first().accuracy
            log.info("test accuracy %.4f with %s", accuracy, settings)
            if accuracy > max(accuracies, default=-1):
                best_forest = forest
                run.notes.update(setting_no=setting_no, accuracy=accuracy)
                run.notes["settings"] = asdict(settings)
            accuracies.append(accuracy)
            scored_df = scored_df.select(
                F.lit(setting_no).alias("setting_no"),
                "*",
                F.lit(accuracy).alias("accuracy"),
            )
            all_scores = all_scores.union(scored_df) if all_scores else scored_df

        best_forest.save(run)
        best_setting_no = run.notes["setting_no"]
        report_rows = [
            (number, *asdict(settings).values(), accuracy, number == best_setting_no)
            for number, (settings, accuracy) in enumerate(
                zip(candidates, accuracies), start=1
            )
        ]
        run.write(
            "settings",
            create_dataframe(run.spark, report_rows, _REPORT_SCHEMA).coalesce(1),
        )
        run.write(
            "scores",
            all_scores.withColumn("is_best", F.col("setting_no") == best_setting_no),
        )
    return run
