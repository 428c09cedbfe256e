"""Batch scoring with a previously saved model."""

from pyspark.sql import DataFrame

from drillframe.execution import spread
from drillframe.operators.classifiers import load_classifier
from drillframe.sources.runs import new_run


def score_with_stored_model(
    df: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns, write the result as ``scores`` and return it.

    ``model_dir`` is the output directory of a training job. Feature names are saved with the model,
    so column order does not matter. Rows with a non-finite feature get null scores.
    """
    spark = df.sparkSession
    classifier = load_classifier(spark, model_dir)
    with new_run(spark, output_dir) as run:
        run.notes["model"] = classifier.stored_at
        return run.write("scores", classifier.score(spread(df)))
