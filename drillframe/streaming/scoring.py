"""Score streaming readings with the fault or failure model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from drillframe.operators.classifiers import Classifier, load_classifier
from drillframe.sources.runs import get_current_run, find_current_run, new_run
from drillframe.streaming.readings import MESSAGE_KEY, filter_complete_readings
from drillframe.streaming.sinks import append_rows, read_appended_rows


def start_scoring(
    messages: DataFrame,
    output: str,
    get_model: Callable[[], Classifier],
    drain: bool = False,
) -> StreamingQuery:
    """Append each reading that has all the model's features, with its probability and prediction.

    ``get_model`` trains or loads the model and is called only on the first start. The job saves
    its own copy of the model and reuses it after a restart.
    """
    spark = messages.sparkSession
    if find_current_run(spark, _get_model_folder(output)):
        classifier = load_classifier(spark, _get_model_folder(output))
    else:
        with new_run(spark, _get_model_folder(output)) as run:
            classifier = get_model().save(run)
    features = classifier.features
    readings = filter_complete_readings(messages, features).select(
        *MESSAGE_KEY, *features
    )
    return append_rows(classifier.score(readings), output, drain)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the readings scored so far."""
    features = get_current_run(spark, _get_model_folder(output)).notes["features"]
    schema = (
        "topic string, partition_no int, msg_offset bigint, "
        + "".join(f"`{name}` double, " for name in features)
        + "probability double, prediction int"
    )
    return read_appended_rows(spark, output, schema)


def _get_model_folder(output: str) -> str:
    return f"{output}/model"
