"""CLI commands for the Spark jobs. Table arguments are paths to Parquet files or directories."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from drillframe.operators.classifiers import load_classifier
from drillframe.operators.splits import DEFAULT_SEED
from drillframe.plans.failure import model as failure
from drillframe.plans.failure import queries as failure_queries
from drillframe.plans.failure import tuning
from drillframe.plans.fault import model as fault
from drillframe.plans.fault import queries as fault_queries
from drillframe.plans.retail import customers, exports
from drillframe.plans.retail import queries as retail_queries
from drillframe.plans.scoring import score_with_stored_model
from drillframe.plans.trips import queries as trip_queries
from drillframe.plans.trips.samples import upsert_samples
from drillframe.plans.welllogs import blocks, convert, loads, series
from drillframe.plans.welllogs import queries as welllog_queries
from drillframe.sources.runs import get_current_run, new_run, list_superseded_runs
from drillframe.streaming import (
    anomalies,
    log_ingest,
    monitoring,
    readings,
    relay,
    scoring,
)
from drillframe.streaming.customers import start_country_customers
from drillframe.streaming.sources import read_parquet_stream, read_messages

COMMANDS: list[Callable] = []
FILES_PER_BATCH = 100_000

QUERIES = {
    f"{module.__package__.rpartition('.')[2]}.{name}": function
    for module in (
        welllog_queries,
        trip_queries,
        retail_queries,
        fault_queries,
        failure_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
MESSAGE_JOBS = {
    "archive": relay.start_archive,
    "drop-resends": relay.start_resend_filter,
    "parse": readings.start_parser,
    "window-stats": monitoring.start_window_stats,
    "latest-readings": monitoring.start_latest_readings,
    "alarm-episodes": monitoring.start_alarm_episodes,
    "anomalies": anomalies.start_anomaly_detection,
}


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a query, such as trips.hourly_rollup, on a folder of tables; show or store its result."""
    result_df = _get_choice(QUERIES, name)(spark, data_dir)
    if output is None:
        result_df.show(truncate=False)
        return
    with new_run(spark, output) as run:
        run.write("result", result_df)


@command
def convert_logs(spark: SparkSession, xml_folder: str, output: str) -> None:
    """Recursively convert a directory of XML well logs to one CSV file per log."""
    convert.convert_xml_to_csv(spark, xml_folder, output).read("rejected").show(
        truncate=False
    )


@command
def validate_logs(spark: SparkSession, xml_folder: str, output: str) -> None:
    """Assign a validation status to each XML file and log, and quarantine the rejected ones."""
    status_df = loads.validate_logs(blocks.read_xml_logs(spark, xml_folder), output)
    status_df.groupBy("status").count().show()


@command
def load_long_logs(spark: SparkSession, xml_folder: str, output: str) -> None:
    """Load XML well logs with arbitrary headers into a long-format table."""
    loads.load_long_table(blocks.read_xml_logs(spark, xml_folder), output)


@command
def load_wide_logs(
    spark: SparkSession,
    xml_folder: str,
    output: str,
    channels: Sequence[str] = loads.DEFAULT_CHANNELS,
) -> None:
    """Load the selected channels of XML well logs into a typed wide-format table."""
    loads.load_wide_table(blocks.read_xml_logs(spark, xml_folder), output, channels)


@command
def load_csv_logs(spark: SparkSession, csv_folder: str, output: str) -> None:
    """Load CSV trip logs with differing headers into one typed table."""
    loads.load_csv_logs(blocks.read_csv_logs(spark, csv_folder), output)


@command
def merge_logs(spark: SparkSession, xml_folder: str, output: str) -> None:
    """Upsert a batch of overlapping XML files into each log's stored series."""
    series.merge_log_files(blocks.read_xml_logs(spark, xml_folder), output)


@command
def upsert_trips(spark: SparkSession, load: str, output: str) -> None:
    """Upsert a batch of trip samples, keeping one row per well and sample time."""
    upsert_samples(spark.read.parquet(load), output)


@command
def retail_overview(spark: SparkSession, export_folder: str) -> None:
    """Count the rows, customers and customers per country in the retail CSV exports."""
    counts_df = exports.summarize_exports(spark, export_folder)
    counts_df.orderBy("country_count", ascending=False).show(
        exports.PREVIEW_ROWS, truncate=False
    )


@command
def load_retail(spark: SparkSession, export_folder: str, output: str) -> None:
    """Load the retail CSV exports into a typed table, compute counts and show a preview."""
    exports.load_exports(spark, export_folder, output)
    get_current_run(spark, output).read("preview").show(
        exports.PREVIEW_ROWS, truncate=False
    )


@command
def export_retail(
    spark: SparkSession, lines: str, output: str, compression: str | None = None
) -> None:
    """Write a table of invoice lines as CSV."""
    exports.export_lines(spark.read.parquet(lines), output, compression)


@command
def refresh_segments(spark: SparkSession, lines: str, output: str) -> None:
    """Refit the customer segments, warm-starting from the previous run's centroids."""
    segments_df = customers.refresh_segments(spark.read.parquet(lines), output)
    segments_df.groupBy("cluster_no").count().orderBy("cluster_no").show()


@command
def fault_workflow(
    spark: SparkSession, labelled: str, new: str, output: str, seed: int = DEFAULT_SEED
) -> None:
    """Train and evaluate the logistic regression fault model, and score new sensor readings."""
    input_dfs = spark.read.parquet(labelled), spark.read.parquet(new)
    fault.run_fault_workflow(*input_dfs, output, seed).read("report").orderBy(
        "label"
    ).show()


@command
def failure_workflow(
    spark: SparkSession,
    labelled: str,
    new: str,
    output: str,
    seed: int = DEFAULT_SEED,
    test_share: float = failure.TEST_FRACTION,
    features: Sequence[str] = failure.FEATURES,
    trees: int = failure.ForestSettings.trees,
    max_depth: int = failure.ForestSettings.max_depth,
    max_bins: int = failure.ForestSettings.max_bins,
) -> None:
    """Train, evaluate and explain the random forest failure model; score new drilling records."""
    input_dfs = spark.read.parquet(labelled), spark.read.parquet(new)
    settings = failure.ForestSettings(features, trees, max_depth, max_bins)
    run = failure.run_failure_workflow(*input_dfs, output, seed, settings, test_share)
    run.read("report").orderBy("label").show()
    run.read("importances").orderBy("importance_rank").show()


@command
def tune_forest(
    spark: SparkSession,
    labelled: str,
    output: str,
    test_share: float = failure.TEST_FRACTION,
) -> None:
    """Tune random forest hyperparameters on one holdout set and save the most accurate model."""
    run = tuning.tune_forest(
        spark.read.parquet(labelled), output, test_share=test_share
    )
    run.read("settings").orderBy("setting_no").show(truncate=False)


@command
def train(spark: SparkSession, model: str, labelled: str, output: str) -> None:
    """Fit the 'fault' or 'failure' model on all valid rows and save it."""
    trainers = {
        "fault": fault.train_fault_model,
        "failure": failure.train_failure_model,
    }
    _get_choice(trainers, model)(spark.read.parquet(labelled), output)


@command
def score(spark: SparkSession, model_folder: str, table: str, output: str) -> None:
    """Score a table with a saved model."""
    score_with_stored_model(spark.read.parquet(table), model_folder, output)


@command
def consume(
    spark: SparkSession,
    source: str,
    topic: str,
    sink: str = relay.CONSOLE,
    drain: bool = False,
    batch_limit: int | None = None,
) -> None:
    """Show or write a topic's keys and values; the source is kafka://host:port or a directory."""
    relay.start_consumer(
        spark, source, topic, sink, drain, batch_limit
    ).awaitTermination()


@command
def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    drain: bool = False,
    batch_limit: int | None = None,
) -> None:
    """Run a streaming job, such as parse or window-stats, on messages from all wells."""
    messages_df = read_messages(spark, source, batch_limit=batch_limit)
    _get_choice(MESSAGE_JOBS, job)(messages_df, output, drain).awaitTermination()


@command
def stream_scores(
    spark: SparkSession,
    model_folder: str,
    source: str,
    output: str,
    drain: bool = False,
    batch_limit: int | None = None,
) -> None:
    """Score streaming readings from all wells with a saved model."""
    messages_df = read_messages(spark, source, batch_limit=batch_limit)
    load_model = partial(load_classifier, spark, model_folder)
    scoring.start_scoring(messages_df, output, load_model, drain).awaitTermination()


@command
def stream_logs(
    spark: SparkSession,
    landing: str,
    output: str,
    drain: bool = False,
    batch_limit: int = FILES_PER_BATCH,
) -> None:
    """Stream XML well logs from a landing directory and append their records to the output."""
    log_ingest.start_log_ingest(
        spark, landing, output, drain, batch_limit
    ).awaitTermination()


@command
def audit_logs(spark: SparkSession, landing: str, output: str) -> None:
    """Report empty and hidden files in a landing directory, which stream-logs cannot detect."""
    log_ingest.audit_landing(spark, landing, output).show(truncate=False)


@command
def stream_customers(
    spark: SparkSession,
    landing: str,
    output: str,
    drain: bool = False,
    batch_limit: int = FILES_PER_BATCH,
) -> None:
    """Update customer counts per country as invoice line files arrive in a landing directory."""
    lines_df = read_parquet_stream(spark, landing, "invoice_lines", batch_limit)
    start_country_customers(lines_df, output, drain).awaitTermination()


@command
def list_superseded(spark: SparkSession, output: str) -> None:
    """Print the superseded runs in an output directory, for use by a cleanup job."""
    for run_dir in list_superseded_runs(spark, output):
        print(run_dir)


def _get_choice(choices: Mapping[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise SystemExit(f"unknown name {name!r}; choose from: {', '.join(choices)}")
    return choices[name]
