"""Streaming sinks with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from drillframe.execution import cached, default_settings
from drillframe.sources.merged_table import MergedTable
from drillframe.sources.runs import Run, find_current_run, new_run, get_run_folder

# Late data is never dropped, so state is long-lived: keep it in RocksDB, not on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_INTERVAL = "10 seconds"


def get_data_folder(output: str) -> str:
    """Return the path of the data folder within a job's output folder."""
    return f"{output}/data"


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, drain: bool
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output``."""
    writer = writer.option("checkpointLocation", f"{output}/progress")
    if drain:
        writer = writer.trigger(availableNow=True)
    # A streaming query copies the session config when it starts.
    with default_settings(spark, _STATE_STORE_CONF):
        return writer.start()


def append_rows(
    df: DataFrame, output: str, drain: bool, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append each batch's new rows to a Parquet table."""
    writer = df.writeStream.format("parquet").option("path", get_data_folder(output))
    return start(df.sparkSession, writer.partitionBy(*partition_by), output, drain)


def read_appended_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the rows committed by ``append_rows``, ignoring files from interrupted batches."""
    return spark.read.schema(schema).parquet(get_data_folder(output))


def merge_batches(
    df: DataFrame,
    table: MergedTable,
    output: str,
    drain: bool,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply ``prepare`` to each batch's new and updated rows and upsert them into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.merge(prepare(batch_df), {"batch_no": batch_no})

    return _start_idempotent_sink(df, upsert_batch, table.folder, output, drain)


def write_batches(
    df: DataFrame, write_fn: Callable[[DataFrame, Run], None], output: str, drain: bool
) -> StreamingQuery:
    """Write each batch in its own run, so that all of its tables are committed atomically."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        with appended_run(batch_df.sparkSession, output) as run:
            run.notes["batch_no"] = batch_no
            write_fn(batch_df, run)

    return _start_idempotent_sink(
        df, write_batch, get_data_folder(output), output, drain
    )


def write_file_batches(
    files_df: DataFrame,
    write_fn: Callable[[DataFrame, Run], None],
    output: str,
    drain: bool,
    files_per_run: int | None = None,
) -> StreamingQuery:
    """Process each file from ``read_file_listing_stream`` once with ``write_fn``.

    Each run records the files it processed. A batch with more than ``files_per_run`` files is
    split across several runs, and an empty batch creates no run.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        spark, run_numbers = batch_df.sparkSession, []
        if previous_run := _find_run_for_batch(
            spark, get_data_folder(output), batch_no
        ):
            # Fully or partly committed before a restart. More files may have arrived since.
            run_numbers = previous_run.notes["batch_runs"]
            processed_df = _read_runs(
                spark, previous_run.output, run_numbers, "files", "file_path string"
            )
            batch_df = batch_df.join(processed_df, "file_path", "left_anti")
        with cached(batch_df):
            if not batch_df.count():
                return
            # Snapshot the listing, because the folder can change while the runs are written.
            with new_run(spark, f"{output}/listings") as listing_run:
                pending_df = listing_df = listing_run.write("files", batch_df)
        file_count = listing_df.count()
        chunk_size = min(files_per_run or file_count, file_count)
        for _ in range(0, file_count, chunk_size):
            with appended_run(spark, output) as run:
                run_numbers.append(run.number)
                run.notes.update(batch_no=batch_no, batch_runs=run_numbers)
                chunk_df = (
                    pending_df.orderBy("file_path").limit(chunk_size)
                    if chunk_size < file_count
                    else pending_df
                )
                chunk_df = run.write("files", chunk_df)
                write_fn(chunk_df, run)
            (last_path,) = chunk_df.agg(F.max("file_path")).first()
            pending_df = listing_df.filter(F.col("file_path") > last_path)

    writer = files_df.writeStream.foreachBatch(process_batch).trigger(
        processingTime=_POLL_INTERVAL
    )
    return start(files_df.sparkSession, writer, output, drain)


@contextmanager
def appended_run(spark: SparkSession, output: str) -> Iterator[Run]:
    """Open a run whose tables ``read_batches`` unions with those of earlier runs."""
    previous_run = find_current_run(spark, get_data_folder(output))
    with new_run(spark, get_data_folder(output)) as run:
        run.build_on(previous_run.parts if previous_run else [])
        yield run


def read_batches(spark: SparkSession, output: str, name: str, schema: str) -> DataFrame:
    """Read the named table across all batches committed by ``write_batches``."""
    latest_run = find_current_run(spark, get_data_folder(output))
    return _read_runs(
        spark,
        get_data_folder(output),
        latest_run.parts if latest_run else [],
        name,
        schema,
    )


def _read_runs(
    spark: SparkSession, folder: str, numbers: Sequence[int], name: str, schema: str
) -> DataFrame:
    paths = [f"{get_run_folder(folder, number)}/{name}" for number in numbers]
    return spark.read.schema(schema).parquet(*paths)


def _find_run_for_batch(spark: SparkSession, folder: str, batch_no: int) -> Run | None:
    """Return the latest run committed by an earlier attempt at this batch, if any."""
    latest_run = find_current_run(spark, folder)
    committed_batch_no = latest_run.notes["batch_no"] if latest_run else -1
    if committed_batch_no > batch_no:
        raise ValueError(
            f"{folder} is ahead of the saved progress; use a new output folder"
        )
    return latest_run if committed_batch_no == batch_no else None


def _start_idempotent_sink(
    df: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    folder: str,
    output: str,
    drain: bool,
) -> StreamingQuery:
    def write_unless_committed(batch_df: DataFrame, batch_no: int) -> None:
        if _find_run_for_batch(batch_df.sparkSession, folder, batch_no):
            # The batch was committed just before a restart. Recompute it to restore Spark's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, batch_no)

    writer = df.writeStream.outputMode("update").foreachBatch(write_unless_committed)
    return start(df.sparkSession, writer, output, drain)
