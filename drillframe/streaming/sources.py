"""Streaming sources for Kafka messages, Parquet files and file listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.execution import core_count
from drillframe.sources.documents import list_files_per_tick
from drillframe.sources.tables import SCHEMAS

KAFKA_SCHEME = "kafka://"
WELL_TOPIC_PATTERN = "drilling-well-.*"

# Maps the columns of Spark's Kafka source to their names in a message table.
_ENVELOPE_COLUMN_MAP = {
    "topic": "topic",
    "partition": "partition_no",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "timestampType": "time_type",
    "key": "msg_key",
    "value": "msg_value",
}


def read_messages(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Stream message envelopes from the earliest offset of one topic or of all well topics.

    ``source`` is either ``kafka://host:port[,host:port]``, which requires Spark's Kafka connector
    on the classpath, or a folder of Parquet files. ``batch_limit`` caps the batch size, in messages
    for Kafka and in files for a folder; any backlog is read in later batches.
    """
    if source.startswith(KAFKA_SCHEME):
        options = build_kafka_options(source, topic, batch_limit, core_count(spark))
        return from_kafka_envelope(
            spark.readStream.format("kafka").options(**options).load()
        )
    messages_df = read_parquet_stream(spark, source, "rig_messages", batch_limit)
    return messages_df if topic is None else messages_df.filter(F.col("topic") == topic)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **build_file_stream_options(files_per_batch)
    )
    return reader.parquet(folder)


def read_file_listing_stream(
    spark: SparkSession, folder: str, pattern: str, file_filter: Column
) -> DataFrame:
    """Stream ``file_path``, ``size`` and ``modified_at`` once per matching file under a folder.

    Spark's file source collects the full recursive listing and tracks every path on the driver.
    Here tasks list the tree for each batch, and seen paths are kept in partitioned state.
    A replayed batch may therefore find more files, which ``write_file_batches`` handles.
    """
    ticks_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return (
        list_files_per_tick(ticks_df, folder, pattern)
        .filter(file_filter)
        .dropDuplicates(["file_path"])
    )


def build_file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file source options that pick up every file, regardless of age."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    options = {"maxFileAge": "365000d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def build_kafka_options(
    source: str, topic: str | None, messages_per_batch: int | None, min_partitions: int
) -> dict[str, str]:
    """Build Kafka source options; ``min_partitions`` splits busy partitions across tasks."""
    options = {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "startingOffsets": "earliest",
        "minPartitions": str(min_partitions),
        **(
            {"subscribePattern": WELL_TOPIC_PATTERN}
            if topic is None
            else {"subscribe": topic}
        ),
    }
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options


def from_kafka_envelope(kafka_df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to match the message table schema."""
    return kafka_df.select(
        *[F.col(name).alias(alias) for name, alias in _ENVELOPE_COLUMN_MAP.items()]
    )
