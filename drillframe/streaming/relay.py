"""Forward messages without parsing their payloads: decode to text, archive or deduplicate."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drillframe.functions.numbers import sum_or_zero
from drillframe.functions.text import decode_utf8
from drillframe.sources.storage import new_scratch_path
from drillframe.sources.tables import SCHEMAS
from drillframe.streaming.sinks import append_rows, read_appended_rows, start
from drillframe.streaming.sources import read_messages

CONSOLE = "console"

_SEND_KEY = ("topic", "partition_no", "msg_time")


def start_consumer(
    spark: SparkSession,
    source: str,
    topic: str,
    sink: str = CONSOLE,
    drain: bool = False,
    batch_limit: int | None = None,
) -> StreamingQuery:
    """Decode the key and value of each message in a topic as text and append them to a sink.

    ``sink`` is an output folder or ``console``. The console sink prints the first rows of each
    batch and always starts from the earliest offset.
    """
    decoded_df = read_messages(spark, source, topic, batch_limit).select(
        *_decode_key_and_value()
    )
    if sink != CONSOLE:
        return append_rows(decoded_df, sink, drain)
    console_writer = decoded_df.writeStream.format(CONSOLE).option("truncate", False)
    return start(spark, console_writer, new_scratch_path(spark, CONSOLE), drain)


def read_consumed(spark: SparkSession, output: str) -> DataFrame:
    """Read the keys and values that the consumer has appended."""
    return read_appended_rows(spark, output, "key string, value string")


def start_archive(
    messages: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Append raw messages and their metadata to an archive that can be replayed as a stream."""
    return append_rows(messages, output, drain)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the archived messages."""
    return read_appended_rows(spark, output, SCHEMAS["rig_messages"])


def audit_archive(spark: SparkSession, output: str) -> DataFrame:
    """Count archived messages, missing offsets and payload bytes per topic and partition."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return (
        read_archive(spark, output)
        .groupBy("topic", "partition_no")
        .agg(
            F.count("*").alias("messages"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - (F.count("*") - 1)).alias("missing_offsets"),
            F.count_if(F.col("msg_key").isNull()).alias("null_keys"),
            F.count_if(F.col("msg_value").isNull()).alias("null_values"),
            sum_or_zero(F.octet_length("msg_value")).alias("value_bytes"),
        )
    )


def start_resend_filter(
    messages: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Append deduplicated messages, no matter how late duplicates arrive under new offsets.

    Duplicates match exactly on topic, partition, timestamp, key and value. The state store holds a
    32-byte digest per unique message. Stateful deduplication shuffles every row, so each Arrow
    batch is deduplicated first to stop a producer in a retry loop from overloading one task.
    """
    df = messages.select(*_SEND_KEY, "msg_key", "msg_value")
    dedup_key = F.struct(
        "topic", "partition_no", F.unix_micros("msg_time"), "msg_key", "msg_value"
    )
    deduplicated_df = (
        df.mapInArrow(_deduplicate_within_batches, df.schema)
        .withColumn("digest", F.unhex(F.sha2(F.to_json(dedup_key), 256)))
        .dropDuplicates(["digest"])
    )
    return append_rows(
        deduplicated_df.select(*_SEND_KEY, *_decode_key_and_value()), output, drain
    )


def read_deduplicated_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated messages written by ``start_resend_filter``."""
    schema = (
        "topic string, partition_no int, msg_time timestamp, key string, value string"
    )
    return read_appended_rows(spark, output, schema)


def _decode_key_and_value() -> list[Column]:
    return [decode_utf8(F.col(f"msg_{name}")).alias(name) for name in ("key", "value")]


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
