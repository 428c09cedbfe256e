r"""Format conversations for training using only native Spark expressions.

The template is ChatML with an additional separator token between consecutive turns of the same
role, which are merged into one message::

    <|im_start|>user\nfirst turn<|im_sep|>second turn<|im_end|>\n

Text is escaped to prevent special token injection: ``<|`` becomes ``<\|``, ``<\|`` becomes
``<\\|``, and so on. ``parse_turns`` reverses this losslessly. Roles are percent-encoded, which
leaves plain names unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillframe.execution import get_shuffle_partitions
from drillframe.llm.joins import prepare_build_side
from drillframe.llm.texts import sanitize_text
from drillframe.sources.storage import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_SEGMENT = 1024

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns_df: DataFrame,
    target_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn`` (any numeric sort key), ``role`` and ``text`` as ChatML.

    Returns ``conv_id``, ``segment`` (0-based), ``n_segments``, ``n_messages``, the ``formatted``
    text and the loss mask ``loss_spans``: the 0-based ``start`` and ``length``, in code points, of
    each ``target_role`` text. Conversations with more than ``turns_per_segment`` rows are split
    into segments, so very long ones are distributed over rows and tasks regardless of numbering.

    Concatenating the segments in order reproduces the full text. A message that crosses a segment
    boundary is counted where it starts. The next segment then begins with a separator and has that
    message's role in ``continued_role``, which is otherwise null.

    Null roles and texts become empty strings, and null turns sort first. Rows with the same turn
    are all kept, ordered by role and text. Rows with a null ``conv_id`` form one conversation.
    """
    turn = F.struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    segments_df = (
        _with_segments(
            turns_df.select("conv_id", turn.alias("turn")), turns_per_segment
        )
        .groupBy("conv_id", "segment", "n_segments")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("role_before").alias("role_before"),
            F.max("role_after").alias("role_after"),
        )
    )
    merged_df = segments_df.withColumn(
        "messages", F.aggregate("turns", F.array().cast(_MESSAGES_TYPE), _merge_turn)
    )
    continues_previous = F.col("messages")[0]["role"].eqNullSafe(F.col("role_before"))
    continues_in_next = F.element_at("messages", -1)["role"].eqNullSafe(
        F.col("role_after")
    )

    def render_message(message: Column, index: Column) -> Column:
        has_header = ~(continues_previous & (index == 0))
        has_end_token = ~(continues_in_next & (index + 1 == F.size("messages")))
        return _render_message_parts(message, target_role, has_header, has_end_token)

    rendered_df = merged_df.withColumn(
        "pieces", F.flatten(F.transform("messages", render_message))
    )
    return rendered_df.select(
        "conv_id",
        "segment",
        "n_segments",
        (F.size("messages") - continues_previous.cast("int")).alias("n_messages"),
        F.array_join("pieces.text", "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
        F.when(continues_previous, F.col("role_before")).alias("continued_role"),
    )


def parse_turns(
    formatted: Column | str, continued_role: Column | str | None = None
) -> Column:
    """Parse formatted text back into an array of turns, each with ``role`` and ``text``.

    Turns that continue a message from the previous segment have no header; their role is
    ``continued_role``, or null if it is not provided.
    """
    fallback_role = (
        F.col(continued_role)
        if isinstance(continued_role, str)
        else F.lit(continued_role)
    )

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        has_header = message.startswith(START)
        header_role = F.url_decode(F.substr(header, F.lit(len(START) + 1)))
        role = F.when(has_header, header_role).otherwise(fallback_role)
        prefix_length = F.when(has_header, F.length(header) + 1).otherwise(
            len(SEPARATOR)
        )
        texts = F.split(F.substr(message, prefix_length + 1), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return an array of the unescaped texts selected by the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )


def _with_segments(turns_df: DataFrame, segment_size: int) -> DataFrame:
    """Add ``segment`` and ``n_segments``. Only long conversations need to be ranked.

    A turn at a segment boundary also emits a placeholder row for the adjacent segment, with a null
    ``turn`` and its role in ``role_before`` or ``role_after``.
    """
    default_cols = {
        "segment": F.lit(0).cast("bigint"),
        "n_segments": F.lit(1).cast("bigint"),
    }
    default_cols |= dict.fromkeys(
        ["role_before", "role_after"], F.lit(None).cast("string")
    )
    counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = prepare_build_side(
        counts_df.filter(F.col("count") > segment_size).select("long_id"), 8
    )
    if long_ids_df.isEmpty():
        return turns_df.withColumns(default_cols)
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    ranked_df = _with_turn_rank(turns_df.join(long_ids_df, join_condition, "semi"))
    segment_offsets = F.array(
        F.lit(0),
        F.when(F.expr(f"(rank + 1) % {segment_size} = 0 AND rank + 1 < total"), 1),
        F.when(F.expr(f"rank % {segment_size} = 0 AND rank > 0"), -1),
    )
    segmented_df = ranked_df.withColumn(
        "step", F.explode(F.array_compact(segment_offsets))
    ).selectExpr(
        "conv_id",
        "if(step = 0, turn, NULL)",
        f"rank div {segment_size} + step",
        f"(total - 1) div {segment_size} + 1",
        "if(step = 1, turn.role, NULL)",
        "if(step = -1, turn.role, NULL)",
    )
    return (
        turns_df.join(long_ids_df, join_condition, "anti")
        .withColumns(default_cols)
        .union(segmented_df)
    )


def _with_turn_rank(turns_df: DataFrame) -> DataFrame:
    """Add each turn's 0-based ``rank`` within its conversation and the ``total`` turn count.

    Rows are range-partitioned and sorted, then offset by the conversation's row count in preceding
    partitions. A unique row ID lets identical rows be split across partitions. The IDs and the
    positions within partitions are materialized before use so task retries see the same values.
    """
    sort_cols = "conv_id", "turn", "serial"
    indexed_df = materialize(
        turns_df.withColumn("serial", F.monotonically_increasing_id())
    )
    sorted_df = materialize(
        indexed_df.repartitionByRange(
            get_shuffle_partitions(turns_df.sparkSession), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(
        F.col("conv_id").alias("own_id"), F.col("part").alias("own_part")
    )
    partition_stats = partition_stats.agg(
        F.count("*").alias("rows"), F.min("serial").alias("first")
    )
    conv_window = Window.partitionBy("own_id")
    offset = F.sum("rows").over(conv_window.orderBy("own_part")) - F.col("rows")
    partition_stats = partition_stats.withColumns(
        {"before": offset, "total": F.sum("rows").over(conv_window)}
    )
    joined_df = sorted_df.join(
        partition_stats, F.expr("conv_id <=> own_id AND part = own_part")
    )
    return joined_df.selectExpr(
        "conv_id", "turn", "before + serial - first AS rank", "total"
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _merge_turn(messages: Column, turn: Column) -> Column:
    """Append a turn to the last message if their roles match; otherwise start a new message."""
    last_message = F.try_element_at(messages, F.lit(-1))
    text = _escape(turn["text"])
    is_same_role = last_message["role"] == turn["role"]
    preceding = F.when(
        is_same_role, F.slice(messages, 1, F.size(messages) - 1)
    ).otherwise(messages)
    texts = F.when(is_same_role, F.array_append(last_message["texts"], text)).otherwise(
        F.array(text)
    )
    return F.array_append(
        preceding, F.struct(turn["role"].alias("role"), texts.alias("texts"))
    )


def _render_message_parts(
    message: Column, target_role: str, has_header: Column, has_end_token: Column
) -> Column:
    """Render a message as special token and text parts, flagging those included in the loss.

    ``has_header`` and ``has_end_token`` indicate whether it starts and ends in this segment.
    """

    def make_part(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("is_trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
        prefix = F.when(has_header & (index == 0), header).otherwise(SEPARATOR)
        return F.array(
            make_part(prefix), make_part(text, message["role"] == target_role)
        )

    end_part = make_part(F.when(has_end_token, END).otherwise(""))
    return F.concat(
        F.flatten(F.transform(message["texts"], render_turn)), F.array(end_part)
    )


def _loss_spans(parts: Column) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        length = F.length(part["text"])
        span = F.struct(acc["chars"].alias("start"), length.alias("length"))
        spans = F.when(part["is_trained"], F.array_append(acc["spans"], span))
        return F.struct(
            (acc["chars"] + length).alias("chars"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    initial_acc = F.struct(
        F.lit(0).alias("chars"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(parts, initial_acc, accumulate_spans)["spans"]
