"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Packing is global, but the corpus is never collected: the plan is built from a histogram of chunk
lengths, and each chunk is assigned a slot by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillframe.execution import spread
from drillframe.llm.encoding import ENCODE_BATCH_BYTES, TokenizerFile
from drillframe.llm.packing_plan import Run, find_best_plan
from drillframe.llm.texts import iter_batch_slices, sanitize_text
from drillframe.sources.inline import create_dataframe
from drillframe.sources.storage import materialize

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_SLOT_SCHEMA = (
    "slot_length bigint, first_rank bigint, end_rank bigint, copies bigint, "
    "first_sequence bigint, first_offset bigint"
)
_MIN_SHARD_BITS = 10


def tokenize_and_chunk(
    documents: DataFrame, tokenizer: TokenizerFile, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id``, and chunk it to fit ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length``,
    and ``token_ids`` as little-endian uint32 values. Only a document's first chunk can be shorter
    than ``capacity``. Null or empty text produces one chunk containing only the EOS token.
    Duplicate rows are chunked independently.
    """

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.encoder()
            for batch_slice in iter_batch_slices(batch["text"], ENCODE_BATCH_BYTES):
                yield _build_chunk_batch(
                    batch["doc_id"][batch_slice],
                    encode(batch["text"][batch_slice]),
                    capacity,
                    eos_token_id,
                )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return spread(texts_df, "doc_id").mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, groups: int = 256, shard_rows: int = 100_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing columns with
    those two names are replaced; all others, of any type, are preserved. The result is independent
    of input partitioning and order. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.

    Large lengths are rounded up to at most ``groups`` sizes. Chunks of equal length, such as all
    full chunks, are ranked by a hash of the whole row, so null or duplicate ids do not cause skew.
    Ranking uses shards of at most roughly ``shard_rows`` rows, which affects the query plan but
    not the result.
    """
    rows_df = chunks.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    chunks = materialize(
        rows_df.withColumn("lot", F.xxhash64(F.col("row").cast("string")))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )
    runs = find_best_plan(histogram, capacity, groups)
    # Safe to broadcast: each length or group splits at most two runs, so the table size is bounded
    # by the capacity rather than the data volume.
    slots_df = F.broadcast(
        create_dataframe(chunks.sparkSession, _slots(runs), _SLOT_SCHEMA)
    )

    rank = F.col("rank")
    join_condition = (F.col("length") == F.col("slot_length")) & (
        rank >= F.col("first_rank")
    )
    num_shards = max(histogram.values(), default=0) // shard_rows
    ranked_df = _rank_by_length(chunks, max(num_shards.bit_length(), _MIN_SHARD_BITS))
    assigned_df = ranked_df.join(slots_df, join_condition & (rank < F.col("end_rank")))
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per training sequence.

    Returns ``sequence_id``, its ``token_ids``, and the ``doc_ids`` and ``lengths`` of its chunks,
    from which attention masks and position ids can be derived.
    """
    chunk = F.struct("offset", "doc_id", "length", "token_ids")
    sequences_df = packed_chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("all")
    )
    token_ids = F.aggregate(
        "all.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.LargeListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_lengths = encoded.value_lengths().to_numpy() + 1
    flat_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_token_id
    )
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    )
    end = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(end - capacity, 0)
    byte_offsets = np.concatenate([[0], np.cumsum(end - start)]) * flat_ids.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(flat_ids.astype("<u4", copy=False)),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            chunk_idx.astype(np.int32),
            start,
            end - start,
            token_ids,
        ],
        ["doc_id", "piece", "start", "length", "token_ids"],
    )


def _slots(runs: list[Run]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows mapping the rank ranges of each chunk length to sequences."""
    next_rank, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + run.count * copies,
            )
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += run.count


def _rank_by_length(chunks: DataFrame, shard_bits: int) -> DataFrame:
    """Rank the chunks of each length from 0 by row hash (``lot``), sharding on its high bits."""
    sharded_df = chunks.withColumn("shard", F.shiftright("lot", 64 - shard_bits))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    counts_df = sharded_df.groupBy("length", "shard").count()
    offsets_df = counts_df.select(
        "length", "shard", (running_total - F.col("count")).alias("before")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("lot")
    )
    ranked_df = sharded_df.withColumn("place", rank_in_shard).join(
        offsets_df, ["length", "shard"]
    )
    return ranked_df.select(
        "length", "row", (F.col("before") + F.col("place") - 1).alias("rank")
    )
