"""Tests for document chunking, sequence planning and sequence packing."""

import math
import random
import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drillframe.llm import packing, queries
from drillframe.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from drillframe.llm.packing_plan import plan_sequences
from drillframe.sources.inline import create_dataframe
from tests.helpers import assert_rows_equal, read_stored_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_placeholder_columns


def reference_chunks(doc_id, token_ids, capacity):
    ends = list(range(len(token_ids), 0, -capacity))[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_index, start, end - start, struct.pack(
            f"<{end - start}I", *token_ids[start:end]
        )


def check_sequence_lengths(packed_rows, capacity):
    """Assert that sequence IDs and offsets are contiguous, and return the sequence lengths."""
    lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def make_lengths_df(spark, lengths):
    return create_dataframe(spark, enumerate(lengths), "doc_id bigint, length bigint")


@settings(max_examples=300, deadline=None, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)
    ),
    groups=st.integers(1, 40),
    small_share=st.sampled_from([0, 0.1, 0.25, 1]),
)
def test_plan_assigns_each_chunk_once_within_capacity(histogram, groups, small_share):
    assigned_counts = Counter()
    for count, contents in plan_sequences(histogram, 60, groups, small_share):
        assert (
            count > 0 and 0 < sum(length * copies for length, copies in contents) <= 60
        )
        for length, copies in contents:
            assigned_counts[length] += count * copies
    assert assigned_counts == histogram


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}

    def count_sequences(small_share):
        return sum(run.count for run in plan_sequences(histogram, 1000, 5, small_share))

    assert (count_sequences(small_share=0.2), count_sequences(small_share=1)) == (
        9000,
        11_000,
    )


def test_sequences_preserve_token_ids_of_edge_case_rows(
    spark, tokenizer_file, library_ids
):
    rows = make_edge_case_rows() + [(200 + n, " a" * n) for n in (62, 63, 64, 127)]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows, "length"), tokenizer_file, 64, 2
    )
    packed_df = pack_chunks(
        with_placeholder_columns(chunks_df, "offset", "rank", "row"), 64
    )
    expected = [
        chunk
        for i, text in rows
        for chunk in reference_chunks(i, [*library_ids(text), 2], 64)
    ]
    expected = [(*chunk, "own rank", "own row") for chunk in expected]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert sum(map(len, sequences.values())) == 4 * sum(
        check_sequence_lengths(packed_rows, 64)
    )
    assert all(
        sequences[row.sequence_id].startswith(row.token_ids, 4 * row.offset)
        for row in packed_rows
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, no_broadcasts):
    rng = random.Random(9)
    lengths = [
        rng.choice([300, rng.randint(1, 1024), rng.randint(1, 700)])
        for _ in range(9000)
    ]
    df = make_lengths_df(spark, lengths)
    first, second = (
        sorted(pack_chunks(df.repartition(n), 1024).collect()) for n in (1, 7)
    )
    assert first == second and len(first) == len(lengths)
    # The token count alone implies 3,380 sequences, but that bound is unreachable: even the
    # fractional optimum, with every length rounded down to a multiple of 4, needs 3,429.
    assert len(check_sequence_lengths(first, 1024)) <= 1.01 * 3429


def test_packing_is_independent_of_shard_count(spark, monkeypatch):
    monkeypatch.setattr(packing, "_MIN_SHARD_BITS", 1)
    df = make_lengths_df(spark, [8, 3, 5, 2] * 200)
    few_shards, many_shards = (
        sorted(pack_chunks(df, 8, shard_rows=n).collect()) for n in (1000, 2)
    )
    assert (
        few_shards == many_shards
        and sum(check_sequence_lengths(few_shards, 8)) == 18 * 200
    )


def test_packs_chunks_with_null_ids_and_map_columns(spark):
    rows = [(None, 4, n % 30) for n in range(60)]
    df = create_dataframe(spark, rows, "doc_id bigint, length bigint, n int")
    df = df.withColumn("meta", F.create_map(F.lit("n"), "n")).drop("n")
    packed_rows = pack_chunks(df, 8).collect()
    assert check_sequence_lengths(packed_rows, 8) == [8] * 30
    assert Counter(row.meta["n"] for row in packed_rows) == dict.fromkeys(range(30), 2)


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer_file):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark, []), tokenizer_file, 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(make_lengths_df(spark, [None, 0, 9, 8]), 8)


def test_packed_documents_query_matches_reference(spark, small_data_dir, library_ids):
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in read_stored_rows(small_data_dir, "documents")
        for chunk in reference_chunks(
            row["doc_id"], [*library_ids(row["text"]), 2], 1024
        )
    ]
    packed_rows = queries.packed_documents(spark, small_data_dir).collect()
    assert_rows_equal([tuple(row[:5]) for row in packed_rows], expected)
    lengths = check_sequence_lengths(packed_rows, 1024)
    assert len(lengths) <= math.ceil(1.02 * sum(lengths) / 1024)
