"""Tests for tokenization and for token counts cached by content digest."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from drillframe.llm import queries
from drillframe.llm.encoding import TokenizerFile
from drillframe.llm.token_counts import count_tokens
from tests.helpers import assert_rows_equal, read_stored_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\r\n\x1c\x85\xa0\u180e\u3000aé1.,!'",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    return tokenizer_file.encoder()


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_distinct_word_encoding_matches_full_text_encoding(encode, library_ids, texts):
    batch_slice = pa.array(["before", *texts], pa.string())[1:]
    assert encode(batch_slice).to_pylist() == list(map(library_ids, texts))


def test_other_tokenizer_types_match_their_libraries(spark):
    texts = EDGE_CASE_TEXTS[1:-1]
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    sp_tokenizer = SentencePieceProcessor(f"{tokenizer_dir}/piece_bpe_32k.model")
    hf_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = {
        "piece_bpe_32k.model": sp_tokenizer.encode(texts),
        "word_bpe_49k.json": [
            hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ],
    }
    for name, ids in expected.items():
        file = TokenizerFile.read(spark, name, f"file://{tokenizer_dir}")
        assert file.encoder()(pa.array(texts)).to_pylist() == ids


def test_counts_all_tokens_in_edge_case_rows(
    spark, tokenizer_file, library_ids, output, no_broadcasts
):
    rows = [*make_edge_case_rows(), (None, "no id")]
    df = documents(spark, rows, "ticket", "n_tokens", "content_digest")
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in rows
    ]
    assert_rows_equal(count_tokens(df, tokenizer_file, output), expected)
    assert count_tokens(df.limit(0), tokenizer_file, f"{output}-empty").count() == 0


def test_cache_appends_only_distinct_misses_per_tokenizer_version(
    spark, tokenizer_file, output
):
    def cache_size_after(texts, tokenizer=tokenizer_file):
        assert count_tokens(
            documents(spark, enumerate(texts)), tokenizer, output
        ).count()
        return spark.read.parquet(output).count()

    assert cache_size_after(["a b", "a b", "a b", None, ""]) == 2
    assert cache_size_after(["a b", "new", "new"]) == 3
    assert (
        cache_size_after(["new"], TokenizerFile.read(spark, "piece_bpe_32k.model")) == 4
    )


def test_cache_hit_returns_cached_count_despite_duplicate_entries(
    spark, tokenizer_file, output
):
    # The cached count is deliberately wrong, to prove the result is not recomputed.
    digest = F.unhex(F.sha2(F.lit("known"), 256)).alias("content_digest")
    cache_df = spark.range(2).select(
        digest, F.lit(777).cast("bigint").alias("n_tokens")
    )
    cache_df.write.parquet(f"{output}/tokenizer_version={tokenizer_file.version}")
    counts_df = count_tokens(
        documents(spark, [(1, "KNOWN")]), tokenizer_file, output, F.lower
    )
    assert_rows_equal(counts_df, [(1, 5, 777)])


def test_document_token_counts_query_matches_reference(
    spark, small_data_dir, library_ids
):
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 512)
        for row in read_stored_rows(small_data_dir, "documents")
        for count in [len(library_ids(row["text"]))]
    ]
    assert_rows_equal(queries.document_token_counts(spark, small_data_dir), expected)
