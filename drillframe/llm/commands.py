"""CLI commands for the corpus operators: ``python -m drillframe.llm --help``.

Table arguments are paths to Parquet files or directories. Results are written to a new run in the
output directory.
"""

from pyspark.sql import DataFrame, SparkSession

from drillframe.llm import (
    chat,
    decontamination,
    fingerprints,
    packing,
    queries,
    simhash,
    warc,
)
from drillframe.llm.encoding import TokenizerFile
from drillframe.llm.token_counts import count_tokens
from drillframe.sources.runs import new_run

QUERIES = {
    function.__name__: function
    for function in (
        queries.document_licenses,
        queries.document_token_counts,
        queries.document_languages,
        queries.benchmark_leaks,
        queries.page_verdicts,
        queries.near_copy_groups,
        queries.packed_documents,
    )
}


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a query, such as document_languages, on a corpus directory."""
    if name not in QUERIES:
        raise SystemExit(f"unknown name {name!r}; choose from: {', '.join(QUERIES)}")
    _write_result(QUERIES[name](spark, data_dir), output)


def count(
    spark: SparkSession,
    documents: str,
    cache: str,
    output: str,
    tokenizer: str = queries.TOKENIZER,
) -> None:
    """Count tokens per document, tokenizing only texts missing from the cache directory."""
    tokenizer_file = TokenizerFile.read(spark, tokenizer)
    _write_result(
        count_tokens(spark.read.parquet(documents), tokenizer_file, cache), output
    )


def fingerprint(spark: SparkSession, documents: str, output: str) -> None:
    """Compute a locality-sensitive fingerprint for each document."""
    _write_result(
        fingerprints.fingerprint_documents(spark.read.parquet(documents)), output
    )


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    max_distance: int = simhash.MAX_DISTANCE,
) -> None:
    """Keep the first document in each near-duplicate cluster."""
    docs_df = spark.read.parquet(documents)
    _write_result(
        simhash.drop_near_duplicates(docs_df, max_distance=max_distance), output
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents that contain text from a benchmark."""
    input_dfs = spark.read.parquet(documents), spark.read.parquet(benchmark)
    _write_result(decontamination.drop_contaminated(*input_dfs), output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str = queries.TOKENIZER,
    capacity: int = queries.SEQUENCE_TOKENS,
    end_id: int = queries.END_OF_DOCUMENT_ID,
) -> None:
    """Tokenize documents and pack their token IDs into training sequences."""
    tokenizer_file = TokenizerFile.read(spark, tokenizer)
    chunks_df = packing.tokenize_and_chunk(
        spark.read.parquet(documents), tokenizer_file, capacity, end_id
    )
    _write_result(
        packing.assemble_sequences(packing.pack_chunks(chunks_df, capacity)), output
    )


def format_chats(spark: SparkSession, conversations: str, output: str) -> None:
    """Apply the chat template to conversations and compute their loss mask spans."""
    _write_result(chat.format_conversations(spark.read.parquet(conversations)), output)


def write_warc(
    spark: SparkSession, pages: str, folder: str, min_revisit_bytes: int = 0
) -> None:
    """Write a table of pages as WARC files in a new directory."""
    warc.write_archives(spark.read.parquet(pages), folder, min_revisit_bytes)


def read_warc(spark: SparkSession, folder: str, output: str) -> None:
    """Read the records of all WARC files under a directory into a table."""
    _write_result(warc.read_archives(spark, folder), output)


def _write_result(df: DataFrame, output: str) -> None:
    with new_run(df.sparkSession, output) as run:
        run.write("result", df)


COMMANDS = (
    query,
    count,
    fingerprint,
    deduplicate,
    decontaminate,
    pack,
    format_chats,
    write_warc,
    read_warc,
)
