"""Queries that run each corpus operator with production settings on a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.llm.decontamination import find_leaks
from drillframe.llm.encoding import TokenizerFile
from drillframe.llm.language import fit_language_model, identify_languages
from drillframe.llm.licenses import build_license_catalogue, scan_licenses
from drillframe.llm.packing import tokenize_and_chunk, pack_chunks
from drillframe.llm.simhash import group_near_duplicates
from drillframe.llm.tables import read_table
from drillframe.llm.token_counts import count_tokens
from drillframe.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    learn_templates,
    url_path,
)
from drillframe.sources.storage import materialize, new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive terms."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), build_license_catalogue(spark)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens.

    If ``cache_dir`` is omitted, an empty cache is created in the job's scratch space.
    """
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.read(spark, TOKENIZER),
        cache_dir or new_scratch_path(spark, "token-counts"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their positions."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("leaks").cast("bigint")
    return leaks_df.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    A page whose last path segment is the id of a labeled document inherits that label, and is
    marked bad if the document is low quality or toxic. All other pages are unlabeled.
    """
    pages_df = read_table(spark, data_dir, "pages")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = materialize(labels.agg(F.max(is_bad).alias("is_bad")))
    doc_id = F.regexp_extract(
        url_path("url"), r"/([0-9]++)(?:\.\w++)?/?\z", 1
    ).try_cast("bigint")
    labeled_df = pages_df.select("url", doc_id.alias("doc_id")).join(
        labels, "doc_id", "left"
    )
    return classify_urls(pages_df, learn_templates(labeled_df), URL_RULES)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; see ``packing_layout``."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, replacing its token ids with a CRC-32 checksum."""
    tokenizer = TokenizerFile.read(documents.sparkSession, TOKENIZER)
    chunks_df = tokenize_and_chunk(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    chunks_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_chunks(chunks_df, SEQUENCE_TOKENS)
