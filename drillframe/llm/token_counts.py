"""Count tokens, caching the results to avoid re-encoding a text with the same tokenizer.

The cache is a Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_version``. For a new corpus release, only previously unseen texts are encoded.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillframe.execution import spread
from drillframe.llm.encoding import ENCODE_BATCH_BYTES, TokenizerFile
from drillframe.llm.joins import filter_by_keys
from drillframe.llm.texts import iter_batch_slices, sanitize_text
from drillframe.sources.storage import create_folder, materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full ``text`` of each row.

    Default normalization does not affect the counts of valid text: nulls become empty strings
    (0 tokens) and invalid UTF-8 is replaced. ``normalize`` can add further steps, such as
    normalizing line endings; the counts then reflect its output. For each cache miss, one document
    with that digest is encoded and its count is appended to the cache. Duplicate input rows are
    preserved, and cache entries appended by concurrent jobs are deduplicated on read.
    """
    spark = documents.sparkSession
    cache_path = create_folder(
        spark, f"{cache_dir}/tokenizer_version={tokenizer.version}"
    )
    content = sanitize_text(normalize(F.col("text")) if normalize else "text")
    texts = documents.select("doc_id", content.alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("content_digest")
    # Duplicate texts share a digest, so use a key that includes doc_id to avoid partition skew.
    row_key = F.xxhash64("doc_id", "text").alias("ticket")
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    keys = materialize(texts.select("doc_id", n_bytes, digest, row_key))
    unique_digests = keys.groupBy("content_digest").agg(F.min("ticket").alias("ticket"))

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)

    cache_misses = materialize(
        unique_digests.join(read_cache(), "content_digest", "anti").select("ticket")
    )
    if not cache_misses.isEmpty():
        uncached = filter_by_keys(
            spread(texts.select(row_key, "text"), "ticket"), cache_misses, keys, 8
        )
        uncached.select(
            digest, _token_count(tokenizer).alias("n_tokens")
        ).write.parquet(cache_path, mode="append")
    counts = (
        read_cache()
        .join(unique_digests, "content_digest", "semi")
        .groupBy("content_digest")
    )
    counts = materialize(counts.agg(F.min("n_tokens").alias("n_tokens")))
    return keys.join(counts, "content_digest", "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _token_count(tokenizer: TokenizerFile) -> Column:
    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for texts in batches:
            encode = encode or tokenizer.encoder()
            slices = iter_batch_slices(texts, ENCODE_BATCH_BYTES)
            yield pa.concat_arrays(
                [encode(texts[batch_slice]).value_lengths() for batch_slice in slices]
            )

    return token_count("text")
