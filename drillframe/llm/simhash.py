"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from drillframe.execution import spread
from drillframe.llm.anchors import find_hamming_pairs
from drillframe.llm.components import connected_components
from drillframe.llm.joins import prepare_build_side
from drillframe.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Matches the seed of Spark's ``xxhash64`` so that shingle hashes can be verified in SQL.
_SEED = 42
_PORTION_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    space-joined words is hashed with XXH64, and a fingerprint bit is set if more than half of the
    hashes have it set. Shorter texts form a single shingle; null or blank texts return zero.
    """

    @F.arrow_udf("bigint")
    def shingle_votes(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return shingle_votes(F.to_binary(text, F.lit("utf-8")))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of ``text``, and ``component_id`` for each row.

    Documents are connected if their fingerprints differ by at most ``max_distance`` bits, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Null or blank texts share
    fingerprint zero and are matched like any other. Each distinct fingerprint is searched only
    once. Duplicate input rows are preserved.
    """
    hashed, components = _build_fingerprint_components(
        documents, shingle_words, max_distance
    )
    component_ids = materialize(
        components.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labels = materialize(
        components.join(component_ids, "root").select("fingerprint", "component_id")
    )
    return hashed.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum ``doc_id`` in each component.

    Exactly one row is kept per component, even if its IDs are null or occur in other components.
    Null IDs sort last; ties are broken by the lowest fingerprint, then by the row cast to a string.
    """
    hashed, components = _build_fingerprint_components(
        documents, shingle_words, max_distance
    )
    sort_key = F.expr(
        "struct(first_id IS NULL AS lacks_id, first_id AS id, fingerprint)"
    )
    canonical = materialize(
        components.groupBy("root").agg(F.min(sort_key).alias("first")).select("first.*")
    )
    id_occurrences = hashed.selectExpr(
        "doc_id AS id", "1 AS rows", "false AS stays"
    ).union(canonical.selectExpr("id", "0", "true"))
    id_stats = id_occurrences.groupBy("id").agg(
        F.sum("rows").alias("rows"), F.max("stays").alias("stays")
    )
    dropped_or_shared_ids = materialize(id_stats.filter("NOT stays OR rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = prepare_build_side(ids.select("id"), 8)
        return documents.join(ids, documents["doc_id"].eqNullSafe(ids["id"]), how)

    unique_id_docs = filter_by_ids(dropped_or_shared_ids, "anti")
    if dropped_or_shared_ids.filter("stays").isEmpty():
        return unique_id_docs
    # A non-unique ID does not identify the row to keep, so recompute those rows' fingerprints.
    shared_id_docs = filter_by_ids(
        dropped_or_shared_ids.filter("stays"), "semi"
    ).select(
        "doc_id",
        simhash("text", shingle_words).alias("own"),
        F.struct("*").alias("row"),
    )
    candidates = shared_id_docs.join(
        canonical, F.expr("doc_id <=> id AND own = fingerprint"), "semi"
    )
    # Compare rows as strings because Spark cannot order maps, which are common in metadata columns.
    first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    return unique_id_docs.union(
        candidates.groupBy("own").agg(first_row).select("row.*")
    )


def _build_fingerprint_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``first_id`` and component ``root``."""
    texts = spread(documents.select("doc_id", "text"), "doc_id")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize(texts.select("doc_id", fingerprint))
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_hamming_pairs(fingerprints, max_distance))
    components = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return hashed, components.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in batches to avoid holding all of a text's words in memory."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        end = _WHITESPACE_PATTERN.search(text, start + _PORTION_BYTES).end()
        words = words[max(len(words) - size + 1, 0) :] + text[start:end].lower().split()
        start = end
        has_full_shingle = has_full_shingle or len(words) >= size
        yield map(
            b" ".join, zip(*(words[shift:] for shift in range(size)), strict=False)
        )
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
