"""Deterministic train/test splits and sampling.

Rows are assigned by a hash of the seed and the row key. Unlike ``randomSplit``, the result
therefore does not depend on row order, partitioning or task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from drillframe.execution import get_shuffle_partitions

TRAIN = "train"
TEST = "test"
DEFAULT_SEED = 42

_SAMPLING_HASH_BITS = 60
_HISTOGRAM_BITS = 12
_MAX_SORTED_ROWS = 100_000
_COPIES_PER_BLOCK = 100_000
_TIMESTAMP_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def random_split(
    rows: DataFrame, key: str, test_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``subset``, assigning each row to test independently with probability ``test_share``."""
    _validate_test_fraction(test_share)
    return _with_subset(
        rows, _sampling_hash(key, seed) < round(test_share * 2**_SAMPLING_HASH_BITS)
    )


def exact_split(
    rows: DataFrame, key: str, test_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``subset``, assigning exactly ``test_share`` of the rows (rounded up) to test.

    The rows with the lowest hashes form the test set. The cutoff is found by iteratively refining
    a histogram of the hashes, which reads only the unique ``key`` and avoids a full sort.
    """
    _validate_test_fraction(test_share)
    row_hash = _sampling_hash(key, seed)
    cutoff = _find_sample_cutoff(
        rows.select(row_hash.alias("lot"), F.col(key).alias("key")), test_share
    )
    if cutoff is None:
        return _with_subset(rows, F.lit(False))
    return _with_subset(
        rows,
        (row_hash < cutoff.lot)
        | ((row_hash == cutoff.lot) & (F.col(key) <= cutoff.key)),
    )


def with_row_keys(rows: DataFrame, key: str) -> DataFrame:
    """Add a unique surrogate ``key`` so that a table without one can be split deterministically.

    The key combines a digest of the row's values with the row's index among its duplicates.
    Duplicates are counted rather than collected, then re-expanded in blocks across partitions, so
    even a heavily duplicated record does not cause skew.
    """
    digest = F.sha2(F.to_json(F.struct("*"), _TIMESTAMP_FORMAT_OPTIONS), 256)
    records = rows.select(digest.alias("digest"), F.struct("*").alias("record"))
    record_counts = records.groupBy("digest").agg(
        F.first("record").alias("record"), F.count("*").alias("n")
    )
    block_start = F.explode(
        F.sequence(F.lit(0), F.col("n") - 1, F.lit(_COPIES_PER_BLOCK))
    )
    block_end = F.least(F.col("first") + _COPIES_PER_BLOCK, "n") - 1
    return (
        record_counts.withColumn("first", block_start)
        .repartition(get_shuffle_partitions(rows.sparkSession), "digest", "first")
        .withColumn("copy_no", F.explode(F.sequence("first", block_end)))
        .select("record.*", F.concat_ws(" ", "digest", "copy_no").alias(key))
    )


def subset(rows: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named subset of a split."""
    return rows.filter(F.col("subset") == name)


def sample_exactly(
    rows: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or all rows if there are fewer."""
    return rows.orderBy(_sampling_hash(key, seed), key).limit(size)


def _sampling_hash(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _SAMPLING_HASH_BITS)


def _validate_test_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {fraction}")


def _with_subset(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("subset", F.when(is_test, TEST).otherwise(TRAIN))


def _find_sample_cutoff(hashes_df: DataFrame, fraction: float) -> Row | None:
    rank = None
    for shift in range(_SAMPLING_HASH_BITS - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        hash_prefix = F.shiftright("lot", shift)
        histogram = sorted(hashes_df.groupBy(hash_prefix).count().collect())
        if rank is None:
            # Use exact arithmetic: in floating point, 0.07 * 100 exceeds 7 and would round up to 8.
            rank = math.ceil(
                Fraction(str(fraction)) * sum(size for _, size in histogram)
            )
        if rank == 0:
            return None
        for bucket, size in histogram:
            if rank <= size:
                hashes_df = hashes_df.filter(hash_prefix == bucket)
                break
            rank -= size
        if size <= _MAX_SORTED_ROWS:
            break
    return hashes_df.orderBy("lot", "key").offset(rank - 1).first()
