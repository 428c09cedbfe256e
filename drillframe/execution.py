"""Helpers for partitioning, concurrency, caching and session configuration."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Groups up to this size don't count as skewed: they are a small fraction of what a task sorts.
SMALL_GROUP_ROWS = 100_000


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism: total cluster cores, or ``spark.default.parallelism``."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before an expensive transformation.

    With about one split per core, a single large row group would cause a straggler task. Large
    tables have enough splits to balance the load and are returned unchanged, without a shuffle.
    Use only before transformations whose result does not depend on partitioning.
    """
    num_cores = core_count(rows.sparkSession)
    if rows.rdd.getNumPartitions() >= 2 * num_cores:
        return rows
    return rows.repartition(num_cores, *keys)


def repartition_and_apply(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``keys`` and apply ``transform``, which must process groups independently.

    Its aggregations and windows then need no further shuffle. A skewed key would overload its
    task, so rows are counted per key first and skewed groups are transformed separately, without
    repartitioning, letting partial aggregation shrink them before the shuffle. The number of skewed
    keys is capped at the partition count, since no other group can exceed the mean partition size.
    """
    key_hash = F.xxhash64(*keys)
    counts_df = rows.groupBy(key_hash.alias("group")).agg(F.count("*").alias("rows"))
    largest_df = counts_df.filter(F.col("rows") > SMALL_GROUP_ROWS).orderBy(
        F.desc("rows")
    )
    skewed_hashes = [
        row.group for row in largest_df.take(get_shuffle_partitions(rows.sparkSession))
    ]
    if not skewed_hashes:
        return transform(rows.repartition(*keys))
    non_skewed_df = transform(
        rows.filter(~key_hash.isin(skewed_hashes)).repartition(*keys)
    )
    return non_skewed_df.unionByName(
        transform(rows.filter(key_hash.isin(skewed_hashes)))
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], at_once: int = 8
) -> list:
    """Run independent steps in a thread pool so one step's stragglers don't block the others.

    Returns results in input order. If a step fails, its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block; lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
