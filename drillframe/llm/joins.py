"""Helpers for joining narrow lookup tables to wide text tables."""

from pyspark.sql import DataFrame

from drillframe.sources.storage import materialize


def prepare_build_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """Materialize fixed-width rows with unique keys and hint them as a hash join's build side.

    Rows are broadcast only if their count times ``row_bytes`` is within the session's
    ``spark.sql.autoBroadcastJoinThreshold``, which avoids shuffling the text table. Otherwise the
    text table is shuffled once but never sorted, and adaptive query execution handles skewed keys.
    """
    build_df = materialize(df)
    return build_df.hint(
        "broadcast" if _fits_broadcast(build_df, row_bytes) else "shuffle_hash"
    )


def filter_by_keys(
    df: DataFrame, keep_keys_df: DataFrame, all_keys_df: DataFrame, key_bytes: int
) -> DataFrame:
    """Keep rows whose join key is in ``keep_keys_df``, a materialized single-column DataFrame.

    Keys must be non-null. ``all_keys_df`` is a narrow table containing every row's key. If the keys
    to keep are too large to broadcast but their complement is small, the complement is broadcast
    for an anti join instead. ``df`` is therefore shuffled only when both key sets are large.
    """
    (join_key,) = keep_keys_df.columns
    if _fits_broadcast(keep_keys_df, key_bytes):
        return df.join(keep_keys_df.hint("broadcast"), join_key, "semi")
    drop_keys_df = materialize(
        all_keys_df.select(join_key).distinct().join(keep_keys_df, join_key, "anti")
    )
    if _fits_broadcast(drop_keys_df, key_bytes):
        return df.join(drop_keys_df.hint("broadcast"), join_key, "anti")
    return df.join(keep_keys_df.hint("shuffle_hash"), join_key, "semi")


def _fits_broadcast(df: DataFrame, row_bytes: int) -> bool:
    return df.count() * row_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
