"""Deduplicate records, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key: the one that sorts last by the ``order`` columns.

    Using an aggregate allows partial aggregation before the shuffle, so even a heavily skewed key
    shuffles only one row per task.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_record = F.max_by(F.struct(*value_columns), F.struct(*order))
    return (
        df.groupBy(*keys).agg(latest_record.alias("winner")).select(*keys, "winner.*")
    )
