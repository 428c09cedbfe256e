"""Keep the latest row per well and sample time across duplicate, corrected and late batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillframe.functions.numbers import finite_or_null
from drillframe.operators.latest import get_latest_per_key
from drillframe.sources.merged_table import MergedTable

_SAMPLE_KEY = ("well_id", "sample_time")
_DEDUP_ORDER = ("loaded_at", "sample_id")


def deduplicate_samples(
    samples: DataFrame, key: Sequence[str] = _SAMPLE_KEY
) -> DataFrame:
    """Keep the most recently loaded row per well and sample time, breaking ties by highest ID.

    ``key`` may include extra columns that are functionally dependent on those two, so that a
    partitioning and sort order on them can be reused.
    """
    return get_latest_per_key(
        samples.filter(F.col("sample_time").isNotNull()), key, _DEDUP_ORDER
    )


def get_latest_channel_values(
    samples: DataFrame, *channels: str, key: Sequence[str] = _SAMPLE_KEY
) -> DataFrame:
    """Select channels from the deduplicated samples, replacing non-finite values with null."""
    latest_df = deduplicate_samples(samples.select(*key, *_DEDUP_ORDER, *channels), key)
    return latest_df.select(
        *key, *[finite_or_null(F.col(name)).alias(name) for name in channels]
    )


def upsert_samples(batch_df: DataFrame, folder: str) -> None:
    """Upsert a batch into ``samples``, routing rows with a null sample time to ``quarantine``.

    The merge is idempotent and batches may arrive in any order, so a partially applied batch can
    be retried safely. Late-arriving rows add no extra cost. Read the tables with
    ``read_merged_table``.
    """
    has_time = F.col("sample_time").isNotNull()
    MergedTable(f"{folder}/samples", _SAMPLE_KEY, _DEDUP_ORDER).merge(
        batch_df.filter(has_time)
    )
    MergedTable(f"{folder}/quarantine", _DEDUP_ORDER, ["well_id"]).merge(
        batch_df.filter(~has_time)
    )
