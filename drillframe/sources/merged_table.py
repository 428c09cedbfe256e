"""A Parquet table whose upsert cost scales with the batch size rather than the table size.

Each merge appends its deduplicated rows as a new part, and readers keep the latest version of each
key (merge-on-read). Once there are many parts, the recent ones are compacted into one. An older
part is included only when the newer ones add up to its size, so a row is rewritten about once
each time the table doubles.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drillframe.operators.latest import get_latest_per_key
from drillframe.sources.runs import (
    Run,
    get_current_run,
    find_current_run,
    new_run,
    get_run_folder,
)
from drillframe.sources.storage import stored_bytes

MAX_PARTS = 32


@dataclass(frozen=True)
class MergedTable:
    """A table with one current row per value of ``keys``: the row with the highest ``order``.

    Each merge is committed atomically as one run in ``folder``, so a failed merge has no effect.
    """

    folder: str
    keys: Sequence[str]
    order: Sequence[str]

    def merge(self, updates_df: DataFrame, notes: Mapping | None = None) -> None:
        """Upsert rows into the table, storing ``notes`` in the same commit."""
        spark = updates_df.sparkSession
        rule = {"keys": list(self.keys), "order": list(self.order)}
        previous = find_current_run(spark, self.folder)
        if previous and previous.notes.get("rule") != rule:
            raise ValueError(
                f"{self.folder} is merged by {previous.notes.get('rule')}, not {rule}"
            )
        parts, sizes = (
            (previous.parts, previous.notes["sizes"]) if previous else ([], [])
        )
        num_retained = _count_parts_to_keep(sizes)
        if num_retained < len(parts):
            updates_df = updates_df.unionByName(_read(previous, parts[num_retained:]))
        with new_run(spark, self.folder) as run:
            part_df = run.write("rows", get_latest_per_key(updates_df, **rule))
            run.build_on(parts[:num_retained])
            sizes = [*sizes[:num_retained], stored_bytes(spark, run.path("rows"))]
            run.notes.update(
                notes or {}, rule=rule, schema=part_df.schema.jsonValue(), sizes=sizes
            )


def read_merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table as of its last committed merge. Filters on key columns are pushed down."""
    run = get_current_run(spark, folder)
    versions = _read(run, run.parts)
    return (
        versions
        if len(run.parts) == 1
        else get_latest_per_key(versions, **run.notes["rule"])
    )


def _count_parts_to_keep(sizes: Sequence[int]) -> int:
    if len(sizes) < MAX_PARTS:
        return len(sizes)
    compactable_indices = (
        i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
    )
    return next(compactable_indices, len(sizes) - 1)


def _read(run: Run, parts: Sequence[int]) -> DataFrame:
    paths = [f"{get_run_folder(run.output, number)}/rows" for number in parts]
    return run.spark.read.schema(StructType.fromJson(run.notes["schema"])).parquet(
        *paths
    )
