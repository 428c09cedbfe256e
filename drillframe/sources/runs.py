"""Versioned job outputs that a rerun replaces atomically.

An output folder holds numbered runs: ``run-000001``, ``run-000002`` and so on. A job writes all
its tables to a new run, then commits it with a completion marker. The latest completed run is the
job's output, and the ``_CURRENT`` file points to it for readers in any language. Readers therefore
never see partial or mixed results, a failed job leaves the previous output intact, and no job has
to delete anything under a caller-supplied path.
"""

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drillframe.execution import default_settings
from drillframe.sources.storage import (
    create_folder,
    exists,
    list_folder,
    qualify_path,
    read_text_file,
    write_text_file,
    write_table,
)

COMPLETION_MARKER = "_COMPLETE.json"
CURRENT_POINTER = "_CURRENT"

_RUN_NAME_PATTERN = re.compile(r"run-(\d{6,})\n?")
_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"

log = logging.getLogger(__name__)


@dataclass
class Run:
    """A single job run: a folder of tables, plus metadata (``notes``) saved on completion."""

    spark: SparkSession
    output: str
    number: int
    notes: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table or folder in this run."""
        return f"{get_run_folder(self.output, self.number)}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        return write_table(df, self.path(name))

    def write_together(
        self, df: DataFrame, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Write several tables, each with its own columns, in one pass over an expensive DataFrame.

        The ``table`` column routes each row to the partition ``tables/table=<name>``.
        """
        # One concurrent writer per table avoids sorting each task's rows by table.
        with default_settings(
            self.spark, {_MAX_WRITERS_CONF_KEY: str(len(tables) + 1)}
        ):
            df.write.partitionBy("table").parquet(self.path("tables"))
        for name, columns in tables.items():
            create_folder(self.spark, self.path(f"tables/table={name}"))
            self.notes.setdefault("tables", {})[name] = df.select(
                *columns
            ).schema.jsonValue()

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from this run."""
        if schema := self.notes.get("tables", {}).get(name):
            reader = self.spark.read.schema(StructType.fromJson(schema))
            return reader.parquet(self.path(f"tables/table={name}"))
        return self.spark.read.parquet(self.path(name))

    def build_on(self, run_numbers: Sequence[int]) -> None:
        """Record that this run appends to the given earlier runs instead of replacing them."""
        spans: list[list[int]] = []
        for number in run_numbers:
            if spans and spans[-1][1] == number:
                spans[-1][1] += 1
            else:
                spans.append([number, number + 1])
        self.notes["builds_on"] = spans

    @property
    def parts(self) -> list[int]:
        """Return the run numbers that make up this output, oldest first and this run last."""
        spans = self.notes.get("builds_on", [])
        return [*(number for span in spans for number in range(*span)), self.number]


def get_run_folder(output: str, number: int) -> str:
    """Return the folder path for a run number."""
    return f"{output}/run-{number:06d}"


@contextmanager
def new_run(spark: SparkSession, output: str) -> Iterator[Run]:
    """Create the next run and commit it as current if the block exits without an error.

    Concurrent writers to the same output folder are not supported.
    """
    output = qualify_path(spark, output)
    run = Run(spark, output, _find_last_run_number(spark, output) + 1)
    folder = create_folder(spark, get_run_folder(output, run.number))
    yield run
    write_text_file(spark, run.path(COMPLETION_MARKER), json.dumps(run.notes))
    write_text_file(
        spark, f"{output}/{CURRENT_POINTER}", folder.rpartition("/")[2] + "\n"
    )
    log.info("completed %s", folder)


def find_current_run(spark: SparkSession, output: str) -> Run | None:
    """Return the latest completed run, or ``None`` if there is none."""
    output = qualify_path(spark, output)
    for number in range(_find_last_run_number(spark, output), 0, -1):
        if notes := read_text_file(
            spark, f"{get_run_folder(output, number)}/{COMPLETION_MARKER}"
        ):
            return Run(spark, output, number, json.loads(notes))
    return None


def get_current_run(spark: SparkSession, output: str) -> Run:
    """Return the latest completed run, raising ``FileNotFoundError`` if there is none."""
    run = find_current_run(spark, output)
    if run is None:
        raise FileNotFoundError(f"{output} holds no complete run")
    return run


def list_superseded_runs(spark: SparkSession, output: str) -> list[str]:
    """List older run folders that the current output does not reference and are safe to delete."""
    current = get_current_run(spark, output)
    referenced_runs = set(current.parts)
    return [
        get_run_folder(current.output, number)
        for number in sorted(_list_run_numbers(spark, output))
        if number < current.number and number not in referenced_runs
    ]


def _find_last_run_number(spark: SparkSession, output: str) -> int:
    """Find the highest run number, probing forward from ``_CURRENT`` to avoid listing all runs."""
    match = _RUN_NAME_PATTERN.fullmatch(
        read_text_file(spark, f"{output}/{CURRENT_POINTER}") or ""
    )
    number = (
        int(match[1]) if match else max(_list_run_numbers(spark, output), default=0)
    )
    while exists(spark, get_run_folder(output, number + 1)):
        number += 1
    return number


def _list_run_numbers(spark: SparkSession, output: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_RUN_NAME_PATTERN.fullmatch, list_folder(spark, output))
        if match
    ]
