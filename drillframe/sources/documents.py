"""List, read and write folder trees of many small documents on the executors.

Spark's file sources keep the whole listing on the driver and skip empty files, and its file sinks
commit folders sequentially. A batch of well logs contains millions of small files, each of which
must be accounted for, so this module represents the listing as a regular DataFrame.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillframe.execution import core_count, default_settings
from drillframe.functions.numbers import sum_or_zero
from drillframe.sources.inline import create_dataframe
from drillframe.sources.storage import (
    create_file,
    create_folder,
    resolve_arrow_path,
    materialize,
    qualify_path,
    read_file,
)

_FILE_SCHEMA = "file_path string, modified_at timestamp"
_LISTING_SCHEMA = (
    "file_path string, size bigint, modified_at timestamp, is_folder boolean"
)
_LISTING_BATCH = 10_000
_READ_BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 16 << 10
# In each step, a task descends until a level has more folders than this limit; those folders are
# then repartitioned. This keeps listing parallel even when the tree is skewed toward one well.
_LISTING_MAX_WIDTHS = (64, 64, math.inf)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the files under ``folder`` whose names match a glob pattern.

    Returns ``file_path`` (relative to the folder), ``size`` and ``modified_at``. Unlike Spark's
    file sources, this includes names that start with a dot or an underscore.
    """
    return list_files_per_tick(spark.range(1, numPartitions=1), folder, pattern)


def list_files_per_tick(ticks: DataFrame, folder: str, pattern: str = "*") -> DataFrame:
    """Return a fresh ``list_files`` listing for each row of ``ticks``, which may be a stream."""
    spark = ticks.sparkSession
    folder = qualify_path(spark, folder)
    if _get_file_info(folder).type != FileType.Directory:
        raise FileNotFoundError(f"there is no folder {folder}")
    entries = ticks.select(
        F.lit("").alias("file_path"),
        F.lit(None).cast("bigint").alias("size"),
        F.lit(None).cast("timestamp").alias("modified_at"),
        F.lit(True).alias("is_folder"),
    )
    for max_width in _LISTING_MAX_WIDTHS:
        expand_folders = partial(
            _expand_folders, folder=folder, pattern=pattern, max_width=max_width
        )
        listing = entries.mapInArrow(expand_folders, _LISTING_SCHEMA)
        entries = listing.repartition(core_count(spark), "file_path")
    return listing.drop("is_folder")


def read_documents(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read a file, or a folder's matching files, as ``file_path``, ``modified_at``, ``content``."""
    path = qualify_path(spark, path)
    if not (file_info := _get_file_info(path)).is_file:
        return read_listed_files(materialize(list_files(spark, path, pattern)), path)
    folder, _, name = path.rpartition("/")
    return _with_content(
        create_dataframe(spark, [(name, file_info.mtime)], _FILE_SCHEMA), folder
    )


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read the files in a materialized listing of ``folder``, with the ``read_documents`` schema.

    The partition count is based on total file size, and a retried task reads the same files.
    """
    spark = listing.sparkSession
    (total_cost_bytes,) = listing.agg(
        sum_or_zero(F.col("size") + _OPEN_COST_BYTES)
    ).first()
    num_partitions = max(core_count(spark), math.ceil(total_cost_bytes / _TASK_BYTES))
    files = listing.drop("size").repartition(num_partitions, "file_path")
    return _with_content(files, qualify_path(spark, folder))


def write_documents(df: DataFrame, folder: str, path: str, content: str) -> DataFrame:
    """Write column ``content`` to the file under ``folder`` named by column ``path``, if not null.

    Returns the DataFrame without the content column. Files are written lazily when that result is
    evaluated, so save it as their index. A retried task skips files it has already written.
    """
    folder = create_folder(df.sparkSession, folder)
    write_files = partial(_write_files, folder=folder, path=path, content=content)
    return df.withColumn(content, F.col(content).cast("binary")).mapInArrow(
        write_files, df.drop(content).schema
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about one megabyte.

    Each Python step of a task runs in a process that holds several copies of its batch, and by
    default a batch contains thousands of documents. Documents above the limit are not split.
    """
    return default_settings(spark, {_BATCH_BYTES_CONF_KEY: str(_READ_BATCH_BYTES)})


def _with_content(files: DataFrame, folder: str) -> DataFrame:
    return files.mapInArrow(
        partial(_read_files, folder=folder), f"{_FILE_SCHEMA}, content binary"
    )


def _get_file_info(qualified_path: str) -> FileInfo:
    file_system, path = resolve_arrow_path(qualified_path)
    return file_system.get_file_info(path)


def _expand_folders(
    batches: Iterable[pa.RecordBatch], folder: str, pattern: str, max_width: float
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_path(folder)
    root = root.rstrip("/")
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        folders = batch["file_path"].filter(batch["is_folder"]).to_pylist()
        entry_iter = (
            {
                "file_path": entry.path[len(root) :].lstrip("/"),
                "size": entry.size,
                "modified_at": entry.mtime,
                "is_folder": not entry.is_file,
            }
            for relative_path in folders
            for entry in _walk(
                file_system, f"{root}/{relative_path}", pattern, max_width
            )
        )
        while entries := list(islice(entry_iter, _LISTING_BATCH)):
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _walk(
    file_system: FileSystem, folder: str, pattern: str, max_width: float
) -> Iterator[FileInfo]:
    """Yield matching files breadth-first, then the folders of a level exceeding ``max_width``."""
    frontier = [FileInfo(folder, FileType.Directory)]
    while 0 < len(frontier) <= max_width:
        parents, frontier = frontier, []
        for parent in parents:
            for entry in file_system.get_file_info(FileSelector(parent.path)):
                if entry.type == FileType.Directory:
                    frontier.append(entry)
                elif entry.is_file and fnmatchcase(entry.base_name, pattern):
                    yield entry
    yield from frontier


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_path(folder)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, relative_path in enumerate(batch["file_path"].to_pylist(), start=1):
            contents.append(read_file(file_system, f"{root}/{relative_path}"))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _READ_BATCH_BYTES or end == len(batch):
                files = batch[end - len(contents) : end]
                yield files.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, path: str, content: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_path(folder)
    for batch in batches:
        for relative_path, data in zip(
            batch[path].to_pylist(), batch[content], strict=True
        ):
            if relative_path is None:
                continue
            if ".." in relative_path.split("/"):
                raise ValueError(f"{relative_path!r} would lie outside {folder}")
            create_file(file_system, f"{root}/{relative_path}", data.as_py())
        yield batch.drop_columns(content)
