"""File system helpers for shared storage and job scratch space.

Functions that take a SparkSession use the Hadoop FileSystem API, with the same schemes, endpoints
and credentials as Spark's own reads and writes. Those that take an Arrow file system are for
executor tasks that process whole documents, where no session is available.
"""

import re
import tempfile
import uuid
from functools import cache
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

# Underscore-prefixed names are not hidden if they contain "="; in-progress copies are hidden.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:\A|/)(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(?:/|\Z)"
)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, so tasks use the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and any missing parents, and return its qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def list_hidden_files(scan_df: DataFrame, folder: str) -> list[str]:
    """List the non-empty hidden files that a recursive scan of ``folder`` skips.

    Spark's file sources ignore names that start with a dot or an underscore. The tree is walked
    only if it contains more files than the scan. Paths are sorted and relative to the folder.
    """
    file_system, root = _resolve_hadoop_path(scan_df.sparkSession, folder)
    if file_system.getContentSummary(root).getFileCount() == len(
        scan_df._jdf.inputFiles()
    ):
        return []
    hidden_files, folders = [], [("", root)]
    while folders:
        prefix, parent = folders.pop()
        for entry in file_system.listStatus(parent):
            path = prefix + entry.getPath().getName()
            if entry.isDirectory():
                folders.append((f"{path}/", entry.getPath()))
            elif _HIDDEN_PATH_PATTERN.search(path) and entry.getLen():
                hidden_files.append(path)
    return sorted(hidden_files)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, or overwrite it in place if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    is_new = not file_system.exists(hadoop_path)
    write_path = (
        hadoop_path.suffix(f".{uuid.uuid4().hex}.draft") if is_new else hadoop_path
    )
    stream = file_system.create(write_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if is_new and not file_system.rename(write_path, hadoop_path):
        raise OSError(f"cannot create {path}")


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the path within it."""
    scheme, rest = qualified_path.split(":", 1)
    if scheme == "file":
        return LocalFileSystem(), rest
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def read_file(file_system: FileSystem, path: str) -> bytes:
    """Read a file's raw bytes."""
    with file_system.open_input_file(path) as stream:
        return stream.read()


def create_file(file_system: FileSystem, path: str, content: bytes) -> None:
    """Create a file atomically, or do nothing if it already exists."""
    if file_system.get_file_info(path).type != FileType.NotFound:
        return
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def scanned_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a column with each row's source file path, relative to ``folder``."""
    prefix = qualify_path(spark, folder).rstrip("/") + "/"
    depth = len(re.findall("/+", prefix))
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]+/+){{{depth}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, where every executor can reach it."""
    root = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share"
            )
        root = _get_local_scratch_dir()
    return qualify_path(spark, f"{root}/{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table that survives executor loss, and read it back."""
    return write_table(df, new_scratch_path(df.sparkSession, "table"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame backed by the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


@cache
def _get_local_scratch_dir() -> str:
    return "file:" + tempfile.mkdtemp(prefix="drillframe-")
