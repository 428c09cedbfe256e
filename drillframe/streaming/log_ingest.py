"""Watch a landing folder and append the records of each new XML well log to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from drillframe.execution import cached
from drillframe.plans.welllogs import blocks
from drillframe.sources.documents import (
    list_files,
    read_listed_files,
    limit_arrow_batch_size,
)
from drillframe.sources.runs import Run
from drillframe.streaming.sinks import appended_run, read_batches, write_file_batches
from drillframe.streaming.sources import read_file_listing_stream

HIDDEN = "hidden"

_RECORDS_SCHEMA = (
    "file_path string, block_no int, record_no int, header string, record string"
)
TABLE_SCHEMAS = {
    "statuses": (
        "file_path string, well_id bigint, modified_at timestamp, block_no int, status string"
    ),
    "records": _RECORDS_SCHEMA,
    "quarantine": _RECORDS_SCHEMA,
}


def start_log_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    drain: bool = False,
    files_per_batch: int | None = None,
    modified_at: Column | None = None,
) -> StreamingQuery:
    """Ingest every XML file under ``landing`` exactly once, regardless of file age.

    Valid records go to ``records``, those with more fields than their header to ``quarantine``,
    and file and block statuses to ``statuses``. Files must be moved into the folder atomically.
    Empty and hidden files are handled by ``audit_landing``. The stream polls the folder until
    stopped; with ``drain`` it stops after processing the available files.

    If the storage does not preserve file timestamps, pass a ``modified_at`` expression that
    derives them from ``file_path``.
    """
    listing_stream = read_file_listing_stream(
        spark, landing, blocks.XML_GLOB, ~_is_skipped()
    )

    def ingest_batch(listing: DataFrame, run: Run) -> None:
        documents = read_listed_files(listing, landing).withColumnRenamed(
            "content", "xml_text"
        )
        files = documents.withColumns(_file_metadata_columns(modified_at))
        with limit_arrow_batch_size(run.spark), cached(
            blocks.parse_xml_blocks(files)
        ) as parsed_df:
            tables = {
                "statuses": parsed_df,
                "records": blocks.explode_valid_records(parsed_df),
                "quarantine": blocks.overlong_records(parsed_df),
            }
            for name, df in tables.items():
                run.write(
                    name, df.select(*StructType.fromDDL(TABLE_SCHEMAS[name]).names)
                )

    return write_file_batches(
        listing_stream, ingest_batch, output, drain, files_per_batch
    )


def audit_landing(
    spark: SparkSession, landing: str, output: str, modified_at: Column | None = None
) -> DataFrame:
    """Record statuses for files that the stream skips, and return the newly added rows.

    Empty files are marked ``malformed``, and files whose name or folder starts with a dot or an
    underscore are marked ``hidden``. Either may be an upload in progress, so run this periodically
    alongside the stream rather than on every batch.
    """
    skipped_df = list_files(spark, landing, blocks.XML_GLOB).filter(_is_skipped())
    status = F.when(_is_hidden(), HIDDEN).otherwise(blocks.MALFORMED)
    statuses = skipped_df.withColumns(
        {**_file_metadata_columns(modified_at), "block_no": F.lit(0), "status": status}
    )
    existing_df = _read_audit_statuses(spark, output)
    with appended_run(spark, _get_audit_folder(output)) as run:
        new_df = statuses.join(existing_df, "file_path", "left_anti")
        return run.write("statuses", new_df.select(*existing_df.columns))


def read_ingested(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the current contents of the ``statuses``, ``records`` or ``quarantine`` table."""
    df = read_batches(spark, output, table, TABLE_SCHEMAS[table])
    return df.union(_read_audit_statuses(spark, output)) if table == "statuses" else df


def read_ingested_files(spark: SparkSession, output: str) -> DataFrame:
    """List the files ingested so far, with their row counts in ``records`` and ``quarantine``."""
    files = read_ingested(spark, output, "statuses").filter(F.col("block_no") <= 1)
    for table in ("records", "quarantine"):
        rows_by_file = read_ingested(spark, output, table).groupBy("file_path")
        files = files.join(
            rows_by_file.agg(F.count("*").alias(table)), "file_path", "left"
        )
    return files.fillna(0, ["records", "quarantine"]).drop("block_no", "status")


def summarize_wells(ingested_files: DataFrame) -> DataFrame:
    """Count files, files with no valid records, valid records and quarantined records per well."""
    return ingested_files.groupBy("well_id").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("records") == 0).alias("unused_files"),
        F.sum("records").alias("records"),
        F.sum("quarantine").alias("quarantined"),
        F.max("modified_at").alias("last_modified"),
    )


def _file_metadata_columns(modified_at: Column | None) -> dict[str, Column]:
    columns = {"well_id": blocks.extract_well_id(F.col("file_path"))}
    return columns if modified_at is None else {**columns, "modified_at": modified_at}


def _get_audit_folder(output: str) -> str:
    return f"{output}/audit"


def _read_audit_statuses(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(
        spark, _get_audit_folder(output), "statuses", TABLE_SCHEMAS["statuses"]
    )


def _is_hidden() -> Column:
    return F.col("file_path").rlike(r"(?:\A|/)(?:\.|_[^/=]*+(?:/|\z))")


def _is_skipped() -> Column:
    return _is_hidden() | (F.col("size") == 0)
