"""Write web pages as WARC archives, and read archives of any size in parallel.

Gzip files are normally not splittable. In a ``.warc.gz`` file, however, each record is a separate
gzip member, so a task can start at any offset and scan to the next member without an index.
"""

import base64
import hashlib
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from drillframe.execution import core_count, spread
from drillframe.llm.joins import prepare_build_side
from drillframe.llm.warc_records import BLANK_LINE, ArchiveFile, Record, encode_record
from drillframe.sources.documents import list_files
from drillframe.sources.storage import (
    create_folder,
    list_folder,
    resolve_arrow_path,
    materialize,
    qualify_path,
)

DAMAGED = "damaged"

_NO_URL = "urn:x-unknown"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "http_headers": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the ``response``
    and the others become ``revisit`` records that reference it. Rows with that same ID or a null ID
    are also written as responses. Spaces and control characters in URLs are percent-encoded, and
    null URLs round-trip as null.

    Returns the ``file_path`` and ``n_records`` of each file. Files are committed atomically, and a
    retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_payloads = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    # Deduplicate on SHA-256 because the SHA-1 used for WARC digests is not collision resistant.
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    keys = page_payloads.where(F.octet_length("payload") >= min_revisit_bytes).select(
        "page_id", content_hash
    )
    keys = materialize(keys.distinct())
    n_copies = F.count("*").alias("copies")
    originals = keys.groupBy("content").agg(
        F.max("page_id").alias("original"), n_copies
    )
    originals = materialize(originals.where("copies > 1").drop("copies"))
    revisits = prepare_build_side(
        keys.join(originals, "content").where("page_id < original"), 48
    )

    records = spread(page_payloads, "page_id").select("*", content_hash)
    records = records.join(revisits, ["page_id", "content"], "left")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, folder=create_folder(spark, folder), date=date, level=level
    )
    output_records = records.select("page_id", "url", "payload", "original")
    return materialize(
        output_records.mapInArrow(write_partition, "file_path string, n_records bigint")
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all ``*.warc.gz`` files under a folder as independent byte-range splits.

    Returns one row per record with its location (``file_path``, ``offset``, ``stored_bytes``),
    ``record_type``, ``record_id``, ``refers_to_id``, ``page_id``, ``url``, ``captured_at``, the raw
    ``http_headers`` and ``payload``, and the base32 SHA-1 ``payload_digest``. The digest is read
    from the header for revisits and computed otherwise. A corrupt byte range produces a row of type
    ``damaged``, and reading resumes after it.

    ``split_bytes`` defaults to ``spark.sql.files.maxPartitionBytes`` and does not affect results.
    """
    folder = qualify_path(spark, folder)
    split_bytes = split_bytes or spark._jconf.filesMaxPartitionBytes()
    files = materialize(list_files(spark, folder, "*.warc.gz").where("size > 0"))
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    splits = files.select("*", start_offsets.alias("start")).select(
        "file_path", "start", F.least(F.col("start") + split_bytes, "size").alias("end")
    )
    n_partitions = math.ceil(total_bytes / spark._jconf.filesMaxPartitionBytes())
    records = splits.repartition(max(n_partitions, core_count(spark))).mapInArrow(
        partial(_read_ranges, folder=folder), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("captured_at", F.try_to_timestamp("captured_at"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build a capture index from ``read_archives`` output, joining revisits to their responses.

    Returns ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``,
    ``record_type``, ``refers_to`` (the response's ``page_id``, for revisits) and ``url``. A revisit
    with no matching response keeps its declared digest and has a null ``payload_bytes``.
    """
    captures = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            *(
                "page_id",
                "payload_digest",
                "record_type",
                "url",
                "record_id",
                "refers_to_id",
            ),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        )
    )
    responses = captures.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes")
    revisits = revisits.join(materialize(originals), "refers_to_id", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _build_page_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    page_id, url, payload, original_id = page.values()
    digest = _sha1(payload)
    url = (
        _NO_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_template % len(payload) + BLANK_LINE
    if original_id is None:
        return headers, block + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
    }
    return headers | revisit_headers, block


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_system, root = resolve_arrow_path(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(encode_record(*_build_page_record(page, date), level))
            n_records += 1
    file_system.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"file_path": [file_name], "n_records": [n_records]})


def _read_ranges(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_path(folder)
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{split['file_path']}") as file:
            for record in ArchiveFile(file).records(split["start"], split["end"]):
                rows.append({"file_path": split["file_path"], **_record_to_row(record)})
                buffered_bytes += len(record.block) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict:
    location = {"offset": record.offset, "stored_bytes": record.end - record.offset}
    if (headers := record.headers) is None:
        return location | {"record_type": DAMAGED}
    http_headers, payload = None, record.block
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = record.block.partition(BLANK_LINE)
        http_headers = raw_headers.decode("latin-1")
    record_type = headers.get("warc-type")
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    page_id = headers.get("page-id", "")
    url = headers.get("warc-target-uri")
    is_valid_id = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return location | {
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "refers_to_id": headers.get("warc-refers-to"),
        "page_id": int(page_id) if is_valid_id else None,
        "url": None if url == _NO_URL else url,
        "captured_at": headers.get("warc-date"),
        "http_headers": http_headers,
        "payload_digest": (
            declared_digest if record_type == "revisit" else _sha1(payload)
        ),
        "payload": payload,
    }
