"""Tests for writing and reading WARC files, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
import os
import random
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from drillframe.llm import warc
from drillframe.llm.tables import SCHEMAS
from drillframe.llm.warc_records import GZIP_MAGIC, ArchiveFile, encode_record
from drillframe.sources.inline import create_dataframe
from tests.helpers import assert_rows_equal, write_files
from tests.llm.corpus import EDGE_CASE_TEXTS, with_placeholder_columns


def pages(spark, rows):
    df = create_dataframe(spark, rows, SCHEMAS["pages"]).repartition(3)
    return with_placeholder_columns(df, "payload", "content", "original")


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def members(seed, count):
    rng = random.Random(seed)
    blocks = (rng.randbytes(rng.randrange(4000)) + GZIP_MAGIC for _ in range(count))
    return [
        encode_record({"WARC-Type": "resource"}, block, level=0) for block in blocks
    ]


def read_in_ranges(data, size):
    splits = (
        (start, min(start + size, len(data))) for start in range(0, len(data), size)
    )
    return [
        record
        for split in splits
        for record in ArchiveFile(pa.BufferReader(data)).records(*split)
    ]


@pytest.mark.parametrize("size", [1009, 8192, 70_001, 10**7])
def test_splits_read_each_record_once_with_nested_archives(size):
    nested = encode_record(
        {"WARC-Type": "resource"}, b"".join(members("inner", 90)), level=0
    )
    encoded = [*members(1, 40), nested, *members(2, 40), nested]
    records = read_in_ranges(b"".join(encoded), size)
    assert [record.end for record in records] == list(accumulate(map(len, encoded)))
    assert all(record.headers for record in records)


def test_split_can_start_at_any_gzip_magic_byte():
    encoded = [
        encode_record({"WARC-Type": "resource"}, b"%d" % n, level=6) for n in range(4)
    ]
    records = read_in_ranges(b"".join(encoded), 1)
    assert [record.block for record in records] == [b"0", b"1", b"2", b"3"]


@pytest.mark.parametrize("size", [1009, 70_001, 10**7])
def test_reports_corrupt_records_once_without_losing_valid_records(size):
    encoded = members(3, 150)
    encoded[0] = b"not gzip"
    encoded[50] = encoded[50][:-20] + b"?" + encoded[50][-19:]
    encoded[100] = gzip.compress(b"gzip, but no record")
    encoded[149] = encoded[149][:-3]
    records = read_in_ranges(b"".join(encoded), size)
    assert [record.end for record in records] == list(accumulate(map(len, encoded)))
    assert [n for n, record in enumerate(records) if record.headers is None] == [
        0,
        50,
        100,
        149,
    ]


def test_edge_case_pages_round_trip(spark, output):
    texts = [*EDGE_CASE_TEXTS[1:], "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"]
    rows = [(-n, f"http://a.test/{n}ä", text) for n, text in enumerate(texts)]
    rows += [
        (None, None, "no id"),
        (2**63 - 1, "http://a.test/\r\nPage-ID: 5", "forged header"),
    ]
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    files = warc.write_archives(
        pages(spark, rows), output, captured_at=captured_at
    ).collect()
    assert sum(file.n_records for file in files) == len(rows)
    assert gzip.decompress(Path(output, files[0].file_path).read_bytes()).startswith(
        b"WARC/1.1"
    )

    rows[-1] = (2**63 - 1, "http://a.test/%0D%0APage-ID:%205", "forged header")
    actual = warc.read_archives(spark, output, split_bytes=5000)
    expected = [
        (page_id, url, html.encode(), sha1(html), captured_at)
        for page_id, url, html in rows
    ]
    actual = actual.select("page_id", "url", "payload", "payload_digest", "captured_at")
    assert_rows_equal(actual, expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, rows), output)


@pytest.mark.parametrize(
    ("min_bytes", "origins"), [(0, {1: 3, 2: 3, 4: 5}), (4, {1: 3, 2: 3})]
)
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, output, no_broadcasts, min_bytes, origins
):
    rows = [
        (1, "same"),
        (3, "same"),
        (3, "same"),
        (2, "same"),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    warc.write_archives(
        pages(spark, [(n, "u", html) for n, html in rows]), output, min_bytes
    )
    expected = [
        (n, len(html or ""), sha1(html or ""), record_type, origins.get(n))
        for n, html in rows
        for record_type in ["revisit" if n in origins else "response"]
    ]
    assert_rows_equal(
        warc.resolve_revisits(warc.read_archives(spark, output)).drop("url"), expected
    )


def test_task_retry_writes_no_duplicate_records(spark, output, monkeypatch):
    def crash_on_first_attempt(headers, block, level):
        if block.endswith(b"page 7") and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return encode_record(headers, block, level)

    monkeypatch.setattr(warc, "encode_record", crash_on_first_attempt)
    warc.write_archives(
        pages(spark, [(n, "u", f"page {n}") for n in range(50)]), output
    )
    assert_rows_equal(
        warc.read_archives(spark, output).select("page_id"), [(n,) for n in range(50)]
    )


def test_handles_third_party_corrupt_and_empty_archives(spark, tmp_path, output):
    header = b"WARC/1.0\r\nwarc-type:\r\n  warcinfo\r\nCONTENT-LENGTH:2\r\n\r\n"
    files = {
        "a/b.warc.gz": gzip.compress(header + b"hi\r\n\r\n") + b"junk",
        "empty.warc.gz": b"",
    }
    actual = warc.read_archives(spark, write_files(tmp_path / "in", files))
    assert_rows_equal(
        actual.select("record_type", "payload"),
        [("warcinfo", b"hi"), ("damaged", None)],
    )
    assert warc.write_archives(pages(spark, []), output).collect() == []
    assert warc.resolve_revisits(warc.read_archives(spark, output)).collect() == []
