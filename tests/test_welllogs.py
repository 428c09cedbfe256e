"""The well-log jobs against plain Python, on odd documents and on a whole delivery."""

import csv
import os
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from drillframe.plans.welllogs import blocks, convert, loads, queries, series
from drillframe.sources import documents
from drillframe.sources.log_xml import _parse_document_batch
from drillframe.sources.runs import get_current_run
from drillframe.sources.storage import create_file
from tests import plain_logs
from tests.helpers import (
    assert_rows_equal,
    at,
    count_shuffled_rows,
    store_table,
    read_stored_rows,
    table,
    write_files,
)
from tests.plain_logs import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_FILES,
    parse_blocks,
    parse_aware_timestamp,
    make_log_xml,
    number,
)

OVERLONG_RECORDS = [
    ("a/plain.xml", 1, 3, "Time,Depth, spp ,RES.DEEP,SPP,", "1,2,3,4,5,6,7")
]
REJECTED_BLOCKS = [
    ("b/ampersand.xml", 0, "malformed"),
    ("b/cut.xml", 0, "malformed"),
    ("b/empty.xml", 0, "malformed"),
    ("b/unbound.xml", 0, "malformed"),
    ("b/other.xml", 0, "no_log"),
    ("b/root-is-log.xml", 0, "no_log"),
    ("b/nested.xml", 1, "header_missing"),
    ("b/nested.xml", 4, "header_empty"),
]


@pytest.fixture(scope="module", params=["odd documents", "delivery"])
def folder(request, tmp_path_factory, data_dir):
    if request.param == "delivery":
        return data_dir
    return store_table(
        tmp_path_factory.mktemp("logs"), "well_log_files", EDGE_CASE_FILES
    )


@pytest.fixture(scope="module")
def files(folder):
    return read_stored_rows(folder, "well_log_files")


@pytest.fixture(autouse=True)
def nothing_is_cached(spark, monkeypatch):
    """Disallow persist(): caching parsed logs would duplicate the dataset on the executors."""
    monkeypatch.setattr(type(spark.range(0)), "persist", None)


@pytest.fixture
def tree(files, tmp_path):
    return write_files(
        tmp_path / "tree", {file["file_path"]: file["xml_text"] for file in files}
    )


def test_profile_includes_every_file(spark, files, tree):
    assert_rows_equal(
        blocks.profile_xml_files(blocks.read_xml_logs(spark, tree)),
        map(plain_logs.stock, files),
    )


def test_statuses_and_record_counts(spark, folder, files):
    def compute_counts(block):
        channel_count = len(block.names)
        field_counts = [text.count(",") + 1 for _, text in block.records]
        short_count = sum(n < channel_count for n in field_counts)
        overlong_count = sum(n > channel_count for n in field_counts)
        return (
            channel_count,
            len(block.data) - len(field_counts),
            len(field_counts),
            short_count,
            overlong_count,
        )

    expected = [
        (
            *block.key,
            block.status,
            *(compute_counts(block) if block.status == "ok" else [None] * 5),
        )
        for block in parse_blocks(files)
    ]
    assert_rows_equal(queries.validated_blocks(spark, folder), expected)


def test_headers(spark, folder, files):
    expected = [
        (*block.key, *channel)
        for block in parse_blocks(files)
        for channel in enumerate(block.names, 1)
    ]
    assert_rows_equal(queries.header_channels(spark, folder), expected)


def test_data_elements(spark, folder, files):
    expected = [
        (*block.key, element_no, block.status, text)
        for block in parse_blocks(files)
        for element_no, text in enumerate(block.data, 1)
    ]
    assert_rows_equal(queries.data_elements(spark, folder), expected)


def test_records_and_their_fields(spark, folder, files):
    records = [
        (*block.key, *record)
        for block in parse_blocks(files)
        for record in block.records
    ]
    assert_rows_equal(
        queries.log_records(spark, folder), [(*r, r[3].count(",") + 1) for r in records]
    )
    fields = [
        (*r[:3], *field) for r in records for field in enumerate(r[3].split(","), 1)
    ]
    assert_rows_equal(queries.record_fields(spark, folder), fields)


def test_long_table(spark, folder, files):
    expected = [
        (
            *block.key,
            record_no,
            channel_no,
            block.file["well_id"],
            name,
            field,
            number(field),
        )
        for block in parse_blocks(files)
        for record_no, _, fields in block.fitting
        for channel_no, (name, field) in enumerate(
            zip(block.names, fields, strict=True), 1
        )
    ]
    assert_rows_equal(queries.long_table(spark, folder), expected)


def test_wide_table(spark, folder, files):
    expected = []
    for block in parse_blocks(files):
        names = [name.strip(" ").lower() for name in block.names]
        for record_no, _, fields in block.fitting:
            first_by_channel = dict(zip(reversed(names), reversed(fields), strict=True))
            values = [
                number(first_by_channel.get(channel.lower()))
                for channel in loads.DEFAULT_CHANNELS
            ]
            well_id = block.file["well_id"]
            expected.append(
                (
                    *block.key,
                    record_no,
                    well_id,
                    parse_aware_timestamp(first_by_channel.get("time")),
                    *values,
                )
            )
    assert_rows_equal(queries.wide_table(spark, folder), expected)


def test_channel_catalog(spark, folder, files):
    parsed_blocks, expected = parse_blocks(files), []
    for channel in {name for block in parsed_blocks for name in block.names}:
        matching_blocks = [block for block in parsed_blocks if channel in block.names]
        values = [
            field
            for block in matching_blocks
            for _, _, fields in block.fitting
            for name, field in zip(block.names, fields, strict=True)
            if name == channel and field
        ]
        numeric_values = [value for value in map(number, values) if value is not None]
        distinct_counts = [
            len({block.file[key] for block in matching_blocks})
            for key in ("well_id", "file_path")
        ]
        min_max = min(numeric_values, default=None), max(numeric_values, default=None)
        expected.append(
            (channel, *distinct_counts, len(values), len(numeric_values), *min_max)
        )
    assert_rows_equal(queries.channel_catalog(spark, folder), expected)


def test_catalog_counts_duplicate_and_null_file_paths_once(spark, tmp_path_factory):
    # Synthetic input files.
    input_files = [
        ("a.xml", 1, make_log_xml("A,B,A", "1,x,3")),
        ("a.xml", 1, make_log_xml("A,B,A", "1,x,3")),
        ("a.xml", 1, make_log_xml("B,C", "1,2,3", "5")),
        ("a.xml", 2, make_log_xml("C,")),
        ("b.xml", 1, make_log_xml("C,B,A")),
        ("c.xml", 1, None),
        ("d.xml", None, make_log_xml("D", "7")),
        (None, None, make_log_xml("A,D", "-1,")),
        (None, None, make_log_xml("D")),
    ]
    expected = [
        ("A", 1, 3, 5, 5, -1.0, 3.0),
        ("B", 1, 2, 3, 1, 5.0, 5.0),
        ("C", 2, 3, 0, 0, None, None),
        ("D", 0, 2, 1, 1, 7.0, 7.0),
        ("", 1, 1, 0, 0, None, None),
    ]
    rows = [
        dict(zip(("file_path", "well_id", "xml_text"), row, strict=True))
        for row in input_files
    ]
    for input_rows, expected_catalog in ((rows, expected), ([], [])):
        input_dir = store_table(
            tmp_path_factory.mktemp("logs"), "well_log_files", input_rows
        )
        assert_rows_equal(queries.channel_catalog(spark, input_dir), expected_catalog)


def test_catalog_avoids_shuffling_one_row_per_file_and_channel(spark, tmp_path):
    file_count, channel_count = 1_000, 50
    line = ",".join(map(str, range(channel_count)))
    rows = [
        {
            "file_path": f"{index}.xml",
            "well_id": index % 4,
            "xml_text": make_log_xml(line, line),
        }
        for index in range(file_count)
    ]
    catalog_df = queries.channel_catalog(
        spark, store_table(tmp_path, "well_log_files", rows)
    )
    assert 0 < count_shuffled_rows(catalog_df) < file_count * channel_count / 4


def test_conversion_writes_one_csv_per_block(spark, files, tree, output):
    run = convert.convert_xml_to_csv(spark, tree, output)
    assert_rows_equal(
        convert.read_converted_lines(spark, output),
        plain_logs.expected_csv_lines(files),
    )

    csv_paths = {
        (row.file_path, row.block_no): row.csv_path
        for row in run.read("index").collect()
    }
    for block in parse_blocks(files):
        if block.status == "ok":
            path = Path(output, "run-000001", "csv", csv_paths.pop(block.key))
            with path.open(newline="", encoding="utf-8") as stream:
                header, *records = csv.reader(stream)
            assert header == block.names
            assert records == [
                [field or "" for field in row[2]] for row in block.fitting
            ]
    assert not csv_paths


def test_conversion_reports_rejects_and_rerun_replaces_output(spark, tmp_path, output):
    run = convert.convert_xml_to_csv(
        spark, write_files(tmp_path / "a", EDGE_CASE_DOCUMENTS), output
    )
    assert_rows_equal(run.read("rejected"), REJECTED_BLOCKS)
    assert_rows_equal(run.read("quarantine"), OVERLONG_RECORDS)

    corrected_dir = write_files(tmp_path / "b", {"top.xml": make_log_xml("B", "2")})
    convert.convert_xml_to_csv(spark, corrected_dir, output)
    lines_df = convert.read_converted_lines(spark, output)
    assert_rows_equal(lines_df, [("top.xml", 1, 0, "B"), ("top.xml", 1, 1, "2")])
    assert_rows_equal(get_current_run(spark, output).read("rejected"), [])


def test_conversion_recovers_from_worker_crash_during_write(
    spark, tmp_path, output, monkeypatch
):
    def create_file_then_crash(file_system, path, content):
        create_file(file_system, path, content)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    monkeypatch.setattr(documents, "create_file", create_file_then_crash)
    run = convert.convert_xml_to_csv(
        spark, write_files(tmp_path / "in", EDGE_CASE_DOCUMENTS), output
    )
    expected = plain_logs.expected_csv_lines(EDGE_CASE_FILES)
    assert_rows_equal(convert.read_converted_lines(spark, output), expected)
    assert_rows_equal(
        run.read("index").drop("csv_path"), {line[:2] for line in expected}
    )


def test_conversion_accepts_single_file(spark, tmp_path, output):
    input_dir = write_files(
        tmp_path / "in",
        {"a.xml": make_log_xml("A,B", "1"), "b.xml": make_log_xml("C", "2")},
    )
    convert.convert_xml_to_csv(spark, f"{input_dir}/a.xml", output)
    lines_df = convert.read_converted_lines(spark, output)
    assert_rows_equal(lines_df, [("a.xml", 1, 0, "A,B"), ("a.xml", 1, 1, "1,")])


def test_conversion_output_is_empty_without_valid_blocks(spark, tmp_path, output):
    convert.convert_xml_to_csv(
        spark, write_files(tmp_path / "in", {"a.xml": ""}), output
    )
    assert_rows_equal(convert.read_converted_lines(spark, output), [])


def test_files_are_read_with_declared_encoding(spark, tmp_path):
    def make_xml_with_encoding(encoding):
        return f'<?xml version="1.0" encoding="{encoding}"?>{make_log_xml("Tø", "1")}'

    contents = {
        f"well-0007/{name}.XML": make_xml_with_encoding(name).encode(name)
        for name in ("utf-16", "iso-8859-1")
    }
    input_dir = write_files(
        tmp_path, contents | {"unknown.xml": make_xml_with_encoding("no-such-encoding")}
    )
    blocks_df = blocks.parse_xml_blocks(blocks.read_xml_logs(spark, input_dir))
    expected = [(7, "ok", "Tø"), (7, "ok", "Tø"), (None, "malformed", None)]
    assert_rows_equal(blocks_df.select("well_id", "status", "header"), expected)


@pytest.mark.parametrize("encoding", ["Shift_JIS", "GB2312", "ISO-2022-JP"])
def test_multi_byte_encodings_and_underscore_names_are_converted(
    spark, tmp_path, output, encoding
):
    text = f'<?xml version="1.0" encoding="{encoding}"?>{make_log_xml("深度", "1")}'
    input_dir = write_files(tmp_path / "in", {"_rig/_0001.xml": text.encode(encoding)})
    convert.convert_xml_to_csv(spark, input_dir, output)
    lines_df = convert.read_converted_lines(spark, output)
    assert_rows_equal(
        lines_df, [("_rig/_0001.xml", 1, 0, "深度"), ("_rig/_0001.xml", 1, 1, "1")]
    )


def test_external_xml_entities_are_rejected(spark, tmp_path):
    doctype = f'<!DOCTYPE logs [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]>'
    input_dir = write_files(
        tmp_path, {"private.txt": "1", "a.xml": doctype + make_log_xml("A", "&e;")}
    )
    blocks_df = blocks.parse_xml_blocks(blocks.read_xml_logs(spark, input_dir))
    assert_rows_equal(blocks_df.select("status", "records"), [("malformed", None)])


def test_validation_quarantines_rejected_files_and_blocks(spark, output):
    loads.validate_logs(table(spark, "well_log_files", EDGE_CASE_FILES), output)
    assert_rows_equal(
        get_current_run(spark, output).read("quarantine"), REJECTED_BLOCKS
    )


@pytest.mark.parametrize("load", [loads.load_long_table, loads.load_wide_table])
def test_loads_quarantine_overlong_records(spark, output, load):
    load(table(spark, "well_log_files", EDGE_CASE_FILES), output)
    assert_rows_equal(
        get_current_run(spark, output).read("quarantine"), OVERLONG_RECORDS
    )


def test_wide_table_accepts_custom_channels_with_distinct_names(spark, output):
    files_df = table(
        spark, "well_log_files", [{"xml_text": make_log_xml("x,A.b", "1,2")}]
    )
    wide_df = loads.load_wide_table(files_df, output, ["a.B", "X", "absent"])
    assert_rows_equal(wide_df.select("a_b", "x", "absent"), [(2.0, 1.0, None)])
    with pytest.raises(ValueError, match="distinct column names"):
        loads.load_wide_table(files_df, output, ["a.b", "A_B"])


def test_csv_logs_are_parsed_with_per_file_headers(spark, tmp_path, output):
    contents = {
        "well-1/a.csv": "Time,DEPTH,swab\r\n2024-09-02T01:00:00+01:00,1,2\r\n\r\n,1,2,3\r\nx, 4 ",
        "well-2/b.csv": " Swab ,other,depth,Depth\n5,6,NaN,7\n \n",
        "well-2/header-only.csv": "Time,Depth\n",
        "well-2/empty.csv": "",
    }
    files_df = blocks.read_csv_logs(spark, write_files(tmp_path / "in", contents))
    expected = [
        ("well-1/a.csv", 1, 1, at(0), 1.0, 2.0),
        ("well-1/a.csv", 3, 1, None, 4.0, None),
        ("well-2/b.csv", 1, 2, None, None, 5.0),
        ("well-2/b.csv", 2, 2, None, None, None),
    ]
    assert_rows_equal(
        loads.load_csv_logs(files_df, output, ["depth", "swab"]), expected
    )
    quarantine_df = get_current_run(spark, output).read("quarantine")
    assert_rows_equal(
        quarantine_df, [("well-1/a.csv", 1, 2, "Time,DEPTH,swab", ",1,2,3")]
    )


def test_merge_is_order_independent_and_idempotent(spark, files, output):
    newest_first = sorted(files, key=lambda file: file["modified_at"], reverse=True)
    for batch in (newest_first[::2], newest_first[1::2], newest_first[::3]):
        series.merge_log_files(table(spark, "well_log_files", batch), output)
    assert_rows_equal(
        series.read_log_series(spark, output), plain_logs.expected_merged_series(files)
    )


def test_merge_breaks_ties_by_greatest_path_then_last_record(spark, output):
    def make_file_row(path, seconds, *records):
        return {
            "file_path": path,
            "modified_at": at(seconds),
            "xml_text": make_log_xml("I,V", *records),
        }

    batches = [
        [
            make_file_row("log/2.xml", 5, "1,first", "1,last"),
            make_file_row("log/10.xml", 5, "1,lesser path"),
        ],
        [make_file_row("log/3.xml", 4, "1,late but older", "2,new")],
    ]
    for batch in batches:
        series.merge_log_files(table(spark, "well_log_files", batch), output)
    merged_df = series.read_log_series(spark, output).select("record", "file_path")
    assert_rows_equal(merged_df, [("1,last", "log/2.xml"), ("2,new", "log/3.xml")])


def test_conversion_task_writes_documents_in_small_batches(
    spark, tmp_path, output, monkeypatch
):
    original_write = documents._write_files

    def write_with_batch_limit(batches, **kwargs):
        for batch in batches:
            if batch.nbytes > 3 << 20 and len(batch) > 20:
                raise MemoryError(f"{len(batch)} documents came at once")
            yield from original_write([batch], **kwargs)

    monkeypatch.setattr(documents, "core_count", lambda _: 1)
    monkeypatch.setattr(documents, "_write_files", write_with_batch_limit)
    record_counts = {f"{file_no}.xml": 100 for file_no in range(80)} | {
        "large.xml": 4000
    }
    xml_texts = {
        path: make_log_xml("A", *["7" * 1000] * count)
        for path, count in record_counts.items()
    }
    convert.convert_xml_to_csv(spark, write_files(tmp_path / "logs", xml_texts), output)
    lines_df = convert.read_converted_lines(spark, output).filter("line_no > 0")
    expected = [(path, "7" * 1000, count) for path, count in record_counts.items()]
    assert_rows_equal(lines_df.groupBy("file_path", "csv_line").count(), expected)


def test_large_batch_is_not_fully_materialized_as_python_objects():
    xml_texts = [
        make_log_xml(f"C{file_no}", *["7" * 100] * 500) for file_no in range(300)
    ]
    batch = pa.array([*xml_texts, None])
    tracemalloc.start()
    try:
        parsed_documents = _parse_document_batch(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 4
    expected = [
        [{"header": f"C{file_no}", "data": ["7" * 100] * 500}] for file_no in range(300)
    ]
    assert parsed_documents.field("blocks").to_pylist() == [*expected, None]
