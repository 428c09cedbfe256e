"""Tests for versioned runs, merged tables, document I/O and scratch paths."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from drillframe.sources import documents, merged_table, runs
from drillframe.sources.inline import create_dataframe
from drillframe.sources.merged_table import MergedTable, read_merged_table
from drillframe.sources.runs import (
    get_current_run,
    find_current_run,
    new_run,
    list_superseded_runs,
)
from drillframe.sources.storage import (
    SCRATCH_DIR_CONF_KEY,
    new_scratch_path,
    write_text_file,
)
from tests.helpers import assert_rows_equal, collect_tuples, write_files


def make_versions_df(spark, *rows):
    return create_dataframe(spark, rows, "key int, version int")


def make_merged_table(folder):
    return MergedTable(folder, ["key"], ["version"])


def test_rerun_replaces_output_and_preserves_unrelated_files(spark, output):
    write_files(output, {"notes.txt": "mine"})
    assert find_current_run(spark, output) is None
    for size in (5, 2):
        with new_run(spark, output) as run:
            run.write("ids", spark.range(size))
            run.notes["size"] = size
    assert get_current_run(spark, output).notes == {"size": 2}
    assert_rows_equal(get_current_run(spark, output).read("ids"), [(0,), (1,)])
    assert Path(output, "notes.txt").read_text() == "mine"


def test_failed_run_keeps_previous_output_current(spark, output):
    with new_run(spark, output) as run:
        run.write("ids", spark.range(1))
    with pytest.raises(ZeroDivisionError), new_run(spark, output) as run:
        run.write("ids", spark.range(9))
        raise ZeroDivisionError
    assert_rows_equal(get_current_run(spark, output).read("ids"), [(0,)])
    with new_run(spark, output) as run:
        assert run.number == 3


def test_external_reader_finds_current_run_via_pointer_file(spark, output):
    for size in (5, 2):
        with new_run(spark, output) as run:
            run.write("ids", spark.range(size))
    current_run_dir = Path(output, Path(output, "_CURRENT").read_text().strip())
    assert pq.read_table(current_run_dir / "ids").num_rows == 2


def test_current_run_is_found_without_listing_when_pointer_is_stale(
    spark, output, monkeypatch
):
    for _ in range(3):
        with new_run(spark, output):
            monkeypatch.setattr(runs, "list_folder", None)
    write_text_file(spark, f"{output}/_CURRENT", "run-000001\n")
    assert get_current_run(spark, output).number == 3


def test_runs_support_hadoop_only_filesystem(spark, tmp_path):
    spark.conf.set("fs.viewfs.mounttable.tests.link./out", tmp_path.as_uri())
    with new_run(spark, "viewfs://tests/out/job") as run:
        run.write("ids", spark.range(2))
    assert_rows_equal(
        get_current_run(spark, "viewfs://tests/out/job").read("ids"), [(0,), (1,)]
    )


def test_small_merges_do_not_read_or_rewrite_large_base_part(
    spark, output, monkeypatch
):
    monkeypatch.setattr(merged_table, "MAX_PARTS", 4)
    expected = dict.fromkeys(range(20_000), 5)
    make_merged_table(output).merge(make_versions_df(spark, *expected.items()))
    # Temporarily corrupt the base files so that the small merges fail if they read them.
    base_files = {
        path: path.read_bytes()
        for path in Path(output).glob("run-000001/rows/*.parquet")
    }
    write_files(output, dict.fromkeys(base_files, "unreadable"))
    for i in range(6):
        make_merged_table(output).merge(
            make_versions_df(spark, (i, 6), (i, 3), (99, 4), (-1, i))
        )
        expected |= {i: 6, -1: i}
    make_merged_table(output).merge(make_versions_df(spark))
    write_files(output, base_files)

    assert_rows_equal(read_merged_table(spark, output), expected.items())
    parts = get_current_run(spark, output).parts
    assert parts[0] == 1 and len(parts) <= 4
    superseded = [int(folder[-6:]) for folder in list_superseded_runs(spark, output)]
    assert sorted(superseded + parts) == list(range(1, 9))


def test_failed_merge_leaves_table_unchanged(spark, output):
    make_merged_table(output).merge(make_versions_df(spark, (1, 1)))
    updates_df = make_versions_df(spark, (1, 2), (11, 9))
    with pytest.raises(Exception, match="lost"):
        make_merged_table(output).merge(
            updates_df.filter(F.assert_true(F.col("version") < 9, "lost").isNull())
        )
    assert_rows_equal(read_merged_table(spark, output), [(1, 1)])
    make_merged_table(output).merge(updates_df)
    assert_rows_equal(read_merged_table(spark, output), [(1, 2), (11, 9)])
    assert [Path(folder).name for folder in list_superseded_runs(spark, output)] == [
        "run-000002"
    ]


def test_merge_rejects_changed_key_and_ordering_columns(spark, output):
    make_merged_table(output).merge(make_versions_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="is merged by"):
        MergedTable(output, ["version"], ["key"]).merge(make_versions_df(spark, (1, 2)))


def test_read_documents_handles_any_depth_name_and_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "_READ_BATCH_BYTES", 4)
    xml_files = {f"a/b/{size}.xml": b"x" * size for size in range(30)}
    xml_files |= {
        "top.xml": b"\xff",
        "a/b/c/d/e/f.xml": b"deep",
        "ø 100%/[x]+y:z.xml": b"odd",
    }
    xml_files |= {"a/.dot.xml": b"dot", "_0001.xml": b"score", "_rig/a.xml": b"below"}
    other_files = {"a/notes.txt": b"-"}
    folder = write_files(tmp_path / "in put", xml_files | other_files)
    documents_df = documents.read_documents(spark, folder, "*.xml").select(
        "file_path", "content"
    )
    assert_rows_equal(documents_df, xml_files.items())


def test_list_files_returns_all_files_in_wide_directory_tree(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "_LISTING_BATCH", 7)
    paths = [f"{'0/' * depth}{i}/a.xml" for depth in range(4) for i in range(70)]
    listing_df = documents.list_files(
        spark, write_files(tmp_path, dict.fromkeys(paths, "abc"))
    )
    assert_rows_equal(
        listing_df.select("file_path", "size"), [(path, 3) for path in paths]
    )


def test_read_documents_allows_empty_folder_but_raises_on_missing_folder(
    spark, tmp_path
):
    assert documents.read_documents(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        documents.read_documents(spark, str(tmp_path / "missing"))


def test_write_documents_is_idempotent(spark, output):
    df = create_dataframe(spark, [("a/b.csv", "ø\r\n")], "path string, text string")
    written_df = documents.write_documents(df, output, "path", "text")
    for _ in range(2):
        assert_rows_equal(written_df, [("a/b.csv",)])
    files = [path for path in Path(output).rglob("*") if path.is_file()]
    assert [(path.name, path.read_bytes()) for path in files] == [
        ("b.csv", "ø\r\n".encode())
    ]


def test_write_documents_rejects_path_traversal(spark, output):
    df = create_dataframe(spark, [("a/../../b.csv", "x")], "path string, text string")
    with pytest.raises(Exception, match="would lie outside"):
        collect_tuples(documents.write_documents(df, output, "path", "text"))


def test_scratch_path_uses_directory_from_session_config(spark):
    assert new_scratch_path(spark, "x").startswith(
        f"file:{spark.conf.get(SCRATCH_DIR_CONF_KEY)}/x-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_has_no_local_fallback_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SCRATCH_DIR_CONF_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
