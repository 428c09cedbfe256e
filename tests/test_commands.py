"""End-to-end tests for CLI commands, from arguments to persisted or printed output."""

import gzip
import shutil
from pathlib import Path

import pytest

from drillframe import cli
from drillframe.commands import MESSAGE_JOBS
from drillframe.sources.merged_table import read_merged_table
from drillframe.sources.runs import get_current_run
from drillframe.streaming import customers, log_ingest, relay, scoring
from tests.helpers import assert_rows_equal, read_stored_rows, write_files
from tests.plain_logs import make_log_xml


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def path_of(small_data_dir):
    return lambda name: f"{small_data_dir}/{name}.parquet"


@pytest.fixture
def landed(tmp_path, path_of):
    def copy_to_landing_dir(name):
        (tmp_path / name).mkdir()
        shutil.copy(path_of(name), tmp_path / name)
        return tmp_path / name

    return copy_to_landing_dir


@pytest.fixture
def logs(tmp_path):
    contents = {
        "well-3/a.xml": make_log_xml("A,B", "1,2"),
        "bad.xml": "<",
        "well-3/c.csv": "Depth\n4",
    }
    return write_files(tmp_path / "logs", contents)


def test_query(run, spark, small_data_dir, output):
    count = len(read_stored_rows(small_data_dir, "invoice_lines"))
    assert str(count) in run("query", "retail.line_count", small_data_dir)
    run("query", "retail.line_count", small_data_dir, "--output", output)
    assert_rows_equal(get_current_run(spark, output).read("result"), [(count,)])
    with pytest.raises(SystemExit, match="trips.hourly_rollup"):
        run("query", "no.such_query", small_data_dir)


def test_convert_logs_and_list_superseded(run, logs, output):
    for _ in range(2):
        assert "malformed" in run("convert-logs", logs, output)
    assert Path(output, "run-000002/csv/well-3/a.xml.1.csv").read_text() == "A,B\n1,2\n"
    assert run("list-superseded", output) == f"file:{output}/run-000001\n"


@pytest.mark.parametrize(
    ("arguments", "table", "columns", "expected"),
    [
        (["validate-logs"], "statuses", ["status"], [("ok",), ("malformed",)]),
        (
            ["load-long-logs"],
            "values",
            ["well_id", "number_value"],
            [(3, 1.0), (3, 2.0)],
        ),
        (
            ["load-wide-logs", "--channels", "B", "A"],
            "values",
            ["b", "a"],
            [(2.0, 1.0)],
        ),
        (["load-csv-logs"], "values", ["well_id", "depth"], [(3, 4.0)]),
    ],
)
def test_log_load_commands(
    run, spark, logs, output, arguments, table, columns, expected
):
    run(arguments[0], logs, output, *arguments[1:])
    assert_rows_equal(
        get_current_run(spark, output).read(table).select(*columns), expected
    )


def test_upserts(run, spark, logs, path_of, tmp_path):
    run("merge-logs", logs, tmp_path / "series")
    run("merge-logs", logs, tmp_path / "series")
    assert_rows_equal(
        read_merged_table(spark, f"{tmp_path}/series").select("record"), [("1,2",)]
    )
    run("upsert-trips", path_of("trip_samples"), tmp_path / "trips")
    assert not read_merged_table(spark, f"{tmp_path}/trips/samples").isEmpty()


def test_retail_export_round_trip(run, spark, tmp_path):
    csv_text = "a,b,c,d,e,f,g,h\n1,A,Mug,2,2024-01-01 10:00:00,1.5,7,Eire\n"
    input_dir = write_files(
        tmp_path / "in", {"a.csv.gz": gzip.compress(csv_text.encode())}
    )
    assert "Eire" in run("retail-overview", input_dir)
    load_stdout = run("load-retail", input_dir, tmp_path / "loaded")
    loaded_path = get_current_run(spark, f"{tmp_path}/loaded").path("transactions")
    run("export-retail", loaded_path, tmp_path / "export", "--compression", "gzip")
    export_path = get_current_run(spark, f"{tmp_path}/export").path("csv")
    for preview in (load_stdout, run("load-retail", export_path, tmp_path / "loaded")):
        assert "|1|A|Mug|2|2024-01-0110:00:00|1.500|7|Eire|0|" in preview.replace(
            " ", ""
        )


def test_refresh_segments(run, path_of, output):
    assert "cluster_no" in run("refresh-segments", path_of("invoice_lines"), output)


@pytest.mark.parametrize(
    ("command", "labelled", "new"),
    [
        ("fault-workflow", "sensor_readings", "sensor_new"),
        ("failure-workflow", "drilling_records", "drilling_new"),
    ],
)
def test_workflows(run, path_of, output, command, labelled, new):
    assert "weighted avg" in run(
        command, path_of(labelled), path_of(new), output, "--seed", 1
    )


def test_train_then_score_batch_and_stream(
    run, spark, path_of, landed, tmp_path, output
):
    run("train", "fault", path_of("sensor_readings"), tmp_path / "model")
    run("score", tmp_path / "model", path_of("sensor_new"), output)
    assert "probability" in get_current_run(spark, output).read("scores").columns
    run(
        "stream-scores",
        tmp_path / "model",
        landed("rig_messages"),
        tmp_path / "live",
        "--drain",
    )
    assert not scoring.read_scores(spark, f"{tmp_path}/live").isEmpty()


def test_consume_reads_archived_messages(
    run, spark, landed, small_data_dir, tmp_path, output
):
    topics = [row["topic"] for row in read_stored_rows(small_data_dir, "rig_messages")]
    run("stream", "archive", landed("rig_messages"), tmp_path / "archive", "--drain")
    run("consume", tmp_path / "archive/data", topics[0], "--sink", output, "--drain")
    assert relay.read_consumed(spark, output).count() == topics.count(topics[0])


@pytest.mark.parametrize("job", MESSAGE_JOBS)
def test_message_jobs(run, landed, output, job):
    run("stream", job, landed("rig_messages"), output, "--drain", "--batch-limit", 1)
    assert list(Path(output, "data").rglob("*.parquet"))


def test_file_streams(run, spark, logs, landed, tmp_path):
    run("stream-logs", logs, tmp_path / "ingested", "--drain")
    assert (
        log_ingest.read_ingested(spark, f"{tmp_path}/ingested", "records").count() == 1
    )
    run("stream-customers", landed("invoice_lines"), tmp_path / "counts", "--drain")
    assert not customers.read_country_customers(spark, f"{tmp_path}/counts").isEmpty()
