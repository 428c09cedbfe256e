"""Tests comparing streaming jobs with plain Python across micro-batches, restarts and crashes."""

import json
import os
import random
import statistics
from collections import defaultdict
from functools import partial
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from drillframe.plans.failure.model import fit_failure_model
from drillframe.plans.fault.model import fit_fault_model
from drillframe.sources.inline import create_dataframe
from drillframe.sources.runs import get_current_run, find_current_run
from drillframe.sources.tables import read_table
from drillframe.streaming import (
    anomalies,
    customers,
    log_ingest,
    monitoring,
    readings,
    relay,
    scoring,
    sinks,
    sources,
)
from drillframe.streaming.readings import MEASURES, MESSAGE_KEY
from tests.helpers import (
    make_arrow_table,
    assert_rows_equal,
    at,
    table,
    collect_tuples,
    write_files,
)
from tests.plain_logs import make_log_xml

# Synthetic payloads that are deliberately unparseable.
INVALID_PAYLOADS = [None, b"", b"PING", b'{"spp":', b"[1]", b"\xff\xc3", b"\xfe\xc3"]


def message(offset, seconds=0, topic="a", **members):
    """Build a message row; the test-only ``reading`` field holds the payload's float values."""
    measures = {
        name: value for name, value in members.items() if isinstance(value, float)
    }
    return {
        "topic": topic,
        "partition_no": 0,
        "msg_offset": offset,
        "msg_time": at(seconds),
        "time_type": 0,
        "msg_key": None,
        "msg_value": json.dumps(members).encode(),
        "reading": measures,
    }


def select_fields(row, *names):
    return tuple(row[name] for name in names)


def get_measures(row, names=MEASURES):
    return [(row["reading"] or {}).get(name) for name in names]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def decode_values(*values):
    return tuple(
        None if value is None else value.decode(errors="replace") for value in values
    )


@pytest.fixture(scope="module")
def messages():
    rng, rows = random.Random(9), []
    for i in range(900):
        payload = {
            name: rng.choice([rng.uniform(80, 110)] * 12 + [None, "offline"])
            for name in MEASURES
        }
        payload["spp"] = rng.choice([rng.gauss(3180, 20)] * 30 + [3200.0, 9000.0, None])
        lateness = rng.choice([0] * 8 + [3_000, 900_000])
        row = message(0, 10 * i - lateness, rng.choice("aaA"), **payload)
        row |= {
            "partition_no": rng.randrange(2),
            "msg_key": rng.choice([None, b"", b"\xe5"]),
        }
        if rng.random() < 0.1:
            row |= {
                "msg_value": rng.choice(INVALID_PAYLOADS),
                "reading": None,
                "msg_time": at(10**6),
            }
        if rows and rng.random() < 0.1:
            row = rng.choice(rows)
        rows.append({**row, "msg_offset": 2**33 + 700 * i})
    return rows


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


def write_landing_rows(landing, rows, table_name="rig_messages"):
    pq.write_table(
        make_arrow_table(table_name, rows),
        f"{landing}/{len(os.listdir(landing))}.parquet",
    )


@pytest.fixture
def replay(spark, landing, output):
    """Return a helper that lands rows in three batches and runs a job to completion after each."""

    def run_job(start_job, rows, table_name="rig_messages"):
        boundaries = [len(rows) * i // 3 for i in range(4)]
        for start, stop in pairwise(boundaries):
            write_landing_rows(landing, rows[start:stop], table_name)
            stream_df = sources.read_parquet_stream(spark, landing, table_name)
            try:
                start_job(stream_df, output, drain=True).awaitTermination()
            except StreamingQueryException as error:
                assert "planned crash" in str(error)
                start_job(stream_df, output, drain=True).awaitTermination()
        return output

    return run_job


@pytest.fixture
def crash(monkeypatch):
    """Crash once, after the second micro-batch is written but before its checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_batch_ids = []

    def foreach_batch_with_crash(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("planned crash")

        return original_foreach_batch(writer, write_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    yield
    assert crashed_batch_ids


def test_consumer_resumes_from_checkpoint_or_starts_from_earliest(
    spark, messages, landing, tmp_path
):
    def consume(sink_name):
        sink = str(tmp_path / sink_name)
        query = relay.start_consumer(
            spark, landing, "a", sink, drain=True, batch_limit=1
        )
        query.awaitTermination()
        return relay.read_consumed(spark, sink)

    expected = [
        decode_values(*select_fields(m, "msg_key", "msg_value"))
        for m in messages
        if m["topic"] == "a"
    ]
    assert_rows_equal(consume("first"), [])
    write_landing_rows(landing, messages[:400])
    consume("first")
    write_landing_rows(landing, messages[400:])
    assert_rows_equal(consume("first"), expected)
    assert_rows_equal(consume("second"), expected)


def test_console_consumer_runs_until_stopped_and_shows_only_new_rows(spark, landing):
    query = relay.start_consumer(spark, landing, "a")
    try:
        for offsets in ([1, 2], [3]):
            table(spark, "rig_messages", map(message, offsets)).coalesce(
                1
            ).write.parquet(landing, mode="append")
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [2, 1]


def test_kafka_source_starts_from_earliest_and_matches_envelope_schema(spark):
    assert sources.build_kafka_options("kafka://a:1,b:2", "well", 500, 8) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "well",
        "startingOffsets": "earliest",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "500",
    }
    assert "subscribePattern" in sources.build_kafka_options(
        "kafka://a:1", None, None, 8
    )
    kafka_df = create_dataframe(
        spark,
        [(b"k", b"v", "well", 1, 2, at(3), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    envelopes_df = sources.from_kafka_envelope(kafka_df)
    assert envelopes_df.dtypes == table(spark, "rig_messages", []).dtypes
    assert collect_tuples(envelopes_df) == [("well", 1, 2, at(3), 0, b"k", b"v")]


def test_archive_stores_each_message_exactly_once(spark, messages, replay):
    output = replay(relay.start_archive, messages)
    assert_rows_equal(
        relay.read_archive(spark, output),
        collect_tuples(make_arrow_table("rig_messages", messages)),
    )
    expected = []
    for key, rows in group_rows(
        messages, lambda row: select_fields(row, "topic", "partition_no")
    ):
        first = rows[0]["msg_offset"]
        last = rows[-1]["msg_offset"]
        null_counts = [
            sum(row[name] is None for row in rows) for name in ("msg_key", "msg_value")
        ]
        total_bytes = sum(len(row["msg_value"] or b"") for row in rows)
        expected.append(
            (
                *key,
                len(rows),
                first,
                last,
                last - first + 1 - len(rows),
                *null_counts,
                total_bytes,
            )
        )
    assert_rows_equal(relay.audit_archive(spark, output), expected)


def test_resends_are_deduplicated_on_raw_bytes_regardless_of_lateness(
    spark, messages, replay
):
    unique_messages = {
        select_fields(m, "topic", "partition_no", "msg_time", "msg_key", "msg_value")
        for m in messages
    }
    output = replay(relay.start_resend_filter, messages)
    expected = [(*row[:3], *decode_values(*row[3:])) for row in unique_messages]
    assert len(set(expected)) < len(expected) < len(messages)
    assert_rows_equal(relay.read_deduplicated_messages(spark, output), expected)


def test_parser_stores_valid_readings_and_quarantines_invalid_messages(
    spark, messages, replay
):
    output = replay(readings.start_parser, messages)
    valid_rows, invalid_rows = [], []
    for row in messages:
        envelope = select_fields(row, *MESSAGE_KEY, "msg_time")
        if row["reading"] is None:
            status = "malformed" if row["msg_value"] else "empty"
            invalid_rows.append(
                (*envelope, status, *select_fields(row, "msg_key", "msg_value"))
            )
        else:
            valid_rows.append((*envelope, *get_measures(row)))
    assert_rows_equal(readings.read_readings(spark, output), valid_rows)
    assert_rows_equal(readings.read_quarantine(spark, output), invalid_rows)


@pytest.mark.usefixtures("crash")
def test_late_messages_update_their_event_time_window(spark, messages, replay):
    def aggregate(rows, name, agg_func):
        values = [
            value
            for row in rows
            for value in get_measures(row, [name])
            if value is not None
        ]
        return agg_func(values) if values else None

    def get_window_key(row):
        return row["topic"], at((row["msg_time"] - at(0)).total_seconds() // 300 * 300)

    mean = statistics.fmean
    metrics = [
        ("spp", mean),
        ("spp", max),
        ("rop", mean),
        ("torque", max),
        ("temperature", max),
    ]
    expected = [
        (*key, len(rows), sum(row["reading"] is not None for row in rows))
        + tuple(aggregate(rows, *metric) for metric in metrics)
        for key, rows in group_rows(messages, get_window_key)
    ]
    output = replay(monitoring.start_window_stats, messages)
    assert_rows_equal(monitoring.read_window_stats(spark, output), expected)


def test_micro_batch_writes_only_updated_windows(spark, landing, output):
    for rows in ([message(n, 300 * n) for n in range(100)], [message(100, 1)]):
        write_landing_rows(landing, rows)
        stream_df = sources.read_messages(spark, landing)
        monitoring.start_window_stats(stream_df, output, drain=True).awaitTermination()
    last_batch_df = get_current_run(spark, f"{output}/data").read("rows")
    assert_rows_equal(last_batch_df.select("window_start", "messages"), [(at(0), 2)])
    assert monitoring.read_window_stats(spark, output).count() == 100


def test_watermark_drops_messages_later_than_max_delay(spark, replay):
    rows = [message(1, 0), message(2, 9_000), message(3, 10)]
    output = replay(partial(monitoring.start_window_stats, max_delay="1 hour"), rows)
    stats_df = monitoring.read_window_stats(spark, output).select(
        "window_start", "messages"
    )
    assert_rows_equal(stats_df, [(at(0), 1), (at(9_000), 1)])


@pytest.mark.usefixtures("crash")
def test_late_reading_does_not_overwrite_newer_reading(spark, messages, replay):
    order_columns = ("msg_time", "partition_no", "msg_offset")
    valid_rows = [row for row in messages if row["reading"] is not None]
    latest_rows = [
        max(rows, key=lambda row: select_fields(row, *order_columns))
        for _, rows in group_rows(valid_rows, lambda row: row["topic"])
    ]
    output = replay(monitoring.start_latest_readings, messages[300:] + messages[:300])
    expected = [
        (*select_fields(row, "topic", *order_columns), *get_measures(row))
        for row in latest_rows
    ]
    assert_rows_equal(monitoring.read_latest_readings(spark, output), expected)


def test_late_alarm_merges_episodes_and_one_minute_gap_splits_them(spark, replay):
    events = [(10, 3200.0), (128, 3300.0), (188, 3250.0), (158, 3199.0), (69, 3400.0)]
    rows = [
        message(n, time, spp=spp) for n, (time, spp) in enumerate([*events, events[0]])
    ]
    output = replay(monitoring.start_alarm_episodes, rows)
    expected = [("a", at(10), at(128), 4, 3400.0), ("a", at(188), at(188), 1, 3250.0)]
    assert_rows_equal(monitoring.read_alarm_episodes(spark, output), expected)


@pytest.mark.usefixtures("crash")
def test_anomaly_detection_uses_previous_twenty_readings_as_baseline(
    spark, messages, replay
):
    steady_rows = [
        message(n, topic="steady", spp=3100.2 if n == 21 else 3100.1) for n in range(23)
    ]
    rows = steady_rows[:15] + messages + steady_rows[15:]
    spp_rows = [row for row in rows if get_measures(row, ["spp"]) != [None]]
    expected = []
    for _, series in group_rows(
        spp_rows, lambda row: select_fields(row, "topic", "partition_no")
    ):
        values = [row["reading"]["spp"] for row in series]
        for index in range(20, len(series)):
            baseline = values[index - 20 : index]
            spp = values[index]
            mean = statistics.mean(baseline)
            stddev = statistics.stdev(baseline)
            if abs(spp - mean) > 4 * stddev:
                envelope = select_fields(series[index], *MESSAGE_KEY, "msg_time")
                expected.append((*envelope, spp, mean, stddev))
    assert [row[2] for row in expected if row[0] == "steady"] == [21]
    output = replay(anomalies.start_anomaly_detection, rows)
    assert_rows_equal(anomalies.read_anomalies(spark, output), expected)


def test_out_of_order_offsets_are_quarantined_and_detection_continues(
    spark, landing, output
):
    def run_detection(offsets):
        write_landing_rows(
            landing,
            [message(offset, spp=1.0 + (offset in (95, 201))) for offset in offsets],
        )
        stream_df = sources.read_messages(spark, landing)
        anomalies.start_anomaly_detection(
            stream_df, output, drain=True
        ).awaitTermination()

    run_detection(range(0, 100, 2))
    run_detection(range(95, 200, 2))
    run_detection([201])
    assert_rows_equal(
        anomalies.read_out_of_order(spark, output).select("msg_offset"), [(95,), (97,)]
    )
    assert_rows_equal(
        anomalies.read_anomalies(spark, output).select("msg_offset"), [(201,)]
    )


@pytest.mark.parametrize(
    ("fit", "training"),
    [(fit_fault_model, "sensor_readings"), (fit_failure_model, "drilling_records")],
)
def test_streaming_scores_match_batch_scores_and_model_is_trained_once(
    spark, small_data_dir, messages, replay, fit, training
):
    models = []

    def train_model():
        models.append(fit(read_table(spark, small_data_dir, training)))
        return models[-1]

    output = replay(partial(scoring.start_scoring, get_model=train_model), messages)
    (model,) = models
    rows = [
        (*select_fields(row, *MESSAGE_KEY), *get_measures(row, model.features))
        for row in messages
    ]
    scores_df = scoring.read_scores(spark, output)
    schema = scores_df.drop("probability", "prediction").schema.toDDL()
    non_null_df = create_dataframe(
        spark, [row for row in rows if None not in row], schema
    )
    assert_rows_equal(scores_df, collect_tuples(model.score(non_null_df)))


@pytest.mark.usefixtures("crash")
def test_counts_distinct_customers_per_country_across_batches(spark, replay):
    rng = random.Random(11)
    invoice_lines = [
        {
            "country": rng.choice(["UK", "uk", " UK", None]),
            "customer_id": rng.choice([None, rng.randrange(60)]),
        }
        for _ in range(400)
    ] + [{"country": "Anonymous", "customer_id": None}]
    output = replay(customers.start_country_customers, invoice_lines, "invoice_lines")
    expected = [
        (country, len({row["customer_id"] for row in rows} - {None}), len(rows))
        for country, rows in group_rows(invoice_lines, lambda row: row["country"])
    ]
    assert_rows_equal(customers.read_country_customers(spark, output), expected)


@pytest.mark.usefixtures("crash")
def test_logs_are_ingested_exactly_once_including_old_and_empty_files(
    spark, landing, output
):
    def write_log(path, text, seconds):
        write_files(landing, {path: text})
        os.utime(Path(landing, path), (at(seconds).timestamp(),) * 2)

    def ingest():
        # A micro-batch must not re-list the landing directory or read earlier batches' output.
        with patch.multiple(log_ingest, list_files=None, read_batches=None):
            log_ingest.start_log_ingest(
                spark, landing, output, drain=True
            ).awaitTermination()

    def audit():
        return log_ingest.audit_landing(spark, landing, output).select(
            "file_path", "status"
        )

    write_log("well-1/a b+.xml", make_log_xml("A,B", "1,2", "1,2", "1,2,3", " "), 50)
    write_log("well-1/empty.xml", "", 60)
    ingest()
    write_log("well-1/old.xml", make_log_xml("A", "7"), -(10**8))
    write_log("well-2/cut.xml", "<logs>", 10)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        ingest()
    ingest()
    assert_rows_equal(audit(), [("well-1/empty.xml", "malformed")])
    write_log("well-2/empty.xml", "", 20)
    write_log("well-2/_rig/a.xml", make_log_xml("A", "7"), 15)
    ingest()
    assert_rows_equal(
        audit(), [("well-2/empty.xml", "malformed"), ("well-2/_rig/a.xml", "hidden")]
    )

    summary_df = log_ingest.summarize_wells(
        log_ingest.read_ingested_files(spark, output)
    )
    assert_rows_equal(summary_df, [(1, 3, 1, 3, 1, at(60)), (2, 3, 3, 0, 0, at(20))])
    quarantine_df = log_ingest.read_ingested(spark, output, "quarantine")
    assert_rows_equal(quarantine_df, [("well-1/a b+.xml", 1, 3, "A,B", "1,2,3")])


def write_landing_logs(landing, well_ids):
    write_files(
        landing, {f"well-{n}/a.xml": make_log_xml("A", str(n)) for n in well_ids}
    )


def assert_logs_ingested(spark, output, well_ids):
    records_df = log_ingest.read_ingested(spark, output, "records").select(
        "file_path", "record"
    )
    assert_rows_equal(records_df, [(f"well-{n}/a.xml", str(n)) for n in well_ids])


def test_ingested_file_paths_are_tracked_in_state_store(spark, landing, output):
    write_landing_logs(landing, range(40))
    for new_file_count in (40, 0):
        query = log_ingest.start_log_ingest(spark, landing, output, drain=True)
        query.awaitTermination()
        assert [
            state.numRowsUpdated for state in query.lastProgress.stateOperators
        ] == [new_file_count]
    source_logs = [
        path for path in Path(output, "progress/sources").rglob("*") if path.is_file()
    ]
    assert not any(b"a.xml" in path.read_bytes() for path in source_logs)
    assert get_current_run(spark, f"{output}/data").parts == [1]
    assert_logs_ingested(spark, output, range(40))


def test_partially_written_batch_resumes_with_newly_arrived_logs(
    spark, landing, output
):
    original_read = log_ingest.read_listed_files
    file_counts = []

    def read_or_crash(listing_df, folder):
        file_counts.append(listing_df.count())
        if len(file_counts) == 2:
            raise RuntimeError("planned crash")
        return original_read(listing_df, folder)

    def ingest():
        with patch.object(log_ingest, "read_listed_files", read_or_crash):
            log_ingest.start_log_ingest(
                spark, landing, output, True, 3
            ).awaitTermination()

    write_landing_logs(landing, range(2, 7))
    with pytest.raises(StreamingQueryException, match="planned crash"):
        ingest()
    write_landing_logs(landing, [1, 7])
    ingest()
    ingest()
    assert file_counts == [3, 2, 3, 1]
    assert_logs_ingested(spark, output, range(1, 8))


def test_running_stream_ingests_newly_arrived_logs(spark, landing, output, monkeypatch):
    monkeypatch.setattr(sinks, "_POLL_INTERVAL", "1 second")
    query = log_ingest.start_log_ingest(spark, landing, output)
    try:
        for run_number in (1, 2):
            write_landing_logs(landing, [run_number])
            for _ in range(600):
                run = find_current_run(spark, f"{output}/data")
                if (run and run.number == run_number) or query.awaitTermination(0.1):
                    break
    finally:
        query.stop()
    assert_logs_ingested(spark, output, [1, 2])
