"""Test column functions against hand-written cases and Python standard library parsers."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from drillframe.functions import numbers, text, times
from drillframe.sources.inline import create_dataframe
from drillframe.streaming.readings import parse_messages
from tests.helpers import INF, NAN, at, table, collect_tuples


def evaluate(spark, function, values, data_type="string"):
    df = create_dataframe(spark, {"value": list(values)}, f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(function(F.col("value"))))]


def assert_cases(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, function, cases, data_type), strict=True))
        == cases
    )


def test_finite_values_pass_unchanged(spark):
    values = [1.5, -1e308, 5e-324, 0.0, NAN, INF, -INF, None]
    assert (
        evaluate(spark, numbers.finite_or_null, values, "double")
        == values[:4] + [None] * 4
    )
    assert (
        evaluate(spark, numbers.is_finite, values, "double") == [True] * 4 + [False] * 4
    )


def test_parse_number_requires_finite_decimal_string(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "7.1E-05": 7.1e-05,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        "1 2",
    ]
    assert_cases(
        spark, numbers.parse_number, valid | dict.fromkeys([*invalid, "٣", "1e", None])
    )


def test_parse_integer_requires_ascii_digits_within_range(spark):
    valid = {"+7": 7, "-007": -7, "2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = dict.fromkeys(["2147483648", "1.0", "1e2", "two", "-", "１"])
    assert_cases(
        spark, lambda value: numbers.parse_integer(value, "int"), valid | invalid
    )


def test_parse_decimal_rounds_half_away_from_zero(spark):
    valid = {
        "0.0005": "0.001",
        "-0.0005": "-0.001",
        "2.": "2",
        "+.25": "0.25",
        "999999999.9994": "999999999.999",
        "0" * 50 + "1.5": "1.5",
        "1.000" + "4" + "9" * 50: "1",
    }
    cases = {raw: Decimal(expected) for raw, expected in valid.items()}
    cases |= dict.fromkeys(["999999999.9995", "1e2", "£1.5", "1,5", "9" * 60])
    assert_cases(
        spark, lambda value: numbers.parse_decimal(value, "decimal(12,3)"), cases
    )


def test_parse_instant_requires_valid_timestamp_with_timezone(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    noon_variants = [
        "2024-02-29T12:00:00.000Z",
        "2024-02-29T12:00:00Z",
        "2024-02-29T14:30:00+02:30",
        "2024-02-29T07:00:00-0500",
        "2024-02-29T13:00:00+01",
        "2024-02-29T12:00Z",
        "2024-02-29T11:00-01:00",
        "20240229T120000Z",
    ]
    invalid = [
        "2024-02-30T12:00:00Z",
        "2023-02-29T12:00:00Z",
        "2024-02-29T25:00:00Z",
        "2024-02-29T12:61:00Z",
        "2024-02-29T12:00:00+25:00",
        "0000-01-01T00:00:00Z",
        "2024-02-29T12:00:00",
        "2024-02-29 12:00:00Z",
        "2024-02-29",
        "now",
        "1250",
    ]
    high_precision = {"2024-02-29T12:00:00.1234567Z": noon.replace(microsecond=123456)}
    cases = dict.fromkeys(noon_variants, noon) | dict.fromkeys(invalid) | high_precision
    assert_cases(spark, times.parse_instant, cases)


def test_parse_clock_time_uses_strict_format_and_ignores_dst(spark):
    dst_gap_case = {"2024-10-06 02:30:00": datetime(2024, 10, 6, 2, 30)}
    invalid = [
        "2024-02-30 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-1 1:1:1",
    ]
    assert_cases(spark, times.parse_clock_time, dst_gap_case | dict.fromkeys(invalid))


def test_floor_time_aligns_to_utc_including_before_epoch(spark):
    cases = {
        at(3599.999999): at(0),
        at(3600): at(3600),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): datetime(
            1969, 12, 31, 23, tzinfo=UTC
        ),
    }
    assert_cases(
        spark, lambda value: times.floor_time(value, times.HOUR), cases, "timestamp"
    )


def test_strip_removes_exactly_unicode_whitespace(spark):
    chars = [chr(code) for code in range(0x3100) if not 0x1C <= code <= 0x1F]
    padded = [f"{char}a b{char}" for char in chars]
    assert evaluate(spark, text.strip_white_space, padded) == [
        value.strip() for value in padded
    ]


def test_name_key_only_lowercases_ascii_and_trims_spaces(spark):
    assert_cases(
        spark, text.name_key, {" Hkld_AVG ": "hkld_avg", "\u212aØ\t": "\u212aØ\t"}
    )


def test_decode_utf8_replaces_invalid_bytes_like_python(spark):
    rng = random.Random(1)
    alphabet = b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf4\xf5\xff"
    values = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(3000)]
    decoded = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, text.decode_utf8, [*values, None], "binary") == [
        *decoded,
        None,
    ]


def test_split_csv_line_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randint(0, 4))) for _ in range(i % 5 + 1)]
        for i in range(2000)
    ] + [['say "a,b" ' * 20_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, text.split_csv_line, buffer.getvalue().splitlines()) == records
    )


def test_only_fields_with_quotes_or_line_breaks_are_quoted(spark):
    cases = {
        "a, b,,\\": "a, b,,\\",
        'a,8" bit,': 'a,"8"" bit",',
        "x\ny,z\r": '"x\ny","z\r"',
    }
    assert_cases(spark, text.quote_csv_line, cases)


def parse_with_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    if not payload:
        return "empty", None, None
    try:
        reading = json.loads(
            payload.decode(), parse_int=float, parse_constant=reject_constant
        )
    except ValueError:
        return "malformed", None, None
    if not isinstance(reading, dict):
        return "malformed", None, None
    measures = [reading.get(name) for name in ("spp", "rop")]
    return "ok", *[
        m if isinstance(m, float) and math.isfinite(m) else None for m in measures
    ]


def assert_parsed_like_python(spark, payloads):
    messages_df = table(
        spark, "rig_messages", [{"msg_value": payload} for payload in payloads]
    )
    parsed_df = parse_messages(messages_df, ["spp", "rop"]).select(
        "msg_value", "status", "spp", "rop"
    )
    actual = {payload: tuple(fields) for payload, *fields in collect_tuples(parsed_df)}
    assert actual == {payload: parse_with_python(payload) for payload in payloads}


def test_payloads_must_be_exactly_one_json_object(spark):
    # Synthetic payloads, most of them deliberately invalid.
    payloads = [
        *["", " ", "{}", "null", "7", '""', "[]", '[{"spp":1}]', "PING", "\ufeff{}"],
        *[
            '{"spp":1} x',
            '{"spp":1}{"spp":2}',
            '{"spp":1},{"spp":2}',
            '{"spp":1}]}',
            '{"spp":1,}',
        ],
        '{"spp":1},{"end_of_payload_5c1f0b7e":true}]} junk',
        *[
            "{'spp':1}",
            '{"spp":NaN}',
            '{"spp":01}',
            '{"spp":+1}',
            '{"spp":1',
            '{"a":"\t"}',
        ],
        *[
            '{"spp":"12","rop":3}',
            '{"spp":"NaN","rop":3}',
            '{"spp":"","rop":3}',
            '{"SPP":1}',
        ],
        *[
            '{"spp":[1],"rop":3}',
            '{"spp":{"rop":1},"rop":3}',
            '{"spp":true,"rop":null}',
        ],
        *[
            '{"spp":1e999,"rop":-0}',
            '{"a":{"spp":1}}',
            '{"\\u0073pp":5}',
            '{"a":1,"a":2}',
        ],
        *[
            '\n {"rop" : 2E1,\t"spp":123456789012345678901234567890}\r\n',
            '{"error":1,"items":2}',
        ],
    ]
    assert_parsed_like_python(
        spark, [None, b'{"a":"\xff"}', *[payload.encode() for payload in payloads]]
    )


def test_corrupted_payload_parsing_matches_python(spark):
    # Fuzz the parser with randomly corrupted synthetic readings.
    rng = random.Random(3)
    valid_payload = (
        b'{"seq":7,"spp":-31.5e2,"note":"a\\"b","rop":50,"trace":[1,{"x":null}]}'
    )
    payloads = set()
    for _ in range(6000):
        corrupted = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(corrupted))
            replacement = rng.choices(b'{}[]",:\\ 0e.-x', k=rng.randint(0, 2))
            corrupted[start : start + rng.randint(0, 4)] = replacement
        payloads.add(bytes(corrupted))
    assert_parsed_like_python(spark, payloads)


def test_create_dataframe_accepts_rows_or_named_columns(spark):
    schema = "id bigint, value double"
    expected = [(1, 2.0), (2, None)]
    assert (
        collect_tuples(create_dataframe(spark, [(1, 2), (2, None)], schema)) == expected
    )
    assert (
        collect_tuples(
            create_dataframe(spark, {"value": [2, None], "id": [1, 2]}, schema)
        )
        == expected
    )
    assert collect_tuples(create_dataframe(spark, [], schema)) == []
    with pytest.raises(ValueError, match="one value for each"):
        create_dataframe(spark, [(1,)], schema)
    with pytest.raises(ValueError, match="expected the columns"):
        create_dataframe(spark, {"id": [1]}, schema)
