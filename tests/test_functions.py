"""Tests for parsing numbers, timestamps and JSON from untrusted text."""

from datetime import UTC, datetime

from pyspark.sql.functions import col

from tests.support import make_df, collect_records
from tickloom.functions import numbers, times
from tickloom.functions.payloads import with_json_fields


def evaluate(spark, column_fn, cases: dict, input_type: str = "string") -> dict:
    df = make_df(
        spark, [(value,) for value in cases], f"given {input_type}"
    ).withColumn("got", column_fn(col("given")))
    return {row["given"]: row["got"] for row in collect_records(df)}


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        "-2.50": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1e-3": 0.001,
        "2E+2": 200.0,
    }
    invalid = [
        "",
        " 1",
        "1\n",
        "1,5",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        "1f",
        "None",
        ".",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate(spark, numbers.parse_number, cases) == cases


def test_parse_whole_number_accepts_decimal_and_scientific_notation(spark):
    cases = {
        "17": 17,
        "17.000": 17,
        "1.7e1": 17,
        "-4": -4,
        "1741405299565.00001": None,
        "1e30": None,
        "x": None,
    }
    assert evaluate(spark, numbers.parse_whole_number, cases) == cases


def test_truncate_rounds_toward_zero_and_saturates(spark):
    cases = {2.9: 2, -2.9: -2, 1e300: 2**63 - 1, None: None}
    assert evaluate(spark, numbers.truncate, cases, "double") == cases


def test_prices_round_half_up_regardless_of_float_representation(spark):
    cases = {
        1.00005: 1.0001,
        2.00015: 2.0002,
        395201.71125: 395201.7113,
        0.00004: 0.0,
        1e300: 1e300,
    }
    assert evaluate(spark, numbers.round_price, cases, "double") == cases


def test_parse_iso_defaults_to_utc(spark):
    noon = datetime(2025, 3, 7, 12, tzinfo=UTC)
    noon_strings = [
        "2025-03-07T12:00:00Z",
        "2025-03-07T12:00:00",
        "2025-03-07 12:00",
        "20250307T120000Z",
    ]
    noon_strings += [
        "2025-03-07T14:00:00+02:00",
        "2025-03-07T08:30:00.000-0330",
        "2025-03-07T13:00+01",
    ]
    invalid = [
        "",
        "pending",
        "2025",
        "2025-02-30T00:00:00Z",
        "2025-03-07T25:00:00",
        "1741405299565",
        "now",
        None,
    ]
    cases = {
        **dict.fromkeys(noon_strings, noon),
        **dict.fromkeys(invalid),
        "2025-03-07": noon.replace(hour=0),
        "2025-03-07T12:00:00,25": noon.replace(microsecond=250000),
        "2025-03-07T12:00:00.123456789Z": noon.replace(microsecond=123456),
    }
    assert evaluate(spark, times.parse_iso, cases) == cases


def test_iso_text_matches_python_isoformat(spark):
    datetime_args = [
        (2025, 3, 6, 1, 2, 3, 450000),
        (2025, 3, 6),
        (1969, 12, 31, 23, 59, 59, 1),
        (9999, 12, 31, 23, 59, 59),
    ]
    cases = {
        ts: ts.isoformat()
        for ts in (datetime(*args, tzinfo=UTC) for args in datetime_args)
    }
    assert evaluate(spark, times.iso_text, cases, "timestamp") == cases


def test_payload_must_be_exactly_one_json_object(spark):
    # Intentionally malformed payloads.
    invalid = [
        '{"a": 1} x',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        "[{}]",
        "null",
        "",
    ]
    valid = {
        ' {"a": 1, "A": "x"}\n': {"a": "1", "A": "x"},
        "{}": {},
        '{"a": null}': {"a": None},
    }
    cases = valid | dict.fromkeys([*invalid, None])
    parsed_df = with_json_fields(
        make_df(spark, [(payload,) for payload in cases], "payload string")
    )
    assert {
        row["payload"]: row["members"] for row in collect_records(parsed_df)
    } == cases
