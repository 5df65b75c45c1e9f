"""Tests for the health report with a healthy system and with missing tables."""

from tests.support import at, make_df, collect_records, write_table
from tickloom.jobs.health import report_health
from tickloom.schemas import (
    FEATURE_HISTORY_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    RAW_TICKS_SCHEMA,
)
from tickloom.store.health import format_age


def test_healthy_system_reports_all_components_ok(spark, tmp_path):
    tick_offsets = [
        (-9000, -3600),
        (-9000, -3600),
        (-9000, -3599),
        (-5, 0),
        (-2, 0),
        (0, 0),
    ]
    online_entries = [("A", at(-1.256)), ("B", at()), ("unlisted", at(-500))]
    prediction_log = [
        {"latency_ms": latency, "logged_at": at(second)}
        for second, latency in ((-3601, 9e3), (-3600, 10), (0, 20))
    ]
    history = [
        {"momentum_1m": i % 7, "computed_at": at(hours=hour)}
        for hour in (-30, 0)
        for i in range(105)
    ]
    model = {
        "model_name": "price_direction",
        "version": 4,
        "stage": "Production",
        "run_id": "0123456789abcdef",
    }
    tables = [
        (
            [
                {"event_ts": at(event_sec), "ingest_ts": at(ingest_sec)}
                for event_sec, ingest_sec in tick_offsets
            ],
            RAW_TICKS_SCHEMA,
        ),
        (online_entries, "symbol string, computed_at timestamp"),
        ([("A",), ("B",)], "symbol string"),
        (prediction_log, PREDICTION_LOG_SCHEMA),
        (history, FEATURE_HISTORY_SCHEMA),
        (
            [{**model, "nodes": [{"tree": 0, "node": 0, "leaf_value": 0.0}]}],
            MODEL_VERSIONS_SCHEMA,
        ),
    ]
    paths = [write_table(tmp_path, str(i), *table) for i, table in enumerate(tables)]
    report = collect_records(report_health(spark, *paths, str(tmp_path)).read())
    assert {(row["status"], row["ok"]) for row in report} == {("ok", True)}
    assert {
        row["part"]: (round(row["value"], 6), row["display"]) for row in report
    } == {
        "feed": (2, None),
        "online_store": (1.256, "1.26s"),
        "model": (4, "v4 0123456789ab"),
        "drift": (0, None),
        "latency": (19.9, None),
    }


def test_missing_tables_mark_all_components_degraded(spark, tmp_path):
    report = collect_records(
        report_health(spark, *6 * [str(tmp_path / "missing")], str(tmp_path)).read()
    )
    assert [(row["status"], row["ok"], row["value"]) for row in report] == [
        ("degraded", False, None)
    ] * 5
    assert {row["display"] for row in report} == {None, "none"}


def test_format_age_uses_fewer_decimals_for_larger_ages(spark):
    ages_df = make_df(
        spark, [(4.5,), (5.0,), (29.94,), (30.0,), (1234.7,), (None,)], "age double"
    )
    formatted = [text for (text,) in ages_df.select(format_age(ages_df.age)).collect()]
    assert formatted == ["4.50s", "5.0s", "29.9s", "30s", "1235s", None]
