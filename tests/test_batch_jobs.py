"""Tests for batch job outputs and idempotency."""

import json
import math

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, at, make_df, collect_by_key, collect_records
from tickloom.errors import SchemaError
from tickloom.features.windows import tick_features
from tickloom.ingest import trades
from tickloom.ingest.quality import backlog
from tickloom.jobs import features as jobs
from tickloom.plans import ingest, store
from tickloom.schemas import FEATURE_HISTORY_SCHEMA, TRADE_MESSAGES_SCHEMA
from tickloom.sources.inputs import read_table


def test_converts_trade_messages_to_ticks(spark):
    # Synthetic exchange message.
    trade = {
        "s": "KAVOQSD",
        "p": "3140.0",
        "q": "0.375",
        "T": int(at(1).timestamp() * 1000),
        "t": 907,
    }
    messages_df = make_df(
        spark,
        [(1, at(2), json.dumps({"data": trade})), (2, at(2), '{"data": {}}')],
        TRADE_MESSAGES_SCHEMA,
    )
    ticks = collect_by_key(
        trades.to_ticks(trades.parse_messages(messages_df)).drop("received_at"),
        "msg_id",
    )
    assert list(ticks[1].values()) == [
        1,
        "B-KAVOQSD-907",
        "KAVOQSD",
        3140,
        375,
        3139.843,
        3140.157,
        at(1),
    ]
    assert list(ticks[2].values()) == [
        2,
        "B-UNKNOWN-1740960002000",
        "UNKNOWN",
        0,
        1,
        0,
        0,
        at(2),
    ]


def test_late_tick_repair_matches_full_recomputation(spark, sample_dir, tmp_path):
    ticks_df = read_table(spark, sample_dir, "raw_ticks")
    table = jobs.store_on_time_features(ticks_df, str(tmp_path))
    expected = collect_records(tick_features(ticks_df))
    assert table.read().count() < len(expected)
    for _ in range(2):
        jobs.repair_late_ticks(ticks_df, str(tmp_path))
        assert_same_rows(table.read(), expected)


def test_export_overwrites_previous_export(spark, tmp_path):
    for hours in (0, 48):
        history_df = make_df(
            spark,
            [{"row_id": 1, "symbol": "A", "computed_at": at(hours=hours)}],
            FEATURE_HISTORY_SCHEMA,
        )
        exported = jobs.export_features(history_df, str(tmp_path))
    assert [row["computed_at"] for row in collect_records(exported.read())] == [
        at(hours=48)
    ]


def test_export_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    history_df = make_df(spark, [], FEATURE_HISTORY_SCHEMA)
    with pytest.raises(SchemaError, match="computed_at, current_price"):
        jobs.export_features(
            history_df.drop("computed_at", "current_price"), str(tmp_path)
        )
    with pytest.raises(SchemaError, match="vwap_10m is string, not double"):
        jobs.export_features(history_df.withColumn("vwap_10m", lit("1")), str(tmp_path))


def test_materializes_only_unexpired_entries(spark, tmp_path):
    ages = {"new": 0, "on the edge": 120, "expired": 120.000001}
    rows = [
        {"row_id": 1, "symbol": symbol, "trade_count_5m": 3, "computed_at": at(-age)}
        for symbol, age in ages.items()
    ]
    jobs.materialize_online(make_df(spark, rows, FEATURE_HISTORY_SCHEMA), str(tmp_path))
    entries = collect_by_key(
        spark.read.parquet(str(tmp_path / "online_entries")), "store_key"
    )
    assert entries.keys() == {"features:new", "features:on the edge"}
    fields = {"symbol": "new", "trade_count_5m": "3", "computed_at": at().isoformat()}
    assert entries["features:new"] == {
        "store_key": "features:new",
        "fields": fields,
        "expires_at": at(120),
    }


def test_stalled_consumer_breaches_backlog_target_in_idle_minutes(spark):
    timestamps = [(at(10), at(200)), (at(20), at(180)), (at(400), at(390))]
    ticks_df = make_df(spark, timestamps, "event_ts timestamp, ingest_ts timestamp")
    minute_buckets = sorted(
        collect_records(backlog(ticks_df, target=2)), key=lambda row: row["slot_start"]
    )
    assert [row["peak_backlog"] for row in minute_buckets] == [2, 2, 2, 1, 0, 0, 0]
    assert [row["meets_target"] for row in minute_buckets] == [False] * 3 + [True] * 4
