"""Tests for drift statistics on known distributions, approximation error and persisted reports."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import arrays_zip, inline

from tests.support import at, make_df, collect_by_key
from tickloom.drift import checks, distances, stability
from tickloom.drift.periods import Periods
from tickloom.jobs.drift import DriftReportStore
from tickloom.operators.distributions import AnchorSegments
from tickloom.operators.ranges import RANGE_COLUMN
from tickloom.plans import drift
from tickloom.schemas import FEATURE_HISTORY_SCHEMA, MODEL_FEATURES
from tickloom.session import max_group_rows
from tickloom.sources.inputs import read_table

AS_OF = at(hours=48)


def make_history(spark, baseline: list[dict], current: list[dict]):
    rows = [row | {"computed_at": at(hours=1)} for row in baseline] + [
        row | {"computed_at": AS_OF} for row in current
    ]
    return make_df(
        spark,
        [row | {"row_id": row_id, "symbol": "A"} for row_id, row in enumerate(rows)],
        FEATURE_HISTORY_SCHEMA,
    )


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.rglob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_equal_shifted_and_missing_distributions(spark):
    rng = random.Random(4)
    values = [rng.gauss(100, 2) for _ in range(300)]
    baseline = [
        {"avg_price_5m": value, "vwap_10m": value, "momentum_1m": value}
        for value in values
    ]
    current = [
        {"avg_price_5m": value, "vwap_10m": value + 30, "volatility_10m": value}
        for value in values
    ]
    periods_df = Periods(AS_OF).both(make_history(spark, baseline * 2, current))
    ks, wasserstein, psi = (
        collect_by_key(metric_fn(periods_df), "feature")
        for metric_fn in (
            distances.ks_tests,
            distances.wasserstein_distances,
            stability.stability_indexes,
        )
    )

    def get_metrics(feature: str) -> tuple:
        return (
            ks[feature]["statistic"],
            ks[feature]["p_value"],
            wasserstein[feature]["distance"],
            psi[feature]["worst"],
        )

    assert get_metrics("avg_price_5m") == (0, 1, 0, False)
    assert psi["avg_price_5m"]["psi"] == 0
    assert get_metrics("vwap_10m") == (1, 0, pytest.approx(30), True)
    assert wasserstein["vwap_10m"]["score"] == pytest.approx(30 / np.std(values))
    for feature in ("momentum_1m", "volatility_10m", "trade_count_5m"):
        assert get_metrics(feature) == (None, None, None, False)
        assert not any(
            results[feature]["drifted"] for results in (ks, wasserstein, psi)
        )


@pytest.mark.parametrize(
    ("baseline_rows", "current_rows", "method"),
    [
        (100, 11, "insufficient_data"),
        (101, 10, "insufficient_data"),
        (1000, 11, "ks"),
        (1001, 11, "wasserstein"),
    ],
)
def test_drift_method_depends_on_sample_size(
    spark, baseline_rows, current_rows, method
):
    history_df = make_history(
        spark, [{"vwap_10m": 1.0}] * baseline_rows, [{"vwap_10m": 2.0}] * current_rows
    )
    results = collect_by_key(
        checks.explode_feature_results(
            checks.build_pooled_report(history_df, Periods(AS_OF))
        ),
        "feature",
    )
    has_enough_data = method != "insufficient_data"
    vwap = results["vwap_10m"]
    assert (vwap["method"], vwap["drifted"], vwap["drift_score"]) == (
        method,
        has_enough_data,
        has_enough_data / 5,
    )
    assert (results["momentum_1m"]["method"], results["momentum_1m"]["score"]) == (
        "insufficient_data",
        None,
    )


def test_drift_check_writes_report_alert_and_gauge_idempotently(spark, tmp_path):
    baseline = dict.fromkeys(MODEL_FEATURES, 1)
    current = dict.fromkeys(MODEL_FEATURES[:3], 2)
    history_df = make_history(spark, [baseline] * 200, [current] * 20)
    report_store = DriftReportStore(spark, str(tmp_path))
    for _ in range(2):
        report_store.check(history_df)

    (report,), (alert,) = read_json_lines(tmp_path / "reports"), read_json_lines(
        tmp_path / "alerts"
    )
    assert report["as_of"] == "2025-03-05T00:00:00.000000Z"
    assert (report["drift_detected"], report["drift_score"]) == (True, 0.6)
    assert report["feature_scores"] == dict.fromkeys(current, 1000)
    assert (alert["worst_feature"], alert["recommendation"]) == (
        "avg_price_5m",
        "retrain the model",
    )
    missing = {
        (row["period"], row["feature"]): row["missing"]
        for row in read_json_lines(tmp_path / "missing_values")
    }
    assert (
        len(missing),
        missing["current", "trade_count_5m"],
        missing["baseline", "trade_count_5m"],
    ) == (10, 20, 0)
    assert spark.read.text(str(tmp_path / "metrics")).collect() == [
        ("drift_score 0.6",)
    ]


def test_lower_threshold_detects_drift_with_fewer_drifted_features(spark):
    history_df = make_history(
        spark, [{"vwap_10m": 1.0}] * 200, [{"vwap_10m": 2.0}] * 20
    )
    report = checks.build_pooled_report(
        history_df, Periods(AS_OF), threshold=0.2
    ).first()
    assert (report.drift_score, report.drift_detected, report.threshold) == (
        0.2,
        True,
        0.2,
    )


def test_missing_store_returns_no_report_placeholder(spark, tmp_path):
    report_store = DriftReportStore(spark, str(tmp_path / "nothing here"))
    placeholder = ("no_report", None, 0.0, False, None)
    assert report_store.latest().collect() == [placeholder]
    assert report_store.latest_by_symbol(
        make_df(spark, [("A",)], "symbol string")
    ).collect() == [("A", *placeholder)]


def test_group_size_is_bounded_for_long_history(spark, small_groups):
    rng = random.Random(8)
    values_df = make_df(
        spark,
        [(i // 10, rng.random()) for i in range(6000)],
        "slot bigint, value double",
    )
    segments = AnchorSegments(earliest=-48, latest=0)
    group_sizes_df = (
        segments.of_values(segments.ranges(values_df).assign(values_df))
        .groupBy(RANGE_COLUMN, "stretch")
        .count()
    )
    assert max(
        row["count"] for row in group_sizes_df.collect()
    ) <= 2.5 * max_group_rows(spark)


def test_packing_reduces_shuffle_rows_and_preserves_values(spark):
    columns = (
        "if(id % 2 = 0, 'a', null) AS feature",
        "id % 301 - 50 AS slot",
        "double(id % 37) AS value",
    )
    values_df = spark.range(40_000, numPartitions=2).selectExpr(*columns)
    segments = AnchorSegments(-96, 0)
    packed_df = segments.packed(values_df, ["feature"])
    assert packed_df.count() <= 40
    unpacked_df = packed_df.select(
        "feature", "stretch", inline(arrays_zip("slot", "value", "count"))
    )
    keys = "feature", "stretch", "slot", "value"
    expected_df = segments.of_values(values_df).groupBy(*keys).count()
    assert set(unpacked_df.groupBy(*keys).sum("count").collect()) == set(
        expected_df.collect()
    )
