"""Health checks for each system component. A component with no data is reported as unhealthy."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, greatest, lit, substring

from tickloom.defaults import MODEL_NAME
from tickloom.drift.checks import MIN_DRIFTED_SHARE, build_pooled_report
from tickloom.drift.periods import Periods
from tickloom.functions.times import HOUR, seconds_between
from tickloom.ingest.quality import BACKLOG_TARGET, backlog
from tickloom.model import versions
from tickloom.monitoring.latency import TARGET_MS
from tickloom.operators.distributions import cumulative_counts, interpolated_quantile
from tickloom.operators.timespan import get_latest_timestamp
from tickloom.store.health import FRESHNESS_TARGET, format_age

RUN_ID_CHARS = 12


class HealthCheckResult(NamedTuple):
    """A check's measured `value`, `target`, pass/fail status (`ok`) and optional `display` text."""

    value: float | None
    target: float | None
    ok: bool
    display: str | None = None


def feed_health(ticks: DataFrame, period: timedelta = HOUR) -> HealthCheckResult:
    """Check the peak backlog (ticks traded but not yet ingested) in the `period` ending at the latest ingestion."""
    start = get_latest_timestamp(ticks, "ingest_ts") - period
    recent_ticks = ticks.filter(col("ingest_ts") > start).withColumn(
        "event_ts", greatest("event_ts", lit(start))
    )
    return _check_below_target(
        backlog(recent_ticks).agg(F.max("peak_backlog")).first()[0], BACKLOG_TARGET
    )


def online_store_health(entries: DataFrame, listed: DataFrame) -> HealthCheckResult:
    """Check freshness: the seconds between the oldest entry of any listed symbol and the latest entry overall."""
    age = seconds_between(
        "computed_at", lit(get_latest_timestamp(entries, "computed_at"))
    )
    max_age_df = entries.join(listed, "symbol", "semi").agg(F.max(age).alias("age"))
    age_seconds, display_text = max_age_df.select("age", format_age(col("age"))).first()
    return _check_below_target(age_seconds, FRESHNESS_TARGET.total_seconds())._replace(
        display=display_text
    )


def latency_health(log: DataFrame, period: timedelta = HOUR) -> HealthCheckResult:
    """Check the exact p99 prediction latency in the `period` ending at the latest prediction."""
    recent_log = log.filter(
        col("logged_at") >= get_latest_timestamp(log, "logged_at") - period
    )
    counts = cumulative_counts(
        recent_log.select(col("latency_ms").alias("value")).dropna(),
        [],
        calls=lit(True),
    )
    return _check_below_target(
        counts.agg(interpolated_quantile("calls", 0.99)).first()[0], TARGET_MS
    )


def drift_health(history: DataFrame) -> HealthCheckResult:
    """Check the share of drifted model features. The value is None if no feature has enough data to test."""
    report = build_pooled_report(history, Periods.of(history)).first()
    return _check_below_target(
        report.drift_score if report.feature_tests else None, MIN_DRIFTED_SHARE
    )


def model_health(
    registered: DataFrame, model_name: str = MODEL_NAME
) -> HealthCheckResult:
    """Check that the model's highest Production version is loadable."""
    production_versions = versions.filter_by_model(registered, model_name).filter(
        versions.in_stage(versions.PRODUCTION)
    )
    display_col = concat_ws(
        " ", versions.version_tag(col("version")), substring("run_id", 1, RUN_ID_CHARS)
    )
    champion = (
        production_versions.select("version", versions.is_loadable(), display_col)
        .orderBy(desc("version"))
        .first()
    )
    version, is_loadable, display_text = champion or (None, False, "none")
    return HealthCheckResult(version, None, is_loadable, display_text)


def _check_below_target(value: float | None, target: float) -> HealthCheckResult:
    return HealthCheckResult(value, target, value is not None and value < target)
