"""Job that computes a system-wide health report from the stored tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.monitoring import health
from tickloom.schemas import (
    FEATURE_HISTORY_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
)
from tickloom.session import run_concurrently
from tickloom.sources import files
from tickloom.sources.inputs import create_literal_df
from tickloom.sources.tables import Table

HEALTH_REPORT_SCHEMA = "checked_at timestamp, status string, part string, value double, target double, ok boolean, display string"


def report_health(
    spark: SparkSession,
    ticks: str,
    online: str,
    symbols: str,
    predictions: str,
    features: str,
    versions: str,
    output: str,
) -> Table:
    """Write `health` in `output`: one row per component, with the overall status. Missing tables count as empty."""

    def read(path: str, schema: str) -> DataFrame:
        return Table(spark, path, schema).read()

    entries = read(online, "symbol string, computed_at timestamp")
    listed_symbols = read(symbols, "symbol string")
    checks = {
        "feed": partial(
            health.feed_health, read(ticks, "event_ts timestamp, ingest_ts timestamp")
        ),
        "online_store": partial(health.online_store_health, entries, listed_symbols),
        "model": partial(health.model_health, read(versions, MODEL_VERSIONS_SCHEMA)),
        "drift": partial(health.drift_health, read(features, FEATURE_HISTORY_SCHEMA)),
        "latency": partial(
            health.latency_health, read(predictions, PREDICTION_LOG_SCHEMA)
        ),
    }
    results = dict(zip(checks, run_concurrently(spark, *checks.values())))
    status = "ok" if all(result.ok for result in results.values()) else "degraded"
    summary = {"checked_at": datetime.now(UTC), "status": status}
    rows = [
        {**summary, "part": component, **result._asdict()}
        for component, result in results.items()
    ]
    report = Table(
        spark,
        files.join_path(output, "health"),
        HEALTH_REPORT_SCHEMA,
        file_format="json",
    )
    report.replace(create_literal_df(spark, rows, HEALTH_REPORT_SCHEMA))
    return report
