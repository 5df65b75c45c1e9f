"""Monitoring queries for serving metrics, latency and the operations dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.health import report_health
from tickloom.jobs.loop import LearningLoop
from tickloom.jobs.metrics import export_gateway_metrics
from tickloom.monitoring import board, latency, traffic
from tickloom.operators.timespan import get_time_bounds
from tickloom.sources.files import create_scratch_dir
from tickloom.sources.inputs import read_table, read_tables, get_table_path
from tickloom.streaming.monitoring import LatencyAlerts, PredictionCounts


def continuous_learning_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline once, from trades to predictions, and return its hourly activity."""
    loop = LearningLoop(spark, data_dir, create_scratch_dir(spark, "loop"))
    loop.run_once()
    return loop.activity()


def live_learning_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once on trades and requests from the same run, so serving uses features computed live."""
    start_time, _ = get_time_bounds(
        read_table(spark, data_dir, "live_messages"), "received_at"
    )
    loop = LearningLoop(
        spark,
        data_dir,
        create_scratch_dir(spark, "loop"),
        "live_messages",
        "live_requests",
        start_time,
    )
    loop.run_once()
    return loop.activity()


def system_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed, online store, model, drift and latency against their targets and report the overall status."""
    table_names = (
        "raw_ticks",
        "online_store",
        "listed_symbols",
        "prediction_log",
        "feature_history",
        "model_versions",
    )
    report = report_health(
        spark,
        *[get_table_path(data_dir, name) for name in table_names],
        create_scratch_dir(spark, "health")
    )
    return report.read().select("part", "value", "target", "ok", "status")


def metrics_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gateway's counters, latency histogram and freshness gauges, and return the series."""
    input_dfs = read_tables(
        spark, data_dir, "prediction_log", "access_log", "online_store"
    )
    return export_gateway_metrics(*input_dfs, create_scratch_dir(spark, "metrics"))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and cumulative HTTP request counts per method, path and status."""
    return traffic.hourly_requests(read_table(spark, data_dir, "access_log"))


def stream_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return hourly counts of UP and DOWN predictions per symbol."""
    job = PredictionCounts(
        spark,
        get_table_path(data_dir, "prediction_log"),
        create_scratch_dir(spark, "prediction-counts"),
    )
    return job.drain().counts.read()


def stream_latency_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return the five-minute windows that breach the latency SLA."""
    job = LatencyAlerts(
        spark,
        get_table_path(data_dir, "prediction_log"),
        create_scratch_dir(spark, "latency-alerts"),
    )
    return job.drain().alerts.read()


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of prediction latency per model version."""
    return latency.histogram_by_version(read_table(spark, data_dir, "prediction_log"))


def latency_p99_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly p99 prediction latency and check it against the SLA."""
    return latency.hourly_p99(read_table(spark, data_dir, "prediction_log"))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per symbol."""
    return latency.symbol_quantiles(read_table(spark, data_dir, "prediction_log"))


def dashboard_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard snapshot with each listed symbol's live price, momentum, trade rate and latest signal."""
    return board.build_snapshot(
        *read_tables(
            spark, data_dir, "listed_symbols", "online_store", "prediction_log"
        )
    )


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 latencies and latest 40 predictions per symbol."""
    return board.get_recent_predictions(read_table(spark, data_dir, "prediction_log"))


def price_ema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 120 prices per symbol with their exponential moving average."""
    return board.price_trend(read_table(spark, data_dir, "feature_history"))


def feature_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest features as normalized scores for a radar chart."""
    return board.radar_scores(read_table(spark, data_dir, "feature_history"))


def feature_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of `vwap_10m` per symbol over the last hour, day and week."""
    return board.value_histograms(read_table(spark, data_dir, "feature_history"))
