"""Drift detection queries. Checks run as of the latest row's timestamp, unless they are computed per hour."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.drift import checks, distances, estimates, stability
from tickloom.drift.periods import Periods, missing_values, sample_periods
from tickloom.jobs.drift import DriftReportStore
from tickloom.sources.files import create_scratch_dir
from tickloom.sources.inputs import read_table, get_table_path
from tickloom.streaming.monitoring import DriftAlerts


def hourly_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly drift check, including its report, alert and gauge, and return the per-feature results."""
    report = DriftReportStore(spark, create_scratch_dir(spark, "drift")).check(
        read_table(spark, data_dir, "feature_history")
    )
    return checks.explode_feature_results(report).select(
        "feature",
        "method",
        "score",
        "drifted",
        "baseline_samples",
        "current_samples",
        "drift_score",
        "drift_detected",
    )


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly drift check and return its stored summary: the share of drifted features and the worst feature."""
    report_store = DriftReportStore(spark, create_scratch_dir(spark, "drift"))
    report_store.check(read_table(spark, data_dir, "feature_history"))
    return report_store.latest()


def drift_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly reports and alerts over the whole history, and return their summaries."""
    report_store = DriftReportStore(spark, create_scratch_dir(spark, "drift"))
    return report_store.backfill(read_table(spark, data_dir, "feature_history")).drop(
        *checks.DETAIL_COLUMNS
    )


def latest_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly reports per symbol and return the latest stored report for each listed symbol."""
    report_store = DriftReportStore(spark, create_scratch_dir(spark, "drift"))
    report_store.backfill_symbols(read_table(spark, data_dir, "feature_history"))
    return report_store.latest_by_symbol(read_table(spark, data_dir, "listed_symbols"))


def drift_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check separately for each symbol."""
    return checks.build_symbol_reports(_load_both_periods(spark, data_dir)).drop(
        *checks.DETAIL_COLUMNS
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test on each model feature."""
    return distances.ks_tests(_load_both_periods(spark, data_dir))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's Wasserstein distance, normalized by the baseline standard deviation."""
    return distances.wasserstein_distances(_load_both_periods(spark, data_dir))


def drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's population stability index (PSI) and flag the highest."""
    return stability.stability_indexes(_load_both_periods(spark, data_dir))


def drift_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model feature's baseline and current distributions, binned by baseline decile."""
    return stability.bin_shares(_load_both_periods(spark, data_dir))


def drift_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing feature values in each period."""
    return missing_values(_load_both_periods(spark, data_dir))


def drift_window_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 2,000 rows from each period for investigating drift."""
    return sample_periods(_load_both_periods(spark, data_dir))


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximation of each feature's KS statistic for every hour since the baseline."""
    history = read_table(spark, data_dir, "feature_history")
    return estimates.hourly_ks_estimates(history, Periods.of(history))


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streamed feature rows against a fixed baseline and return hourly PSI scores and alerts."""
    history = read_table(spark, data_dir, "feature_history")
    job = DriftAlerts(
        spark,
        get_table_path(data_dir, "feature_history"),
        create_scratch_dir(spark, "drift-alerts"),
    )
    job.fix_baseline(history, Periods.of(history))
    return job.drain().scores.read()


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of the last hour's served predictions against the baseline."""
    return distances.prediction_distances(
        _load_both_periods(spark, data_dir, "prediction_log", "logged_at")
    )


def _load_both_periods(
    spark: SparkSession,
    data_dir: str,
    table: str = "feature_history",
    time: str = "computed_at",
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    return Periods.of(df, time=time).both(df)
