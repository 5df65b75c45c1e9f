"""Jobs that run drift checks and persist their JSON reports, alerts and a gauge metric."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tickloom.drift import checks
from tickloom.drift.periods import BASELINE_FROM, Periods, missing_values
from tickloom.jobs.metrics import write_series
from tickloom.monitoring.series import as_series
from tickloom.operators.picks import last_per_key
from tickloom.session import checkpoint, run_concurrently
from tickloom.sources import files
from tickloom.sources.tables import Table

NO_REPORT = {"status": "no_report", "drift_score": 0.0, "drift_detected": False}

_ALERTS_SCHEMA = "as_of timestamp, drift_score double, n_drifted int, worst_feature string, recommendation string"
_MISSING_VALUES_SCHEMA = "as_of timestamp, period string, feature string, total_rows bigint, missing bigint, missing_share double"


class DriftReportStore:
    """Stores drift reports in one folder. Reports are upserted by check time, so reruns add no duplicates.

    A check raises an alert if the fraction of drifted features is at least `threshold`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = checks.MIN_DRIFTED_SHARE,
    ) -> None:
        def make_table(
            name: str, schema: str, timestamp_col: str | None = None
        ) -> Table:
            return Table(
                spark,
                files.join_path(folder, name),
                schema,
                timestamp_col,
                file_format="json",
            )

        self.spark = spark
        self.folder = folder
        self.threshold = threshold
        self.pooled = make_table("reports", f"as_of timestamp, {checks.REPORT_FIELDS}")
        self.by_symbol = make_table(
            "symbol_reports",
            f"symbol string, as_of timestamp, {checks.REPORT_FIELDS}",
            "as_of",
        )
        self.missing_values = make_table("missing_values", _MISSING_VALUES_SCHEMA)
        self.alerts = make_table("alerts", _ALERTS_SCHEMA)

    def check(self, history: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Run the drift check at `as_of` (default: the latest row), store the results and return the report."""
        periods = Periods.of(history, as_of)
        missing_stats = missing_values(periods.both(history)).withColumn(
            "as_of", lit(periods.as_of)
        )
        report, _ = run_concurrently(
            self.spark,
            lambda: self._publish(
                checks.build_pooled_report(history, periods, self.threshold)
            ),
            lambda: self.missing_values.upsert(missing_stats, ["as_of"]),
        )
        return report

    def backfill(self, history: DataFrame, since: datetime | None = None) -> DataFrame:
        """Backfill pooled reports for every whole hour of the history, starting at `since` if given."""
        if since is None:
            return self._publish(checks.build_hourly_reports(history, self.threshold))
        recent_history = history.filter(col("computed_at") >= since - BASELINE_FROM)
        return self._publish(
            checks.build_hourly_reports(recent_history, self.threshold).filter(
                col("as_of") >= since
            )
        )

    def backfill_symbols(self, history: DataFrame) -> None:
        """Backfill per-symbol reports for every hour at which the symbol has enough rows."""
        self.by_symbol.upsert(
            checkpoint(checks.build_hourly_symbol_reports(history, self.threshold)),
            ["symbol", "as_of"],
        )

    def latest(self) -> DataFrame:
        """Return the latest pooled report, or a `no_report` placeholder row if none exists."""
        latest_df = self.pooled.read().agg(max_by(struct("*"), "as_of").alias("report"))
        return _format_for_serving(latest_df.select("report.*"))

    def latest_by_symbol(self, symbols: DataFrame) -> DataFrame:
        """Return the latest report for each of `symbols`, or a `no_report` placeholder row if it has none."""
        latest_df = last_per_key(
            self.by_symbol.read().drop("feature_tests"), ["symbol"], ["as_of"]
        )
        return _format_for_serving(symbols.join(latest_df, "symbol", "left"), "symbol")

    def _publish(self, reports: DataFrame) -> DataFrame:
        reports = checkpoint(reports)
        self.pooled.upsert(reports, ["as_of"])
        alert_columns = {
            "worst_feature": checks.worst_feature(),
            "recommendation": lit("retrain the model"),
        }
        alerts = self.pooled.read().filter("drift_detected").withColumns(alert_columns)
        run_concurrently(
            self.spark,
            lambda: self.alerts.replace(alerts),
            lambda: write_series(
                as_series(self.latest(), "drift_score", "drift_score"), self.folder
            ),
        )
        return reports


def _format_for_serving(reports: DataFrame, *keys: str) -> DataFrame:
    return reports.fillna(NO_REPORT).select(
        *keys,
        "status",
        col("as_of").alias("generated_at"),
        "drift_score",
        "drift_detected",
        checks.worst_feature().alias("worst_feature"),
    )
