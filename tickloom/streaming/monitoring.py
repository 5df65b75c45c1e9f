"""Streaming monitoring jobs. They aggregate in Spark's state store and accept rows in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tickloom.drift import stability
from tickloom.drift.periods import Periods
from tickloom.functions.times import from_epoch_micros
from tickloom.monitoring import latency, traffic
from tickloom.schemas import PREDICTION_LOG_SCHEMA
from tickloom.session import cached
from tickloom.sources.tables import Table
from tickloom.streaming.runtime import StreamJob
from tickloom.streaming.store import FeatureRowJob


class PredictionCounts(StreamJob):
    """Maintains prediction counts per hour, symbol and direction in `counts`.

    Late rows are never dropped, so every hour stays in the state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        self.counts = Table(
            spark,
            self.path("counts"),
            traffic.PREDICTION_COUNTS_SCHEMA,
            dated_by="hour_start",
        )

    def stream(self, batch_size: int | None) -> DataFrame:
        return traffic.hourly_predictions(self.read(PREDICTION_LOG_SCHEMA, batch_size))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.counts.upsert(batch, ["hour_start", "symbol", "prediction"])


class LatencyAlerts(StreamJob):
    """Maintains the `alerts` table of five-minute windows that breach the latency SLA.

    Later rows can clear an alert, so the table (at most 288 rows per day) is overwritten with each batch.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        self.alerts = Table(spark, self.path("alerts"), latency.SLOT_ALERTS_SCHEMA)

    def stream(self, batch_size: int | None) -> DataFrame:
        return latency.find_sla_breaches(self.read(PREDICTION_LOG_SCHEMA, batch_size))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.replace(batch)


class DriftAlerts(FeatureRowJob):
    """Maintains each feature's hourly population stability index (PSI) against a fixed baseline in `scores`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        schema = "hour_start timestamp, feature string, current_n bigint, psi double, alert boolean"
        self.scores = Table(spark, self.path("scores"), schema)
        self.baseline = Table(
            spark,
            self.path("baseline"),
            f"{stability.BASELINE_PROFILES_SCHEMA}, ends_at timestamp",
        )

    def fix_baseline(self, history: DataFrame, periods: Periods) -> None:
        """Profile and save the baseline unless one already exists, since the accumulated counts depend on its bins."""
        if not self.baseline.is_written():
            profiles = stability.decile_profiles(
                periods.baseline(history).withColumn("is_baseline", lit(True))
            )
            self.baseline.replace(
                profiles.withColumn("ends_at", lit(periods.baseline_end))
            )

    def stream(self, batch_size: int | None) -> DataFrame:
        if not self.baseline.is_written():
            raise RuntimeError(
                "there is no baseline to compare with: call fix_baseline first"
            )
        baseline_rows = (
            self.baseline.read().withColumn("ends_at", unix_micros("ends_at")).collect()
        )
        profiles = [
            stability.BaselineProfile(row.feature, row.edges, row.baseline_counts)
            for row in baseline_rows
        ]
        feature_rows = super().stream(batch_size)
        if baseline_rows:
            feature_rows = feature_rows.filter(
                col("computed_at") >= from_epoch_micros(baseline_rows[0].ends_at)
            )
        return stability.hourly_psi(feature_rows, profiles)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.scores.upsert(batch, ["hour_start", "feature"])
