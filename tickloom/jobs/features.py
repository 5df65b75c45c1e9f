"""Batch jobs that build, repair and export feature tables. Each writes one named table in `output`."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.features.repair import recompute_late_features
from tickloom.features.windows import TICK_COLUMNS, throttled_features, tick_features
from tickloom.ingest.ticks import deduplicate_trades, is_late
from tickloom.model.labels import labelled_rows
from tickloom.schemas import FEATURE_FIELDS, TICK_FEATURES_SCHEMA
from tickloom.session import checkpoint, materialize
from tickloom.sources import files
from tickloom.sources.daily import DatePartitionedTable
from tickloom.sources.tables import Table
from tickloom.store import offline, online
from tickloom.store.view import TICK_VIEW

EXPORTED_FEATURES_SCHEMA = (
    f"symbol string, computed_at timestamp, {FEATURE_FIELDS}, copies bigint"
)
TRAINING_SET_SCHEMA = (
    "symbol string, computed_at timestamp, avg_price_5m double, momentum_1m double, vwap_10m double, "
    "volatility_10m double, trade_count_5m bigint, label int"
)


def compute_backfill_rows(ticks: DataFrame) -> DataFrame:
    """Deduplicate archived ticks and compute throttled event-time features for the offline store."""
    features = throttled_features(
        deduplicate_trades(ticks.select(*TICK_COLUMNS, "event_id", "ingest_ts"))
    )
    return offline.with_origin(features, offline.BACKFILL)


def backfill_features(ticks: DataFrame, output: str) -> DatePartitionedTable:
    """Rebuild the offline `features` partitions covered by the archive. `output` may belong to a stopped live job."""
    table = offline.open_offline_table(
        ticks.sparkSession, files.join_path(output, "features")
    )
    table.replace_days(compute_backfill_rows(ticks))
    return table


def build_training_set(ticks: DataFrame, output: str) -> Table:
    """Write `training_set`: throttled features computed from ticks, labelled using each symbol's next row."""
    table = Table(
        ticks.sparkSession,
        files.join_path(output, "training_set"),
        TRAINING_SET_SCHEMA,
        dated_by="computed_at",
    )
    table.replace(labelled_rows(materialize(throttled_features(ticks))))
    return table


def store_on_time_features(ticks: DataFrame, output: str) -> Table:
    """Write `tick_features` excluding late-arriving ticks, as a live job would."""
    table = _tick_feature_table(ticks, output)
    table.replace(tick_features(ticks.filter(~is_late())))
    return table


def repair_late_ticks(ticks: DataFrame, output: str) -> DataFrame:
    """Recompute the features affected by late ticks, upsert them into `tick_features`, and return them."""
    repairs = materialize(recompute_late_features(ticks))
    _tick_feature_table(ticks, output).upsert(repairs, ["tick_id"])
    return repairs


def export_features(history: DataFrame, output: str) -> Table:
    """Write `feature_view`, the view's file source, with one row per symbol and timestamp."""
    TICK_VIEW.validate(history)
    table = Table(
        history.sparkSession,
        files.join_path(output, "feature_view"),
        EXPORTED_FEATURES_SCHEMA,
        dated_by="computed_at",
    )
    table.replace(offline.deduplicate_history(history))
    return table


def materialize_online(
    history: DataFrame, output: str, now: datetime | None = None
) -> DataFrame:
    """Overwrite `online_entries` with each symbol's latest row unless expired; return both live and expired entries."""
    entries = checkpoint(online.build_entries_from_history(history, now))
    table = Table(
        history.sparkSession,
        files.join_path(output, "online_entries"),
        online.KEY_VALUE_SCHEMA,
    )
    table.replace(online.to_key_values(entries.filter(col("live"))))
    return entries


def _tick_feature_table(ticks: DataFrame, output: str) -> Table:
    return Table(
        ticks.sparkSession,
        files.join_path(output, "tick_features"),
        TICK_FEATURES_SCHEMA,
        dated_by="event_ts",
    )
