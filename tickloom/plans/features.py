"""Queries that compute features from ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.defaults import EMIT_INTERVAL
from tickloom.features import live, windows
from tickloom.ingest import trades
from tickloom.jobs import features as jobs
from tickloom.jobs.offline import OfflineStoreJob
from tickloom.model.scoring import score_by_rule
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.throttle import throttle
from tickloom.schemas import FEATURES
from tickloom.session import materialize
from tickloom.sources.files import join_path, create_scratch_dir
from tickloom.sources.inputs import read_table, get_table_path
from tickloom.streaming.features import (
    EventTimeFeatures,
    HoppingFeatures,
    LiveFeatures,
    SecondFeatures,
)


def tick_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six event-time sliding-window features for every archived tick."""
    return windows.tick_features(read_table(spark, data_dir, "raw_ticks"))


def per_second_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per symbol and second, for tick rates too high to emit one row per tick."""
    return windows.second_features(
        windows.aggregate_by_second(read_table(spark, data_dir, "raw_ticks"))
    )


def throttle_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that would trigger a feature computation on arrival, with the number each suppresses."""
    return throttle(
        read_table(spark, data_dir, "raw_ticks"), "ingest_ts", "tick_id", EMIT_INTERVAL
    )


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the offline feature table from the tick archive."""
    table = jobs.backfill_features(
        read_table(spark, data_dir, "raw_ticks"), create_scratch_dir(spark, "backfill")
    )
    return table.read().select("symbol", "computed_at", *FEATURES)


def late_tick_feature_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store features for on-time ticks, recompute those affected by late ticks, and return the upserted rows."""
    ticks = read_table(spark, data_dir, "raw_ticks")
    output_dir = create_scratch_dir(spark, "repair")
    jobs.store_on_time_features(ticks, output_dir)
    return jobs.repair_late_ticks(ticks, output_dir).drop("event_ts")


def live_backfill_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks whose five-minute window differs between the live job and a backfill."""
    return live.live_backfill_differences(read_table(spark, data_dir, "raw_ticks"))


def ticks_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled training set directly from the tick archive."""
    ticks = read_table(spark, data_dir, "raw_ticks")
    return jobs.build_training_set(
        ticks, create_scratch_dir(spark, "training-set")
    ).read()


def trades_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed symbol's current features and rule-based signal from raw exchange messages."""
    parsed = trades.parse_messages(read_table(spark, data_dir, "trade_messages"))
    listed_ticks = trades.to_ticks(
        parsed.join(read_table(spark, data_dir, "listed_symbols"), "symbol", "semi")
    )
    ticks = materialize(
        listed_ticks.select("msg_id", "symbol", "event_ts", "price", "volume")
    )
    return score_by_rule(windows.last_trade_features(ticks, "msg_id")).drop(
        "confidence", "model_ver"
    )


def feature_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live feature job on the tick topic and return the offline feature rows it writes."""
    job = LiveFeatures(
        spark,
        get_table_path(data_dir, "tick_events"),
        create_scratch_dir(spark, "live-features"),
    )
    return (
        job.drain()
        .offline.read()
        .drop("origin")
        .withColumnRenamed("row_id", "record_id")
    )


def offline_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offline store from live rows and backfills of completed days.

    Returns each stored row with the next average price, which is used to label it.
    """
    scratch_dir = create_scratch_dir(spark, "offline-store")
    job = OfflineStoreJob(
        spark,
        get_table_path(data_dir, "tick_events"),
        join_path(scratch_dir, "archive"),
        join_path(scratch_dir, "store"),
    )
    job.run_once()
    stored_features = job.store.read().select(
        "symbol", "computed_at", "origin", *FEATURES
    )
    return OrderedRows(stored_features, ["symbol"], ["computed_at"]).with_next(
        next_avg_price=col("avg_price_5m")
    )


def stream_event_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming per-tick features by event time, dropping duplicates and ticks that arrive too late."""
    job = EventTimeFeatures(
        spark,
        get_table_path(data_dir, "raw_ticks"),
        create_scratch_dir(spark, "event-time"),
    )
    return job.drain().features.read()


def stream_hopping_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming price statistics per symbol over ten-minute windows with a one-minute slide."""
    job = HoppingFeatures(
        spark,
        get_table_path(data_dir, "raw_ticks"),
        create_scratch_dir(spark, "hopping"),
    )
    return job.drain().windows.read()


def stream_second_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming features per symbol and second of ingestion time, for very high tick rates."""
    job = SecondFeatures(
        spark,
        get_table_path(data_dir, "raw_ticks"),
        create_scratch_dir(spark, "seconds"),
    )
    return job.drain().features.read()
