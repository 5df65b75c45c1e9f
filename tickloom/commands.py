"""Job entry points that take input and output paths. The CLI is generated from their signatures.

Batch entry points run their job. Streaming entry points return it, to be run once or continuously.
"""

import json
from datetime import datetime

from pyspark.sql import SparkSession

from tickloom.defaults import MODEL_NAME
from tickloom.drift.checks import MIN_DRIFTED_SHARE
from tickloom.drift.periods import Periods
from tickloom.jobs import features as feature_jobs
from tickloom.jobs import training
from tickloom.jobs.drift import DriftReportStore
from tickloom.jobs.health import report_health
from tickloom.jobs.loop import LearningLoop
from tickloom.jobs.metrics import export_gateway_metrics
from tickloom.jobs.offline import OfflineStoreJob
from tickloom.jobs.registry import apply_stage_requests, gate_latest_versions
from tickloom.jobs.scoring import score_with_production_model, score_with_rule
from tickloom.jobs.ticks import quarantine_messages, replay_ticks
from tickloom.model.registry import ModelRegistry
from tickloom.model.versions import require_production
from tickloom.plans.catalog import find_query
from tickloom.store.online import OnlineStore
from tickloom.store.retrieval import lookup_symbol_features
from tickloom.streaming.features import (
    EventTimeFeatures,
    HoppingFeatures,
    LiveFeatures,
    SecondFeatures,
)
from tickloom.streaming.ingest import (
    FeedCounters,
    TickArchive,
    TickDeduplication,
    TradeIngest,
)
from tickloom.streaming.monitoring import DriftAlerts, LatencyAlerts, PredictionCounts
from tickloom.streaming.runtime import StreamJob
from tickloom.streaming.serving import (
    OnlineServing,
    PredictionServing,
    RefreshingScorer,
    RequestEnrichment,
)
from tickloom.streaming.store import ExpiryMonitor, FeaturePublisher, FeaturePush


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data directory, and show the result or write it to a new directory."""
    result_df = find_query(name)(spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def quarantine(spark: SparkSession, messages: str, output: str) -> None:
    """Quarantine exchange messages that produce no tick, recording the rejection reason."""
    quarantine_messages(spark.read.parquet(messages), output)


def replay(spark: SparkSession, ticks: str, topic: str) -> None:
    """Republish archived ticks to a topic."""
    replay_ticks(spark.read.parquet(ticks), topic)


def backfill(spark: SparkSession, ticks: str, output: str) -> None:
    """Rebuild the offline feature table from the tick archive."""
    feature_jobs.backfill_features(spark.read.parquet(ticks), output)


def offline_store(spark: SparkSession, topic: str, archive: str, store: str) -> None:
    """Stream new ticks into the offline store, then rebuild and compact closed date partitions. Schedule daily."""
    OfflineStoreJob(spark, topic, archive, store).run_once()


def tick_features(spark: SparkSession, ticks: str, output: str) -> None:
    """Write a feature row for every tick that arrived on time."""
    feature_jobs.store_on_time_features(spark.read.parquet(ticks), output)


def repair(spark: SparkSession, ticks: str, output: str) -> None:
    """Merge late-arriving ticks into the table written by tick-features."""
    feature_jobs.repair_late_ticks(spark.read.parquet(ticks), output)


def training_set(spark: SparkSession, ticks: str, output: str) -> None:
    """Write a labelled training set directly from the tick archive."""
    feature_jobs.build_training_set(spark.read.parquet(ticks), output)


def export_features(spark: SparkSession, features: str, output: str) -> None:
    """Export the offline store as the feature view's file source."""
    feature_jobs.export_features(spark.read.parquet(features), output)


def materialize_online(
    spark: SparkSession, features: str, output: str, as_of: datetime | None = None
) -> None:
    """Rebuild the online store from the offline store."""
    feature_jobs.materialize_online(spark.read.parquet(features), output, as_of)


def look_up(
    spark: SparkSession, online: str, symbol: str, as_of: datetime | None = None
) -> None:
    """Print one symbol's features from an online store as JSON."""
    print(json.dumps(lookup_symbol_features(OnlineStore(spark, online), symbol, as_of)))


def train(
    spark: SparkSession,
    features: str,
    registry: str,
    as_of: datetime | None = None,
    model: str = MODEL_NAME,
    min_improvement: float = 0.0,
) -> None:
    """Train, register and evaluate a model version for promotion. Run nightly with the scheduled time as --as-of."""
    history_df = spark.read.parquet(features)
    model_registry = ModelRegistry(spark, registry).open()
    training.train_nightly(
        history_df, model_registry, as_of, model, min_improvement=min_improvement
    ).show(vertical=True)


def backtest(spark: SparkSession, features: str, output: str) -> None:
    """Backtest nightly training on historical data and show each run's result."""
    training.backtest_nights(spark.read.parquet(features), output).show()


def retrain_on_drift(
    spark: SparkSession,
    features: str,
    versions: str,
    output: str,
    as_of: datetime | None = None,
) -> None:
    """If the features have drifted, train a challenger and record whether it beats the champion."""
    training.retrain_on_drift(
        spark.read.parquet(features), spark.read.parquet(versions), output, as_of
    ).show()


def promote(spark: SparkSession, stage_requests: str, registry: str) -> None:
    """Apply manual stage transitions to the model registry."""
    apply_stage_requests(
        ModelRegistry(spark, registry).open(), spark.read.parquet(stage_requests)
    )


def gate(spark: SparkSession, registry: str, min_improvement: float = 0.0) -> None:
    """Promote or stage each model's latest version."""
    gate_latest_versions(ModelRegistry(spark, registry).open(), min_improvement).show()


def check_production(
    spark: SparkSession, versions: str, model: str = MODEL_NAME
) -> None:
    """Fail unless the model has a Production version."""
    require_production(spark.read.parquet(versions), model)


def score(
    spark: SparkSession, features: str, output: str, versions: str | None = None
) -> None:
    """Score the offline store with the Production model, or with the fallback rule if no versions are given."""
    history_df = spark.read.parquet(features)
    if versions:
        score_with_production_model(history_df, spark.read.parquet(versions), output)
    else:
        score_with_rule(history_df, output)


def check_drift(
    spark: SparkSession,
    features: str,
    output: str,
    as_of: datetime | None = None,
    threshold: float = MIN_DRIFTED_SHARE,
) -> None:
    """Check the last hour for drift and write the report, alert and gauge metric. Schedule hourly."""
    DriftReportStore(spark, output, threshold).check(
        spark.read.parquet(features), as_of
    )


def backfill_drift(
    spark: SparkSession,
    features: str,
    output: str,
    threshold: float = MIN_DRIFTED_SHARE,
) -> None:
    """Backfill hourly drift reports, both overall and per symbol."""
    report_store = DriftReportStore(spark, output, threshold)
    history_df = spark.read.parquet(features)
    report_store.backfill(history_df)
    report_store.backfill_symbols(history_df)


def export_metrics(
    spark: SparkSession, predictions: str, access_log: str, online: str, output: str
) -> None:
    """Write the gateway's metric series as text."""
    export_gateway_metrics(
        *map(spark.read.parquet, (predictions, access_log, online)), output
    )


def health(
    spark: SparkSession,
    ticks: str,
    online: str,
    symbols: str,
    predictions: str,
    features: str,
    versions: str,
    output: str,
) -> None:
    """Write and show health check results for the feed, online store, model, drift and latency."""
    report_health(
        spark, ticks, online, symbols, predictions, features, versions, output
    ).read().show()


def loop(spark: SparkSession, data: str, output: str) -> None:
    """Run the end-to-end pipeline once, processing only what is new since the last run."""
    LearningLoop(spark, data, output).run_once()


def ingest(
    spark: SparkSession, messages: str, output: str, topic: str | None = None
) -> StreamJob:
    """Stream exchange messages to the tick topic."""
    return TradeIngest(spark, messages, output, topic)


def count_trades(spark: SparkSession, messages: str, output: str) -> StreamJob:
    """Maintain a running trade count and the latest price for each symbol."""
    return FeedCounters(spark, messages, output)


def archive(spark: SparkSession, topic: str, output: str) -> StreamJob:
    """Stream the tick topic into the tick archive."""
    return TickArchive(spark, topic, output)


def live_features(
    spark: SparkSession, topic: str, output: str, store: str | None = None
) -> StreamJob:
    """Stream the tick topic into the archive and the online and offline feature stores."""
    return LiveFeatures(spark, topic, output, store)


def deduplicate(spark: SparkSession, ticks: str, output: str) -> StreamJob:
    """Deduplicate the tick stream and drop ticks that arrive too late."""
    return TickDeduplication(spark, ticks, output)


def event_time_features(spark: SparkSession, ticks: str, output: str) -> StreamJob:
    """Stream per-tick features that match the batch results."""
    return EventTimeFeatures(spark, ticks, output)


def second_features(spark: SparkSession, ticks: str, output: str) -> StreamJob:
    """Stream features once per second for each symbol, for very high tick rates."""
    return SecondFeatures(spark, ticks, output)


def hopping_features(spark: SparkSession, ticks: str, output: str) -> StreamJob:
    """Stream price statistics over ten-minute windows that slide every minute."""
    return HoppingFeatures(spark, ticks, output)


def push_features(
    spark: SparkSession, features: str, output: str, online: str | None = None
) -> StreamJob:
    """Stream pushed feature rows into both feature stores, optionally seeding the online store from a snapshot."""
    job = FeaturePush(spark, features, output)
    if online:
        job.online.seed(spark.read.parquet(online))
    return job


def publish_features(
    spark: SparkSession, features: str, output: str, topic: str | None = None
) -> StreamJob:
    """Stream feature rows to a topic."""
    return FeaturePublisher(spark, features, output, topic)


def watch_expiry(spark: SparkSession, features: str, output: str) -> StreamJob:
    """Maintain a table of online feature expiry events."""
    return ExpiryMonitor(spark, features, output)


def enrich(
    spark: SparkSession, requests: str, symbols: str, features: str, output: str
) -> StreamJob:
    """Join the request stream with the feature stream."""
    return RequestEnrichment(spark, requests, output, symbols, features)


def serve(
    spark: SparkSession,
    requests: str,
    symbols: str,
    features: str,
    versions: str,
    output: str,
    model: str = MODEL_NAME,
) -> StreamJob:
    """Serve a stream of prediction requests and log the responses."""
    return PredictionServing(
        spark, requests, output, symbols, features, versions, model
    )


def serve_online(
    spark: SparkSession,
    requests: str,
    symbols: str,
    online: str,
    versions: str,
    output: str,
    model: str = MODEL_NAME,
) -> StreamJob:
    """Serve a stream of prediction requests using only the online store, and log the responses."""
    return OnlineServing(spark, requests, output, symbols, online, versions, model)


def score_stream(
    spark: SparkSession, features: str, versions: str, stage_requests: str, output: str
) -> StreamJob:
    """Score the feature stream, hot-swapping to newer Production model versions."""
    return RefreshingScorer(spark, features, output, versions, stage_requests)


def count_predictions(spark: SparkSession, predictions: str, output: str) -> StreamJob:
    """Maintain hourly prediction counts."""
    return PredictionCounts(spark, predictions, output)


def watch_latency(spark: SparkSession, predictions: str, output: str) -> StreamJob:
    """Maintain a table of five-minute windows that miss the latency target."""
    return LatencyAlerts(spark, predictions, output)


def watch_drift(
    spark: SparkSession, features: str, output: str, as_of: datetime | None = None
) -> StreamJob:
    """Maintain hourly stability scores against a baseline fixed on the first run."""
    job = DriftAlerts(spark, features, output)
    history_df = spark.read.parquet(features)
    job.fix_baseline(history_df, Periods.of(history_df, as_of))
    return job


BATCH_COMMANDS = (
    query,
    quarantine,
    replay,
    backfill,
    offline_store,
    tick_features,
    repair,
    training_set,
    export_features,
    materialize_online,
    look_up,
    train,
    backtest,
    retrain_on_drift,
    promote,
    gate,
    check_production,
    score,
    check_drift,
    backfill_drift,
    export_metrics,
    health,
    loop,
)
STREAM_COMMANDS = (
    ingest,
    count_trades,
    archive,
    live_features,
    deduplicate,
    event_time_features,
    second_features,
    hopping_features,
    push_features,
    publish_features,
    watch_expiry,
    enrich,
    serve,
    serve_online,
    score_stream,
    count_predictions,
    watch_latency,
    watch_drift,
)
