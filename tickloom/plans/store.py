"""Queries for feature store ingestion, retrieval and health checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object, isnull, when

from tickloom.jobs.features import export_features, materialize_online
from tickloom.schemas import FEATURES
from tickloom.sources.files import create_scratch_dir
from tickloom.sources.inputs import read_table, read_tables, get_table_path
from tickloom.store import health, requests, retrieval
from tickloom.streaming.serving import RequestEnrichment
from tickloom.streaming.store import ExpiryMonitor, FeaturePublisher, FeaturePush


def feature_push_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push feature history to the online and offline stores and return the online entries with offline row counts."""
    job = FeaturePush(
        spark,
        get_table_path(data_dir, "feature_history"),
        create_scratch_dir(spark, "push"),
    )
    job.online.seed(read_table(spark, data_dir, "online_store"))
    offline_counts_df = (
        job.drain()
        .offline.read()
        .groupBy("symbol")
        .agg(count("*").alias("offline_rows"))
    )
    entries_df = (
        job.online.entries()
        .join(offline_counts_df, "symbol", "left")
        .fillna(0, ["offline_rows"])
    )
    origin = when(isnull("row_id"), "kept").otherwise("pushed")
    return entries_df.select(
        "symbol", origin.alias("origin"), *FEATURES, "computed_at", "offline_rows"
    )


def online_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each symbol's latest offline row into the online store, with its key and expiry time."""
    return materialize_online(
        read_table(spark, data_dir, "feature_history"),
        create_scratch_dir(spark, "online"),
    )


def offline_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the offline store as the feature view's file source and return the exported rows."""
    return export_features(
        read_table(spark, data_dir, "feature_history"),
        create_scratch_dir(spark, "export"),
    ).read()


def feature_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feature rows to a topic and return the published keyed JSON records."""
    job = FeaturePublisher(
        spark,
        get_table_path(data_dir, "feature_history"),
        create_scratch_dir(spark, "feature-topic"),
    )
    iso_computed_at = get_json_object("payload", "$.computed_at").alias(
        "iso_computed_at"
    )
    return (
        job.drain()
        .topic.read()
        .select(col("record_id").alias("row_id"), "msg_key", iso_computed_at, "payload")
    )


def feature_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online store's response to each feature lookup request."""
    requests_df, symbols_df, entries_df = read_tables(
        spark, data_dir, "api_requests", "listed_symbols", "online_store"
    )
    return retrieval.lookup_online_features(
        requests.filter_by_endpoint(requests_df, requests.LOOKUP_ENDPOINT),
        symbols_df,
        entries_df,
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the features available as of its request time."""
    return retrieval.get_point_in_time_features(
        *read_tables(spark, data_dir, "api_requests", "feature_history")
    )


def stream_request_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and feature streams to enrich each request with the online features as of its request time."""
    job = RequestEnrichment(
        spark,
        source=get_table_path(data_dir, "api_requests"),
        output=create_scratch_dir(spark, "enrichment"),
        symbols=get_table_path(data_dir, "listed_symbols"),
        features=get_table_path(data_dir, "feature_history"),
    )
    return job.drain().enriched.read().drop("requested_at")


def stream_online_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages in which a symbol's online features exceeded their TTL, with expiry and recovery times."""
    job = ExpiryMonitor(
        spark,
        get_table_path(data_dir, "feature_history"),
        create_scratch_dir(spark, "expiry"),
    )
    return job.drain().outages.read()


def online_offline_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each online feature value with the latest offline value to detect training-serving skew."""
    return health.compare_online_offline(
        *read_tables(spark, data_dir, "online_store", "feature_history")
    )


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the age of each listed symbol's latest features against the freshness target and staleness threshold."""
    return health.compute_freshness(
        *read_tables(spark, data_dir, "feature_history", "listed_symbols")
    )


def feature_catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature catalog for each listed symbol, with live values and health flags."""
    return health.compute_catalog_status(
        *read_tables(spark, data_dir, "listed_symbols", "online_store")
    )


def feature_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests, online store hits and misses per hour. Misses would be served zero-filled features."""
    return health.compute_hit_rates(
        *read_tables(
            spark, data_dir, "api_requests", "listed_symbols", "feature_history"
        )
    )
