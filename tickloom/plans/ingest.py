"""Queries on the exchange feed, the tick topic and the tick archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, get_json_object, inline

from tickloom.ingest import quality
from tickloom.ingest.ticks import TICK_FIELDS
from tickloom.jobs.ticks import quarantine_messages, replay_ticks
from tickloom.sources.files import create_scratch_dir
from tickloom.sources.inputs import read_table, get_table_path
from tickloom.streaming.ingest import (
    FeedCounters,
    TickArchive,
    TickDeduplication,
    TradeIngest,
)


def trade_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exchange feed to the tick topic and return the ticks as a consumer would deserialize them."""
    job = TradeIngest(
        spark,
        get_table_path(data_dir, "trade_messages"),
        create_scratch_dir(spark, "ingest"),
    ).drain()
    tick = from_json("payload", f"{TICK_FIELDS}, timestamp string")
    published = job.topic.read().select(
        col("record_id").alias("msg_id"), inline(array(tick))
    )
    return published.withColumn("event_ts", col("timestamp").cast("timestamp")).drop(
        "timestamp"
    )


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected exchange messages with their rejection reasons, for inspection and replay."""
    messages = read_table(spark, data_dir, "trade_messages")
    return quarantine_messages(messages, create_scratch_dir(spark, "quarantine")).read()


def stream_feed_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed and return each symbol's cumulative trade count and last price."""
    job = FeedCounters(
        spark,
        get_table_path(data_dir, "trade_messages"),
        create_scratch_dir(spark, "feed-counters"),
    )
    return job.drain().counts.read()


def tick_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick topic into the archive and return the typed ticks."""
    job = TickArchive(
        spark,
        get_table_path(data_dir, "tick_events"),
        create_scratch_dir(spark, "archive"),
    )
    return job.drain().ticks.read().withColumnRenamed("tick_id", "record_id")


def tick_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of topic records that were redelivered, malformed or filled with defaults."""
    return quality.hourly_decode_stats(read_table(spark, data_dir, "tick_events"))


def tick_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the tick archive and return the resulting keyed JSON records."""
    records = replay_ticks(
        read_table(spark, data_dir, "raw_ticks"), create_scratch_dir(spark, "replay")
    ).read()
    iso_timestamp = get_json_object("payload", "$.timestamp").alias("iso_timestamp")
    return records.select(
        col("record_id").alias("tick_id"), "msg_key", iso_timestamp, "payload"
    )


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream, keeping first arrivals and dropping ticks that arrive too late."""
    job = TickDeduplication(
        spark, get_table_path(data_dir, "raw_ticks"), create_scratch_dir(spark, "dedup")
    )
    return (
        job.drain()
        .ticks.read()
        .drop("bid", "ask")
        .withColumn("volume", col("volume").cast("int"))
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trade and tick count for each symbol in the archive."""
    return quality.get_latest_trades(read_table(spark, data_dir, "raw_ticks"))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on late and out-of-order ticks for each symbol."""
    return quality.lateness_stats(read_table(spark, data_dir, "raw_ticks"))


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's tick rate and running total in five-minute buckets."""
    return quality.throughput(read_table(spark, data_dir, "raw_ticks"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute backlog of ticks awaiting ingestion and whether it meets the target."""
    return quality.backlog(read_table(spark, data_dir, "raw_ticks"))
