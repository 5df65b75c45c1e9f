"""Streaming ingestion jobs that move data from the exchange feed to the tick topic and the archive."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tickloom.defaults import ALLOWED_DELAY
from tickloom.functions.payloads import nullify_valid_payloads
from tickloom.ingest import ticks, trades
from tickloom.ingest.ticks import ARRIVAL_ORDER
from tickloom.operators.timespan import get_time_bounds
from tickloom.schemas import RAW_TICKS_SCHEMA, TRADE_MESSAGES_SCHEMA
from tickloom.session import cached, run_concurrently
from tickloom.sources.daily import DatePartitionedTable, TimeRange
from tickloom.sources.tables import Table
from tickloom.sources.topics import open_topic
from tickloom.streaming.runtime import BatchCounters, StreamJob


class TradeIngest(StreamJob):
    """Publishes a tick for each trade in the feed to `topic` (default: a directory under `output`).

    Control messages are skipped, and malformed messages are written to `quarantine`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        topic: str | None = None,
        volume_scales: Mapping[str, int] = trades.VOLUME_SCALES,
    ) -> None:
        super().__init__(spark, source, output)
        self.volume_scales = volume_scales
        self.topic = open_topic(spark, topic or self.path("topic"))
        self.quarantine = DatePartitionedTable(
            spark,
            self.path("quarantine"),
            trades.REJECTED_MESSAGES_SCHEMA,
            dated_by="received_at",
        )
        self.counters = BatchCounters(
            spark, self.path("counters"), "sent", "skipped", "quarantined"
        )

    def stream(self, batch_size: int | None) -> DataFrame:
        return self.read(TRADE_MESSAGES_SCHEMA, batch_size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_control = col("reason") == trades.CONTROL_MESSAGE
        outcomes = {
            "sent": isnull("reason"),
            "skipped": is_control,
            "quarantined": ~is_control,
        }
        with cached(nullify_valid_payloads(trades.parse_messages(batch))) as parsed:
            counts = parsed.agg(
                *[
                    count_if(condition).alias(name)
                    for name, condition in outcomes.items()
                ]
            ).first()
            records = ticks.encode_ticks(
                trades.to_ticks(parsed, self.volume_scales), "msg_id", "received_at"
            )
            run_concurrently(
                self.spark,
                lambda: self.topic.publish(records, batch_id),
                lambda: self.quarantine.append(
                    trades.get_rejected_messages(parsed).filter(~is_control), batch_id
                ),
            )
        self.counters.record(batch_id, **counts.asDict())


class FeedCounters(StreamJob):
    """Maintains each symbol's trade count and last received price in `counts`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        schema = (
            "symbol string, sent bigint, last_price double, last_received_at timestamp"
        )
        self.counts = Table(spark, self.path("counts"), schema)

    def stream(self, batch_size: int | None) -> DataFrame:
        messages = self.read(TRADE_MESSAGES_SCHEMA, batch_size)
        return trades.feed_counters(trades.to_ticks(trades.parse_messages(messages)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.counts.upsert(batch, ["symbol"])


class TickArchive(StreamJob):
    """Decodes the tick topic into `ticks` and writes malformed records to `quarantine`.

    Records are deduplicated regardless of how often or how late the topic redelivers them.
    """

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        self.ticks = DatePartitionedTable(
            spark,
            self.path("ticks"),
            ticks.DECODED_TICKS_SCHEMA,
            "ingest_ts",
            ordered_by=ARRIVAL_ORDER,
        )
        self.quarantine = DatePartitionedTable(
            spark,
            self.path("quarantine"),
            ticks.MALFORMED_RECORDS_SCHEMA,
            dated_by="ingest_ts",
        )

    def stream(self, batch_size: int | None) -> DataFrame:
        return open_topic(self.spark, self.source).stream(
            batch_size, self.started_millis()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.archive(batch, batch_id)

    def archive(self, records: DataFrame, batch_id: int) -> tuple[DataFrame, TimeRange]:
        """Append new records, and return their ticks and a time range covering their ingestion times."""
        with cached(nullify_valid_payloads(ticks.parse_records(records))) as parsed:
            time_range = get_time_bounds(parsed, "ingest_ts")
            decoded = ticks.decode_ticks(parsed).distinct()
            malformed = ticks.get_malformed_records(parsed).distinct()
            archived, _ = run_concurrently(
                self.spark,
                lambda: self.ticks.append_new(
                    decoded, col("tick_id"), time_range, batch_id
                ),
                lambda: self.quarantine.append_new(
                    malformed, col("record_id"), time_range, batch_id
                ),
            )
        return archived, time_range


class TickDeduplication(StreamJob):
    """Writes the first on-time arrival of each trade to `ticks`. Input must be in arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        allowed_delay: timedelta = ALLOWED_DELAY,
    ) -> None:
        super().__init__(spark, source, output)
        self.allowed_delay = allowed_delay
        self.ticks = DatePartitionedTable(
            spark,
            self.path("ticks"),
            RAW_TICKS_SCHEMA,
            "event_ts",
            ordered_by=ARRIVAL_ORDER,
        )
        self.counters = BatchCounters(
            spark, self.path("counters"), "kept", "late", "copies"
        )

    def stream(self, batch_size: int | None) -> DataFrame:
        return self.read(RAW_TICKS_SCHEMA, batch_size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_late = ticks.is_late(self.allowed_delay)
        total_count, late_count = batch.agg(count("*"), count_if(is_late)).first()
        deduplicated = ticks.deduplicate_trades(batch.filter(~is_late))
        time_range = get_time_bounds(batch.filter(~is_late), "event_ts")
        written_count = self.ticks.append_new(
            deduplicated, ticks.trade_dedup_key(), time_range, batch_id
        ).count()
        self.counters.record(
            batch_id,
            kept=written_count,
            late=late_count,
            copies=total_count - late_count - written_count,
        )
