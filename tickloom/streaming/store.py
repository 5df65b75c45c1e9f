"""Streaming jobs that write features to the offline and online stores, publish them and monitor TTL expiry."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tickloom.defaults import ONLINE_TTL
from tickloom.operators.timespan import get_time_bounds
from tickloom.schemas import FEATURE_HISTORY_SCHEMA
from tickloom.session import cached, run_concurrently
from tickloom.sources.daily import DatePartitionedTable
from tickloom.sources.topics import open_topic
from tickloom.store.offline import (
    PUSHED,
    encode_features,
    open_offline_table,
    with_origin,
)
from tickloom.store.online import OnlineStore, find_expirations
from tickloom.streaming.runtime import BatchStateTable, Watermark, StreamJob


class FeatureRowJob(StreamJob):
    """Base class for jobs whose source is a table of feature rows."""

    def stream(self, batch_size: int | None) -> DataFrame:
        return self.read(FEATURE_HISTORY_SCHEMA, batch_size)


class FeaturePush(FeatureRowJob):
    """Appends pushed feature rows to `offline` and upserts them into `online`. Rows may arrive in any order."""

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, source, output)
        self.offline = open_offline_table(spark, self.path("features"))
        self.online = OnlineStore(spark, self.path("online"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.offline.append(
                with_origin(batch_df, PUSHED),
                batch_id,
                get_time_bounds(batch_df, "computed_at"),
            ),
            lambda: self.online.upsert(batch_df),
        )


class FeaturePublisher(FeatureRowJob):
    """Publishes each feature row as a keyed JSON record to `topic`, which defaults to a directory under `output`."""

    def __init__(
        self, spark: SparkSession, source: str, output: str, topic: str | None = None
    ) -> None:
        super().__init__(spark, source, output)
        self.topic = open_topic(spark, topic or self.path("topic"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.topic.publish(encode_features(batch_df), batch_id)


class ExpiryMonitor(FeatureRowJob):
    """Records each expiration of a symbol's online entry in `outages`. Rows must arrive in event-time order.

    An ongoing outage is reported as pending, with a null `restored_at`.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str, ttl: timedelta = ONLINE_TTL
    ) -> None:
        super().__init__(spark, source, output)
        self.ttl = ttl
        schema = "symbol string, expired_at timestamp, restored_at timestamp, outage_seconds double"
        self.outages = DatePartitionedTable(
            spark, self.path("outages"), schema, dated_by="expired_at"
        )
        self._last_writes = BatchStateTable(
            spark,
            self.path("state/last_writes"),
            "symbol string, computed_at timestamp",
        )
        self._clock = Watermark(spark, self.path("state/clock"))

    def stream(self, batch_size: int | None) -> DataFrame:
        return super().stream(batch_size).select("symbol", "computed_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        _, watermark = self._clock.advance(batch_df, "computed_at", batch_id)
        with cached(
            find_expirations(
                self._last_writes.before(batch_id).unionByName(batch_df), self.ttl
            )
        ) as expirations_df:
            last_writes_df = expirations_df.filter(isnull("restored_at"))
            run_concurrently(
                self.spark,
                lambda: self.outages.append(
                    expirations_df.filter(isnotnull("restored_at")), batch_id
                ),
                lambda: self.outages.replace_undated(
                    last_writes_df.filter(col("expired_at") < watermark)
                ),
                lambda: self._last_writes.save(last_writes_df, batch_id),
            )
