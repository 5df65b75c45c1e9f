"""Job that maintains a single offline feature store for live and backfilled rows."""

from datetime import date

from pyspark.sql import SparkSession

from tickloom.functions.times import utc_date
from tickloom.jobs.features import compute_backfill_rows
from tickloom.operators.timespan import get_latest_timestamp
from tickloom.streaming.features import LiveFeatures


class OfflineStoreJob:
    """Streams the tick topic into `archive` and `store`, and backfills closed date partitions.

    Live rows are available immediately but exclude late ticks. A partition closes once records for a later date
    arrive, and is then rebuilt from the archive by event time. Every step is safe to interrupt and rerun.
    """

    def __init__(
        self, spark: SparkSession, source: str, archive: str, store: str
    ) -> None:
        self.live = LiveFeatures(spark, source, archive, store=store)
        self.store = self.live.offline

    def run_once(self, batch_size: int | None = None) -> None:
        """Ingest new records, backfill the store's closed partitions, and compact the archive's closed partitions."""
        self.live.drain(batch_size)
        self.backfill_closed_days()
        self.live.compact()

    def backfill_closed_days(self) -> None:
        """Overwrite all closed date partitions with features recomputed from the archive."""
        for table in self.live.tables:
            table.recover()
        latest_ingest_date = self._today()
        backfill_df = compute_backfill_rows(
            self.live.ticks.read().filter(utc_date("event_ts") < latest_ingest_date)
        )
        self.store.replace_days(backfill_df, all_before=latest_ingest_date)

    def _today(self) -> date:
        return max(
            get_latest_timestamp(table.read(), "ingest_ts")
            for table in (self.live.ticks, self.live.quarantine)
        ).date()
