"""Shared runtime for streaming jobs: query execution and state kept between micro-batches.

Aggregation jobs keep their state in Spark's state store. Jobs whose result depends on the order of a
symbol's rows do not, because a stateful operator processes all rows for a key in a single task. They
instead apply the batch operators to each micro-batch together with summary rows from a `BatchStateTable`.
This distributes a hot symbol across the cluster and gives streaming and backfills the same code and results.

Spark replays at most the last micro-batch, with the same rows and batch ID. Every write is either keyed
by batch ID or an upsert, so replays are idempotent.
"""

import json
import logging
from abc import ABC, abstractmethod
from datetime import UTC, datetime, timedelta
from threading import Event
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import MILLISECOND, from_epoch_micros
from tickloom.schemas import RAW_TICKS_SCHEMA
from tickloom.session import run_concurrently
from tickloom.sources import files
from tickloom.sources.daily import DatePartitionedTable
from tickloom.sources.inputs import read_stream
from tickloom.sources.tables import Table

BATCH_INTERVAL = timedelta(seconds=10)
_STOP_POLL_SECONDS = 0.5

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for jobs that stream from `source` into tables under `output`, which also holds the checkpoint."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        self.spark = spark
        self.source = source
        self.output = output

    @abstractmethod
    def stream(self, batch_size: int | None) -> DataFrame:
        """Return the job's streaming DataFrame, reading at most `batch_size` files or records per batch."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def path(self, name: str) -> str:
        """Return the path of table `name` in the job's output directory."""
        return files.join_path(self.output, name)

    @property
    def tables(self) -> list[DatePartitionedTable]:
        """The tables that the job appends to."""
        return [
            value
            for value in vars(self).values()
            if isinstance(value, DatePartitionedTable)
        ]

    def started_millis(self) -> int:
        """Return the job's first start time in epoch milliseconds, creating the marker file if needed."""
        if not files.exists(self.spark, self.path("started")):
            files.write_text(self.spark, self.path("started"), "")
        return files.get_mtime_millis(self.spark, self.path("started"))

    def read(
        self, schema: str, batch_size: int | None, path: str | None = None
    ) -> DataFrame:
        """Read the table at `path` as a stream, defaulting to the job's source."""
        return read_stream(
            self.spark, path or self.source, schema, batch_size, self.started_millis()
        )

    def compact(self) -> None:
        """Compact past date partitions of the job's tables. Call this after `drain` or `follow` has returned."""
        run_concurrently(self.spark, *[table.compact for table in self.tables])

    def drain(self, batch_size: int | None = None) -> Self:
        """Process all input that has arrived since the last run, then return."""
        self._writer(batch_size).trigger(availableNow=True).start().awaitTermination()
        return self

    def follow(
        self,
        stop_event: Event,
        interval: timedelta = BATCH_INTERVAL,
        batch_size: int | None = None,
    ) -> Self:
        """Process new input every `interval` until `stop_event` is set, then drain the remaining input."""
        query = (
            self._writer(batch_size)
            .trigger(processingTime=f"{interval // MILLISECOND} milliseconds")
            .start()
        )
        try:
            while not stop_event.is_set() and not query.awaitTermination(
                _STOP_POLL_SECONDS
            ):
                pass
        finally:
            query.stop()
        return self.drain(batch_size)

    def _writer(self, batch_size: int | None) -> DataStreamWriter:
        writer = self.stream(batch_size).writeStream.outputMode(self.output_mode)
        return writer.option(
            "checkpointLocation", self.path("checkpoint")
        ).foreachBatch(self._process_and_tidy)

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with files.scratch_scope(self.spark):
            self.process(batch_df, batch_id)


class BatchStateTable:
    """State rows persisted from one micro-batch to the next.

    Writes alternate between two directories, so a batch never overwrites the state needed to replay it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._turns = [
            Table(spark, files.join_path(path, parity), schema)
            for parity in ("even", "odd")
        ]

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first batch."""
        previous = self._turns[(batch_id - 1) % 2]
        if batch_id == 0:
            return previous.read().limit(0)
        if not previous.is_written():
            raise RuntimeError(
                f"cannot resume: the state in {previous.path} is missing"
            )
        return previous.read()

    def save(self, state_df: DataFrame, batch_id: int) -> DataFrame:
        """Save `state_df` for the next batch and return it as read back from storage."""
        self._turns[batch_id % 2].replace(state_df)
        return self._turns[batch_id % 2].read()


class BatchStateValue:
    """An integer persisted from one micro-batch to the next, in two alternating files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._turns = [files.join_path(path, parity) for parity in ("even", "odd")]

    def before(self, batch_id: int) -> int | None:
        """Return the value saved by the previous batch, or None for the first batch."""
        return (
            json.loads(files.read_text(self._spark, self._turns[(batch_id - 1) % 2]))
            if batch_id
            else None
        )

    def save(self, value: int | None, batch_id: int) -> None:
        """Save `value` for the next batch."""
        files.write_text(self._spark, self._turns[batch_id % 2], json.dumps(value))


class Watermark:
    """Tracks the progress of an ordered stream as the maximum event time seen, minus the delay `behind`."""

    BEGINNING = datetime(1600, 1, 1, tzinfo=UTC)

    def __init__(
        self, spark: SparkSession, path: str, behind: timedelta = timedelta(0)
    ) -> None:
        self._micros = BatchStateValue(spark, path)
        self._behind = behind

    def advance(
        self, batch_df: DataFrame, time_col: str, batch_id: int
    ) -> tuple[datetime, datetime]:
        """Advance using the batch's maximum `time_col` and return the previous and updated watermarks."""
        previous_max = self._micros.before(batch_id)
        event_micros = unix_micros(time_col)
        previous_max_col = lit(previous_max).cast("bigint")
        new_max, out_of_order_count = batch_df.agg(
            greatest(F.max(event_micros), previous_max_col),
            count_if(event_micros < previous_max_col),
        ).first()
        if out_of_order_count:
            log.warning(
                "batch %d has %d rows out of %s order, which may skew results",
                batch_id,
                out_of_order_count,
                time_col,
            )
        self._micros.save(new_max, batch_id)
        return self._reading(previous_max), self._reading(new_max)

    def _reading(self, micros: int | None) -> datetime:
        return (
            self.BEGINNING
            if micros is None
            else from_epoch_micros(micros) - self._behind
        )


class BatchCounters:
    """A job's row counts, logged and stored as one JSON file per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, *names: str) -> None:
        self._table = Table(
            spark,
            path,
            ", ".join(f"{name} bigint" for name in names),
            file_format="json",
        )

    def record(self, batch_id: int, **counts: int) -> None:
        """Log and save a batch's counts."""
        log.info("%s, batch %d: %s", self._table.path, batch_id, counts)
        files.write_text(
            self._table.spark,
            files.join_path(self._table.path, f"{batch_id}.json"),
            json.dumps(counts),
        )

    def totals(self) -> dict[str, int]:
        """Return each counter's total across all recorded batches."""
        totals_df = self._table.read().agg(
            *[F.sum(name).alias(name) for name in self._table.columns]
        )
        return totals_df.fillna(0).first().asDict()


class TickArrivalTracker:
    """Counts each of a job's input ticks as `used`, `late` or `out_of_order` in `counters`."""

    def __init__(self, job: StreamJob) -> None:
        self.counters = BatchCounters(
            job.spark, job.path("counters"), "used", "late", "out_of_order"
        )
        self.out_of_order = DatePartitionedTable(
            job.spark, job.path("out_of_order"), RAW_TICKS_SCHEMA, dated_by="ingest_ts"
        )

    def admit(
        self,
        ticks_df: DataFrame,
        batch_id: int,
        is_out_of_order: Column,
        is_late: Column | None = None,
    ) -> DataFrame:
        """Return ticks that are neither late nor out of order. Quarantine out-of-order ticks that are not late."""
        is_late = lit(False) if is_late is None else is_late
        conditions = {
            "used": ~is_late & ~is_out_of_order,
            "late": is_late,
            "out_of_order": ~is_late & is_out_of_order,
        }
        counts = ticks_df.agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        ).first()
        if counts.out_of_order:
            log.warning(
                "batch %d sets %d ticks aside in %s",
                batch_id,
                counts.out_of_order,
                self.out_of_order.path,
            )
            self.out_of_order.append(
                ticks_df.filter(conditions["out_of_order"]), batch_id
            )
        self.counters.record(batch_id, **counts.asDict())
        return ticks_df.filter(conditions["used"])
