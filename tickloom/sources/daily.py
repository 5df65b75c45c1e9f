"""Date-partitioned tables that streams append to and batch jobs backfill or compact.

Rows are stored under `day=<date>/batch=<n>`, so any Spark job can read the table with partition pruning by day.
Three batch partitions are named instead of numbered: `rebuilt` for a day that was overwritten or compacted,
and, under the null day, `pending` for rows that may still change and `replay` for a republished topic.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, lit

from tickloom.errors import InputError
from tickloom.operators.timespan import DAY_COLUMN
from tickloom.session import run_concurrently, materialize
from tickloom.sources import files
from tickloom.sources.inputs import PENDING, REBUILT
from tickloom.sources.tables import DirectoryDataset

TimeRange = tuple[datetime, datetime]

# Metadata files, which Spark ignores because of the leading underscore. The table-level file records the last
# batch and its writer. Each day's file records the time range of every batch appended to that day.
_LAST_BATCH = "_last_batch"
_TIME_RANGES = "_spans"
# Spark's partition name for a null day, and the streaming query ID property. The ID lasts as long as the checkpoint.
_NULL_PARTITION = f"{DAY_COLUMN}=__HIVE_DEFAULT_PARTITION__"
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass
class DatePartitionedTable(DirectoryDataset):
    """A table partitioned by the UTC date of `dated_by`. Supports one writer at a time.

    With `ordered_by`, each batch is range-partitioned on those columns and its files get ascending modification
    times. A downstream stream then receives the rows in order, regardless of its micro-batch boundaries.
    """

    ordered_by: Sequence[str] = ()

    def append(
        self, df: DataFrame, batch_id: int, time_range: TimeRange | None = None
    ) -> DataFrame:
        """Append a micro-batch and return the rows as read back. A `time_range` covering them lets `during` prune the batch.

        The rows are staged first, then published with one atomic rename per day. Replaying a batch only
        completes the remaining renames, so downstream streams see each file exactly once.
        """
        self.recover()
        metadata_path = files.join_path(self.path, _LAST_BATCH)
        query_id = self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        last_batch = files.read_metadata(self.spark, metadata_path)
        if last_batch and last_batch["writer"] != query_id:
            raise InputError(
                f"{self.path} was written by another stream, or by one whose checkpoint is gone"
            )
        if not last_batch or last_batch["batch"] != batch_id:
            last_batch = {
                "writer": query_id,
                "batch": batch_id,
                "days": self._prepare(df, batch_id, time_range),
            }
            files.write_metadata(self.spark, metadata_path, last_batch)
        partitions = {day: self._partition(day, batch_id) for day in last_batch["days"]}
        for day in self._days(self._incoming):
            self._move(files.join_path(self._incoming, day), partitions[day])
        return self._scan(self.path, list(partitions.values())).select(*self.columns)

    def append_new(
        self, df: DataFrame, dedup_key: Column, time_range: TimeRange, batch_id: int
    ) -> DataFrame:
        """Like `append`, but skip rows whose `dedup_key` already exists in the table.

        Duplicates must have the same `dated_by` value, so only batches that overlap `time_range` are scanned.
        This accumulates no state and detects duplicates no matter how late they arrive.
        """
        self.recover()
        existing_keys_df = self.during(time_range).select(dedup_key.alias("_known"))
        return self.append(
            df.join(existing_keys_df, dedup_key == col("_known"), "anti"),
            batch_id,
            time_range,
        )

    def replace_undated(self, df: DataFrame, batch_name: str = PENDING) -> None:
        """Overwrite the `batch_name` partition under the null day with `df`."""
        self._plain_writer(self._in_ranges(df.to(self._fields))).save(
            self._partition(_NULL_PARTITION, batch_name)
        )
        self._date_in_order(self._partition(_NULL_PARTITION, batch_name))

    def during(self, *time_ranges: TimeRange) -> DataFrame:
        """Return rows with a non-null day in any of `time_ranges` (inclusive). Other batches are pruned before file listing."""
        days = self._days(self.path)
        # A directory without day partitions was not written by this class, so read it without pruning.
        partitions = (
            [
                partition
                for day in days
                for partition in self._overlapping(day, time_ranges)
            ]
            if days
            else None
        )
        in_range_flags = array(
            lit(False),
            *[col(self.dated_by).between(*time_range) for time_range in time_ranges],
        )
        in_overall_range = (
            col(self.dated_by).between(
                min(time_ranges)[0], max(end for _, end in time_ranges)
            )
            if time_ranges
            else lit(False)
        )
        return (
            self._scan(self.path, partitions)
            .filter(in_overall_range & array_contains(in_range_flags, True))
            .select(*self.columns)
        )

    def replace_days(self, df: DataFrame, all_before: date = date.min) -> None:
        """Overwrite the day partitions present in `df`, and empty any others before `all_before`.

        The new rows are staged first, so a failure during the overwrite loses no data:
        `recover` runs at the start of every write and completes it.
        """
        self.recover()
        self._writer(self._clustered(df)).save(self._staging)
        existing_days = self._days(self.path)
        staged_days = self._days(self._staging)
        for day in set(staged_days) - set(existing_days):
            self._move(
                files.join_path(self._staging, day), self._partition(day, REBUILT)
            )
        self._note_unfinished(
            day
            for day in existing_days
            if day in staged_days or day < _format_partition_name(all_before)
        )
        self.recover()

    def compact(self) -> None:
        """Compact the batches of every day except the latest into a few large files, leaving the rows unchanged."""
        self.recover()
        day_dirs = [
            files.join_path(self.path, day) for day in self._days(self.path)[:-1]
        ]
        if uncompacted_dirs := [
            day_dir
            for day_dir in day_dirs
            if files.exists(self.spark, files.join_path(day_dir, _TIME_RANGES))
        ]:
            self.replace_days(self._scan(self.path, uncompacted_dirs))

    def recover(self) -> None:
        """Complete any fully staged overwrite of day partitions."""
        state_json = (
            files.read_text(self.spark, self._state)
            if files.exists(self.spark, self._state)
            else ""
        )
        if days := json.loads(state_json or "[]"):
            run_concurrently(self.spark, *[partial(self._rebuild, day) for day in days])
            self._note_unfinished([])

    @property
    def _incoming(self) -> str:
        return f"{self.path}.incoming"

    def _partition(self, day: str, batch: int | str) -> str:
        return files.join_path(self.path, day, f"batch={batch}")

    def _days(self, root: str) -> list[str]:
        names = files.list_entry_names(self.spark, root) - {_NULL_PARTITION}
        return sorted(name for name in names if name.startswith(f"{DAY_COLUMN}="))

    def _prepare(
        self, df: DataFrame, batch_id: int, time_range: TimeRange | None
    ) -> list[str]:
        """Stage a batch, record its time range in each affected day's metadata, and return those days."""
        self._writer(self._in_ranges(self._shaped(df))).save(self._incoming)
        self._date_in_order(files.join_path(self._incoming, "*"))
        days = self._days(self._incoming)
        for metadata_path in (
            files.join_path(self.path, day, _TIME_RANGES) for day in days
        ):
            entry = {
                str(batch_id): time_range
                and [timestamp.isoformat() for timestamp in time_range]
            }
            files.write_metadata(
                self.spark,
                metadata_path,
                (files.read_metadata(self.spark, metadata_path) or {}) | entry,
            )
        return days

    def _overlapping(self, day: str, time_ranges: Sequence[TimeRange]) -> list[str]:
        """Return the partition paths for `day` that may contain rows in `time_ranges`."""
        if not any(
            _format_partition_name(_to_utc_date(start))
            <= day
            <= _format_partition_name(_to_utc_date(end))
            for start, end in time_ranges
        ):
            return []
        batch_ranges = files.read_metadata(
            self.spark, files.join_path(self.path, day, _TIME_RANGES)
        )
        if batch_ranges is None:
            return [files.join_path(self.path, day)]

        def overlaps(batch_range: list[str]) -> bool:
            batch_start, batch_end = map(datetime.fromisoformat, batch_range)
            return any(
                start <= batch_end and batch_start <= end for start, end in time_ranges
            )

        batches = [
            REBUILT,
            *(
                batch
                for batch, batch_range in batch_ranges.items()
                if batch_range is None or overlaps(batch_range)
            ),
        ]
        return [
            path
            for path in (self._partition(day, batch) for batch in batches)
            if files.exists(self.spark, path)
        ]

    def _move(self, source_dir: str, partition_dir: str) -> None:
        if not files.publish(self.spark, source_dir, partition_dir):
            raise OSError(f"cannot move {source_dir} to {partition_dir}")

    def _note_unfinished(self, days: Iterable[str]) -> None:
        files.write_text(self.spark, self._state, json.dumps(list(days)))

    def _rebuild(self, day: str) -> None:
        staged_df = self._scan(files.join_path(self._staging, day)).select(
            *self.columns, lit(REBUILT).alias("batch")
        )
        self._plain_writer(staged_df).partitionBy("batch").save(
            files.join_path(self.path, day)
        )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition by `ordered_by`, if set. Materialize first, as sampling the bounds would compute `df` twice."""
        return (
            materialize(df).repartitionByRange(*self.ordered_by)
            if self.ordered_by
            else df
        )

    def _date_in_order(self, dir_pattern: str) -> None:
        if self.ordered_by:
            files.set_mtimes_in_name_order(
                self.spark, files.join_path(dir_pattern, "part-*")
            )


def _to_utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date()


def _format_partition_name(day: date) -> str:
    return f"{DAY_COLUMN}={day.isoformat()}"
