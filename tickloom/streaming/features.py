"""Streaming jobs that compute features from ticks. Input should be in arrival order across batches.

A tick that is delivered in a later batch than expected, and would change finalized rows, cannot be used.
It is counted and stored in the job's `out_of_order` table, so that a backfill can correct for it.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by

from tickloom.defaults import ALLOWED_DELAY, EMIT_INTERVAL
from tickloom.features import hopping, slices
from tickloom.features.definitions import to_feature_rows
from tickloom.features.live import with_live_window_stats
from tickloom.features.windows import (
    second_features,
    aggregate_by_second,
    tick_features,
)
from tickloom.functions.times import add_duration
from tickloom.ingest.ticks import ARRIVAL_ORDER, deduplicate_trades, is_late
from tickloom.operators import moments
from tickloom.operators.picks import last_per_key
from tickloom.operators.sliding import WindowDurations
from tickloom.operators.throttle import throttle
from tickloom.operators.timespan import get_time_bounds
from tickloom.schemas import FEATURE_FIELDS, RAW_TICKS_SCHEMA, TICK_FEATURES_SCHEMA
from tickloom.session import cached, run_concurrently, materialize
from tickloom.sources.daily import DatePartitionedTable, TimeRange
from tickloom.store.offline import LIVE, open_offline_table, with_origin
from tickloom.store.online import OnlineStore
from tickloom.streaming.ingest import TickArchive
from tickloom.streaming.runtime import (
    BatchStateTable,
    Watermark,
    StreamJob,
    TickArrivalTracker,
)

_MAX_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)


class LiveFeatures(TickArchive):
    """Archives the tick topic and writes throttled features to `offline` and `online` as ticks arrive.

    Windows are maintained in arrival order (see `features.live`), so a row never waits for late ticks, and only
    per-symbol ordering matters. A feature row takes its `row_id` and `computed_at` from the record
    that triggered it. The offline table is located at `store` if given, otherwise under `output`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        store: str | None = None,
        spans: WindowDurations = WindowDurations(),
        emit_interval: timedelta = EMIT_INTERVAL,
    ) -> None:
        super().__init__(spark, source, output)
        self.spans = spans
        self.emit_interval = emit_interval
        self.offline = open_offline_table(spark, store or self.path("features"))
        self.online = OnlineStore(spark, self.path("online"))
        self.gate = TickArrivalTracker(self)
        self._slices = BatchStateTable(
            spark, self.path("state/slices"), slices.SLICES_SCHEMA
        )
        emitter_schema = "symbol string, ingest_ts timestamp, tick_id bigint"
        self._last_emitters = BatchStateTable(
            spark, self.path("state/last_emitters"), emitter_schema
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_ticks, time_range = self.archive(batch, batch_id)
        slice_state = self._slices.before(batch_id)
        accepted_ticks = self.gate.admit(
            materialize(slices.with_resumed_clock(new_ticks, slice_state)),
            batch_id,
            isnull("clock"),
        )
        emitting_ticks, window_history, _ = run_concurrently(
            self.spark,
            lambda: self._passing(accepted_ticks, batch_id),
            lambda: self._in_windows(slice_state, accepted_ticks),
            lambda: self._slices.save(
                slices.update_slices(slice_state, accepted_ticks, self.spans), batch_id
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self._emit(
                accepted_ticks, window_history, emitting_ticks, time_range, batch_id
            ),
            lambda: self._last_emitters.save(
                last_per_key(emitting_ticks, ["symbol"], ARRIVAL_ORDER), batch_id
            ),
        )

    def _passing(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Throttle the ticks. Each symbol's last emitting tick is included again to anchor the emit interval."""
        last_emitters = self._last_emitters.before(batch_id)
        candidates = last_emitters.unionByName(ticks.select(*last_emitters.columns))
        return materialize(
            throttle(candidates, "ingest_ts", "tick_id", self.emit_interval).drop(
                "suppressed"
            )
        )

    def _in_windows(self, slice_state: DataFrame, ticks: DataFrame) -> DataFrame:
        """Load history for the new ticks' windows: whole slices, plus archived ticks for slices on a boundary."""
        flagged_slices = slices.flag_boundary_slices(slice_state, ticks, self.spans)
        boundary_slices = flagged_slices.filter("is_cut")
        window_history = slices.slices_to_moments(flagged_slices.filter(~col("is_cut")))
        if arrival_ranges := slices.arrival_time_ranges(boundary_slices):
            archived = self.ticks.during(*arrival_ranges).join(
                self.gate.out_of_order.during(*arrival_ranges), "tick_id", "anti"
            )
            window_history = window_history.unionByName(
                slices.expand_slices_to_ticks(boundary_slices, archived)
            )
        return materialize(window_history)

    def _emit(
        self,
        ticks: DataFrame,
        window_history: DataFrame,
        emitting_ticks: DataFrame,
        time_range: TimeRange,
        batch_id: int,
    ) -> None:
        stats = with_live_window_stats(ticks, self.spans, window_history).join(
            emitting_ticks, "tick_id", "semi"
        )
        feature_rows = with_origin(
            to_feature_rows(stats, computed_at="ingest_ts"), LIVE
        )
        self.online.upsert(self.offline.append(feature_rows, batch_id, time_range))


class EventTimeFeatures(StreamJob):
    """Writes one row per trade to `features`, matching a batch run over each trade's first on-time arrival.

    A row is finalized once any further tick in its windows would be late. Until then it is
    exposed as pending and recomputed with each batch. Ticks are written once, to `ticks`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        spans: WindowDurations = WindowDurations(),
        allowed_delay: timedelta = ALLOWED_DELAY,
    ) -> None:
        super().__init__(spark, source, output)
        self.spans = spans
        self.allowed_delay = allowed_delay
        self.features = DatePartitionedTable(
            spark, self.path("features"), TICK_FEATURES_SCHEMA, dated_by="event_ts"
        )
        self.ticks = DatePartitionedTable(
            spark, self.path("ticks"), RAW_TICKS_SCHEMA, dated_by="event_ts"
        )
        self.gate = TickArrivalTracker(self)
        self._horizon = Watermark(spark, self.path("state/clock"), behind=allowed_delay)

    def stream(self, batch_size: int | None) -> DataFrame:
        return self.read(RAW_TICKS_SCHEMA, batch_size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev_watermark, watermark = self._horizon.advance(batch, "ingest_ts", batch_id)
        event_ts = col("event_ts")
        accepted_ticks = self.gate.admit(
            batch, batch_id, event_ts < prev_watermark, is_late(self.allowed_delay)
        )
        self.ticks.append(
            accepted_ticks, batch_id, get_time_bounds(accepted_ticks, "event_ts")
        )
        recent_ticks = deduplicate_trades(
            self.ticks.during((prev_watermark - self.spans.long, _MAX_TIMESTAMP))
        )
        with cached(recent_ticks), cached(
            tick_features(recent_ticks, self.spans).filter(event_ts >= prev_watermark)
        ) as feature_rows:
            self.features.append(feature_rows.filter(event_ts < watermark), batch_id)
            self.features.replace_undated(feature_rows.filter(event_ts >= watermark))


class HoppingFeatures(StreamJob):
    """Writes hopping-window price statistics over the on-time ticks to `windows`.

    A window is finalized once any further tick in it would be late, and is pending until then.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        hopping_window: hopping.HoppingWindow = hopping.HoppingWindow(),
        allowed_delay: timedelta = ALLOWED_DELAY,
    ) -> None:
        super().__init__(spark, source, output)
        self.hops = hopping_window
        self.allowed_delay = allowed_delay
        self.windows = DatePartitionedTable(
            spark,
            self.path("windows"),
            hopping.WINDOW_STATS_SCHEMA,
            dated_by="window_start",
        )
        self.gate = TickArrivalTracker(self)
        self._panes = BatchStateTable(
            spark, self.path("state/panes"), hopping.PANES_SCHEMA
        )
        self._horizon = Watermark(spark, self.path("state/clock"), behind=allowed_delay)

    def stream(self, batch_size: int | None) -> DataFrame:
        return self.read(RAW_TICKS_SCHEMA, batch_size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev_watermark, watermark = self._horizon.advance(batch, "ingest_ts", batch_id)
        accepted_ticks = self.gate.admit(
            batch,
            batch_id,
            col("event_ts") < prev_watermark,
            is_late(self.allowed_delay),
        )
        window_end = add_duration("window_start", self.hops.length)
        with cached(
            self._panes.before(batch_id).unionByName(self.hops.panes(accepted_ticks))
        ) as panes:
            open_panes = panes.filter(col("pane_start") > watermark - self.hops.length)
            finalized = self.hops.window_stats(panes).filter(
                (window_end > prev_watermark) & (window_end <= watermark)
            )
            run_concurrently(
                self.spark,
                lambda: self.windows.append(finalized, batch_id),
                lambda: self.windows.replace_undated(
                    self.hops.window_stats(open_panes).filter(window_end > watermark)
                ),
                lambda: self._panes.save(
                    moments.merge(open_panes, ["symbol", "pane_start"]), batch_id
                ),
            )


class SecondFeatures(StreamJob):
    """Writes one row per symbol and second of arrival to `features`. A second is pending until a later one begins.

    Use this job for very high tick rates: only per-second aggregates are kept in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        spans: WindowDurations = WindowDurations(),
    ) -> None:
        super().__init__(spark, source, output)
        self.spans = spans
        key_fields = "symbol string, second_start timestamp"
        self.features = DatePartitionedTable(
            spark,
            self.path("features"),
            f"{key_fields}, {FEATURE_FIELDS}",
            dated_by="second_start",
        )
        self.gate = TickArrivalTracker(self)
        state_schema = f"{key_fields}, last {slices.ARRIVAL_KEY_TYPE}, price double, {moments.MOMENT_FIELDS}"
        self._recent = BatchStateTable(spark, self.path("state/seconds"), state_schema)
        self._clock = Watermark(spark, self.path("state/clock"))

    def stream(self, batch_size: int | None) -> DataFrame:
        return self.read(RAW_TICKS_SCHEMA, batch_size)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev_open_second, open_second = (
            watermark.replace(microsecond=0)
            for watermark in self._clock.advance(batch, "ingest_ts", batch_id)
        )
        accepted_ticks = self.gate.admit(
            batch, batch_id, col("ingest_ts") < prev_open_second
        )
        second_start = col("second_start")
        prev_state = self._recent.before(batch_id).filter(
            second_start > prev_open_second - self.spans.long
        )
        last_tick_aggs = F.max("last").alias("last"), max_by("price", "last").alias(
            "price"
        )
        partial_aggregates = prev_state.unionByName(
            aggregate_by_second(accepted_ticks, "ingest_ts")
        )
        merged = moments.merge(
            partial_aggregates, ["symbol", "second_start"], *last_tick_aggs
        )
        with cached(
            second_features(self._recent.save(merged, batch_id), self.spans).filter(
                second_start >= prev_open_second
            )
        ) as feature_rows:
            self.features.append(
                feature_rows.filter(second_start < open_second), batch_id
            )
            self.features.replace_undated(
                feature_rows.filter(second_start >= open_second)
            )
