"""Arrival-order sliding windows, as maintained by the live job.

Each window is a FIFO queue. An incoming tick evicts ticks from the head while the head is more than
one window duration older than it, and is then appended. A late tick queued behind a newer one can
therefore remain past its expiry. The queue does not need to be replayed tick by tick: with `clock`
defined as the symbol's running maximum event time, the window contains exactly the ticks whose
`clock` on arrival is within one window duration of the current `clock`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tickloom.features.windows import TICK_COLUMNS, with_event_time_stats
from tickloom.ingest.ticks import ARRIVAL_ORDER
from tickloom.operators import moments
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.sliding import WindowDurations, with_sliding_stats
from tickloom.session import materialize


def with_clock(ticks: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Add `clock`, the running maximum of `time_col` per symbol in arrival order, including the current tick."""
    return OrderedRows(ticks, ["symbol"], ARRIVAL_ORDER).with_running_max(
        clock=col(time_col)
    )


def with_live_window_stats(
    ticks_with_clock: DataFrame,
    durations: WindowDurations = WindowDurations(),
    state: DataFrame | None = None,
) -> DataFrame:
    """Add unrounded live window statistics as of each tick's arrival, including that tick.

    `state` holds the previous window contents as rows of moments with clock and arrival-order columns.
    """
    df = ticks_with_clock.withColumns(moments.single_tick_moments())
    df = df if state is None else df.unionByName(state, allowMissingColumns=True)
    return with_sliding_stats(
        df, ["clock", *ARRIVAL_ORDER], durations, later_ties=False
    ).filter(isnotnull("price"))


def live_backfill_differences(
    ticks: DataFrame, durations: WindowDurations = WindowDurations()
) -> DataFrame:
    """Return ticks whose medium-window count differs between live processing and backfill."""
    ticks_with_clock = materialize(with_clock(ticks.select(*TICK_COLUMNS, "ingest_ts")))

    def select_medium_stats(stats: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "medium_count": f"{prefix}_count",
            "medium_mean": f"{prefix}_avg_price",
        }
        return stats.select("tick_id", "symbol", *renames).withColumnsRenamed(renames)

    live = select_medium_stats(
        with_live_window_stats(ticks_with_clock, durations), "live"
    )
    backfill = select_medium_stats(with_event_time_stats(ticks, durations), "backfill")
    mismatches = live.join(backfill, ["tick_id", "symbol"]).filter(
        col("live_count") != col("backfill_count")
    )
    return mismatches.select(
        "tick_id",
        "symbol",
        "live_count",
        "backfill_count",
        "live_avg_price",
        "backfill_avg_price",
    )
