"""Price statistics over hopping (fixed-length, overlapping) windows.

Ticks are pre-aggregated once per pane (one slide interval). The pane aggregates, rather than the raw
ticks, are then replicated into each window that contains them.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from tickloom.features.definitions import HIGH_PRECISION_DECIMALS
from tickloom.functions.numbers import ratio_or_zero, round_price, round_to
from tickloom.functions.times import slot_start, to_micros
from tickloom.operators import moments

PANES_SCHEMA = f"symbol string, pane_start timestamp, {moments.MOMENT_FIELDS}"
WINDOW_STATS_SCHEMA = "symbol string, window_start timestamp, trade_count bigint, avg_price double, vwap double, volatility double"


@dataclass(frozen=True)
class HoppingWindow:
    """Half-open windows [start, end) of duration `length`, starting at every multiple of `step`."""

    length: timedelta = timedelta(minutes=10)
    step: timedelta = timedelta(minutes=1)

    def __post_init__(self) -> None:
        if self.length % self.step:
            raise ValueError("the window length must be a multiple of the step")

    def panes(self, ticks: DataFrame) -> DataFrame:
        """Aggregate tick moments per symbol and event-time pane."""
        return ticks.groupBy(
            "symbol", slot_start("event_ts", self.step).alias("pane_start")
        ).agg(*moments.aggregate_tick_moments())

    def window_stats(self, panes: DataFrame) -> DataFrame:
        """Merge panes into one row of statistics per symbol and non-empty window."""
        length, step = (
            f"{to_micros(duration)} microseconds"
            for duration in (self.length, self.step)
        )
        windowed_panes = panes.withColumn(
            "window_start", window("pane_start", length, step)["start"]
        )
        return moments.merge(windowed_panes, ["symbol", "window_start"]).select(
            "symbol",
            "window_start",
            col("n").alias("trade_count"),
            round_price(col("mean")).alias("avg_price"),
            round_price(ratio_or_zero("notional", "units")).alias("vwap"),
            round_to(moments.standard_deviation(), HIGH_PRECISION_DECIMALS).alias(
                "volatility"
            ),
        )
