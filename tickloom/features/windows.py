"""Event-time features: per tick, per throttled tick, per second, and for each symbol's latest trade.

The window for a tick at time t contains its symbol's ticks in [t - duration, t], including all
timestamp ties. Results are independent of arrival order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    max_by,
    min_by,
    stddev_pop,
    struct,
    when,
)

from tickloom.defaults import EMIT_INTERVAL
from tickloom.features.definitions import to_feature_rows, feature_columns
from tickloom.functions.numbers import ratio_or_zero
from tickloom.functions.times import SECOND, is_within, slot_start
from tickloom.operators import moments
from tickloom.operators.picks import last_per_key
from tickloom.operators.sliding import WindowDurations, with_sliding_stats
from tickloom.operators.throttle import get_emitted_ids
from tickloom.session import broadcast_if_small, materialize

TICK_COLUMNS = ("tick_id", "symbol", "event_ts", "price", "volume")


def with_event_time_stats(
    ticks: DataFrame,
    durations: WindowDurations = WindowDurations(),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add unrounded event-time window statistics to each tick."""
    return with_sliding_stats(
        ticks.withColumns(moments.single_tick_moments()),
        ["event_ts", "tick_id"],
        durations,
        sums=sums,
    )


def tick_features(
    ticks: DataFrame, durations: WindowDurations = WindowDurations()
) -> DataFrame:
    """Compute one feature row per tick."""
    return with_event_time_stats(ticks, durations).select(
        "tick_id", "symbol", "event_ts", *feature_columns()
    )


def throttled_features(
    ticks: DataFrame,
    durations: WindowDurations = WindowDurations(),
    interval: timedelta = EMIT_INTERVAL,
) -> DataFrame:
    """Emit feature rows at least `interval` apart per symbol. Windows still include all ticks.

    Only the first tick at each timestamp can emit a row, so ticks are pre-aggregated by symbol and timestamp.
    """
    timestamp_aggs = materialize(
        ticks.groupBy("symbol", "event_ts").agg(
            F.min("tick_id").alias("tick_id"),
            min_by("price", "tick_id").alias("price"),
            *moments.aggregate_tick_moments()
        )
    )
    emitted_ids = get_emitted_ids(timestamp_aggs, "event_ts", "tick_id", interval)
    stats = with_sliding_stats(timestamp_aggs, ["event_ts"], durations).join(
        emitted_ids, "tick_id", "semi"
    )
    return to_feature_rows(stats, computed_at="event_ts")


def aggregate_by_second(ticks: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Aggregate moments per symbol and second of `time_col`, with the latest tick's sort key (`last`) and price."""
    sort_key = struct(time_col, "tick_id")
    return ticks.groupBy(
        "symbol", slot_start(time_col, SECOND).alias("second_start")
    ).agg(
        F.max(sort_key).alias("last"),
        max_by("price", sort_key).alias("price"),
        *moments.aggregate_tick_moments()
    )


def second_features(
    per_second_aggs: DataFrame, durations: WindowDurations = WindowDurations()
) -> DataFrame:
    """Compute one feature row per `aggregate_by_second` row over whole-second windows, regardless of tick rate."""
    stats = with_sliding_stats(
        per_second_aggs,
        ["second_start"],
        durations,
        include_start=False,
        may_crowd=False,
    )
    return stats.select("symbol", "second_start", *feature_columns())


def last_trade_features(
    ticks: DataFrame, tiebreak_col: str, durations: WindowDurations = WindowDurations()
) -> DataFrame:
    """Compute features for each symbol's latest tick, ordered by `event_ts` and then `tiebreak_col`."""
    latest_ticks = last_per_key(
        ticks.select("symbol", "event_ts", tiebreak_col, "price"),
        ["symbol"],
        ["event_ts", tiebreak_col],
    )
    latest_ticks = latest_ticks.select(
        "symbol", col("event_ts").alias("last_ts"), col("price").alias("last_price")
    )
    in_short, in_medium, in_long = (
        is_within("event_ts", "last_ts", duration)
        for duration in (durations.short, durations.medium, durations.long)
    )
    price = col("price")
    volume = col("volume").cast("double")
    recent_ticks = ticks.join(broadcast_if_small(latest_ticks), "symbol").filter(
        in_long
    )
    stats = recent_ticks.groupBy("symbol").agg(
        F.max("last_ts").alias("event_ts"),
        F.max("last_price").alias("price"),
        avg(when(in_short, price)).alias("short_mean"),
        avg(when(in_medium, price)).alias("medium_mean"),
        count_if(in_medium).alias("medium_count"),
        ratio_or_zero(F.sum(price * volume), F.sum(volume)).alias("long_vwap"),
        stddev_pop(price).alias("long_std"),
    )
    return stats.select("symbol", "event_ts", *feature_columns())
