"""Live window state between micro-batches: one aggregate per symbol and time slice of its `clock`.

A slice's aggregate is used directly unless a window starts inside it. A batch therefore reads individual
ticks from the archive only for those few boundary slices. The number of state rows per symbol is
bounded regardless of the tick rate.
"""

from dataclasses import astuple
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, unix_micros, when

from tickloom.features.live import with_clock
from tickloom.functions.times import from_epoch_micros, is_within, time_bucket_index
from tickloom.ingest.ticks import ARRIVAL_ORDER
from tickloom.operators import moments
from tickloom.operators.sliding import WindowDurations

SLICE_DURATION = timedelta(seconds=10)
ARRIVAL_KEY_TYPE = "struct<ingest_ts timestamp, tick_id bigint>"
SLICES_SCHEMA = (
    f"symbol string, slice bigint, first_arrival {ARRIVAL_KEY_TYPE}, last_arrival {ARRIVAL_KEY_TYPE}, "
    f"first_clock timestamp, last_clock timestamp, {moments.MOMENT_FIELDS}"
)


def arrival_key() -> Column:
    """Return the sort key that orders ticks by arrival."""
    return struct(*ARRIVAL_ORDER)


def with_resumed_clock(ticks: DataFrame, slices: DataFrame) -> DataFrame:
    """Add `clock`, resuming from `slices`; null for ticks at or before their symbol's last stored arrival."""
    high_water_marks = slices.groupBy("symbol").agg(
        F.max("last_arrival").alias("reached"), F.max("last_clock").alias("old_clock")
    )
    in_order = isnull("reached") | (arrival_key() > col("reached"))
    effective_ts = when(in_order, greatest("event_ts", "old_clock"))
    ticks_with_time = ticks.join(high_water_marks, "symbol", "left").withColumn(
        "time", effective_ts
    )
    return with_clock(ticks_with_time, "time").select(
        *ticks.columns, when(in_order, col("clock")).alias("clock")
    )


def update_slices(
    slices: DataFrame, ticks_with_clock: DataFrame, durations: WindowDurations
) -> DataFrame:
    """Merge new ticks into the slices and evict slices outside the longest window."""

    def aggregate_bounds(
        first_arrival: Column,
        last_arrival: Column,
        first_clock: Column,
        last_clock: Column,
    ) -> list[Column]:
        arrival_bounds = F.min(first_arrival).alias("first_arrival"), F.max(
            last_arrival
        ).alias("last_arrival")
        return [
            *arrival_bounds,
            F.min(first_clock).alias("first_clock"),
            F.max(last_clock).alias("last_clock"),
        ]

    all_clocks = slices.select("symbol", col("last_clock").alias("clock")).union(
        ticks_with_clock.select("symbol", "clock")
    )
    latest_clocks = all_clocks.groupBy("symbol").agg(F.max("clock").alias("now"))
    # Filter before aggregating: most ticks in a backlog belong to slices that would be evicted immediately.
    recent_ticks = ticks_with_clock.join(latest_clocks, "symbol").filter(
        is_within("clock", "now", durations.long + SLICE_DURATION)
    )
    grouped_ticks = recent_ticks.groupBy(
        "symbol", time_bucket_index("clock", SLICE_DURATION).alias("slice")
    )
    partial_aggs = slices.unionByName(
        grouped_ticks.agg(
            *moments.aggregate_tick_moments(),
            *aggregate_bounds(arrival_key(), arrival_key(), *2 * [col("clock")]),
        )
    )
    bound_cols = map(
        col, ("first_arrival", "last_arrival", "first_clock", "last_clock")
    )
    merged = moments.merge(
        partial_aggs, ["symbol", "slice"], *aggregate_bounds(*bound_cols)
    )
    return merged.join(latest_clocks, "symbol").filter(
        is_within("last_clock", "now", durations.long)
    )


def flag_boundary_slices(
    slices: DataFrame, ticks_with_clock: DataFrame, durations: WindowDurations
) -> DataFrame:
    """Return slices for symbols with new ticks, setting `is_cut` where a window may start inside the slice."""
    clock_bounds = ticks_with_clock.groupBy("symbol").agg(
        F.min("clock").alias("earliest"), F.max("clock").alias("latest")
    )
    boundary_checks = [
        is_within("last_clock", "earliest", duration)
        & ~is_within("first_clock", "latest", duration)
        for duration in astuple(durations)
    ]
    is_boundary = (col("first_clock") < col("last_clock")) & reduce(
        or_, boundary_checks
    )
    return slices.join(clock_bounds, "symbol").select(
        *slices.columns, is_boundary.alias("is_cut")
    )


def arrival_time_ranges(slices: DataFrame) -> list[tuple[datetime, datetime]]:
    """Return ingestion time ranges covering the slices' ticks, merging overlapping or nearby ranges."""
    first_ts = col("first_arrival.ingest_ts")
    last_ts = col("last_arrival.ingest_ts")
    bucket_bounds = slices.groupBy(time_bucket_index(first_ts, SLICE_DURATION)).agg(
        unix_micros(F.min(first_ts)), unix_micros(F.max(last_ts))
    )
    ranges = []
    for start, end in sorted(
        (from_epoch_micros(start), from_epoch_micros(end))
        for _, start, end in bucket_bounds.collect()
    ):
        if ranges and start - ranges[-1][1] <= SLICE_DURATION:
            start, end = ranges[-1][0], max(end, ranges.pop()[1])
        ranges.append((start, end))
    return ranges


def slices_to_moments(slices: DataFrame) -> DataFrame:
    """Convert each slice to one row of moments, using its last tick's clock and arrival key."""
    return slices.select(
        "symbol", col("last_clock").alias("clock"), "last_arrival.*", *moments.MOMENTS
    )


def expand_slices_to_ticks(slices: DataFrame, archived_ticks: DataFrame) -> DataFrame:
    """Look up the slices' ticks in `archived_ticks` and return per-tick moments with their original clocks."""
    slice_ticks = archived_ticks.join(
        slices.select("symbol", "first_arrival", "last_arrival", "first_clock"),
        "symbol",
    )
    slice_ticks = slice_ticks.filter(
        arrival_key().between(col("first_arrival"), col("last_arrival"))
    )
    ticks_with_clock = with_clock(
        slice_ticks.withColumn("time", greatest("event_ts", "first_clock")), "time"
    )
    return ticks_with_clock.withColumns(moments.single_tick_moments()).select(
        "symbol", "clock", *ARRIVAL_ORDER, *moments.MOMENTS
    )
