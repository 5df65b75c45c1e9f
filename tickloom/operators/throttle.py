"""Per-symbol throttling: emit a row only if at least one interval has elapsed since the last emitted row.

Each decision depends on the previous one, and a high-volume symbol has no gaps long enough to break
that sequential dependency. The computation is still parallelized, in three steps over time blocks:

1. Build a transition table for each block, mapping each possible entry timestamp to its exit timestamp.
2. Chain these small tables across blocks to resolve each block's actual entry. For high-volume symbols,
   the tables are first composed into minute, hour and day segments, then resolved top-down.
3. Scan each block independently.

Blocks hold distinct timestamps rather than rows, and are shortened only where timestamps are dense; see `TimeGrid`.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions import kernels
from tickloom.functions.numbers import floor_div
from tickloom.functions.times import time_bucket_index, to_micros
from tickloom.session import broadcast_if_small, materialize, max_group_rows

# Maximum block length and the segment lengths used to compose transition tables, in throttle intervals.
# At the usual 500 ms interval, these correspond to a minute, an hour and a day.
_MAX_BLOCK_LENGTH = 120
_SEGMENT_LENGTHS = (120, 7200, 172_800)
_TRANSITIONS_SCHEMA = (
    "symbol string, start bigint, entries array<bigint>, exits array<bigint>"
)


class TimeGrid(NamedTuple):
    """Time partitioning in microseconds: interval (`gap`), skewed buckets (`crowded`), segment lengths (`stretches`)."""

    gap: int
    crowded: DataFrame | None
    stretches: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, time: str, interval: timedelta) -> Self:
        """Build a grid, using shorter blocks wherever a symbol's full-length block would exceed `max_group_rows`.

        A block spans at least one interval and holds at most one distinct timestamp per microsecond.
        """
        gap = to_micros(interval)
        max_rows = max_group_rows(df.sparkSession)
        if gap <= 0:
            raise ValueError("the throttle interval must be positive")
        buckets = df.groupBy(
            "symbol",
            time_bucket_index(time, interval * _MAX_BLOCK_LENGTH).alias("slot"),
        )
        buckets = buckets.agg(approx_count_distinct(time, 0.2).alias("instants"))
        symbol_stats = buckets.groupBy("symbol").agg(
            F.max("instants").alias("peak"), F.sum("instants").alias("total")
        )
        max_per_bucket, max_per_symbol = (
            symbol_stats.agg(F.max("peak"), F.max("total")).fillna(0).first()
        )
        if max_per_bucket <= max_rows:
            return cls(
                gap,
                None,
                [
                    gap * length
                    for length in _SEGMENT_LENGTHS[1:]
                    if max_per_symbol > max_rows
                ],
            )
        block_length = greatest(
            floor(_MAX_BLOCK_LENGTH * max_rows / col("instants")), lit(1)
        )
        skewed_buckets = buckets.where(col("instants") > max_rows).select(
            "symbol", "slot", (gap * block_length).alias("width")
        )
        return cls(
            gap,
            broadcast_if_small(skewed_buckets),
            [gap * length for length in _SEGMENT_LENGTHS],
        )

    @property
    def width(self) -> int:
        """Maximum block length in microseconds."""
        return self.gap * _MAX_BLOCK_LENGTH

    def blocks(self, timestamps: DataFrame) -> DataFrame:
        """Group `timestamps` by symbol and block, where each block covers [`start`, `end`)."""
        bucketed = timestamps.withColumn("slot", floor_div(col("at"), self.width))
        start = col("slot") * self.width
        width = lit(self.width)
        if self.crowded is not None:
            bucketed = bucketed.join(self.crowded, ["symbol", "slot"], "left")
            width = coalesce("width", width)
            start = col("at") - (col("at") - start) % width
        end = least(start + width, (col("slot") + 1) * self.width)
        return bucketed.groupBy("symbol", start.alias("start"), end.alias("end")).agg(
            collect_list(
                struct("at", col("id").cast("bigint").alias("id"), "rows")
            ).alias("instants")
        )


def throttle(df: DataFrame, time: str, id_col: str, interval: timedelta) -> DataFrame:
    """Emit rows at least `interval` apart for each symbol, processing them in order of `time`, then `id_col`.

    Returns `id_col`, `symbol`, `time` and `suppressed`, the number of rows dropped between
    this row and the next emitted row.
    """
    timestamps = df.groupBy("symbol", unix_micros(time).alias("at")).agg(
        F.min(id_col).alias("id"), count("*").alias("rows")
    )
    return (
        _find_emissions(timestamps, TimeGrid.of(df, time, interval))
        .groupBy("symbol", "at")
        .agg(F.min("id").alias(id_col), (F.sum("rows") - 1).alias("suppressed"))
        .select(id_col, "symbol", timestamp_micros("at").alias(time), "suppressed")
    )


def get_emitted_ids(
    df: DataFrame, time: str, id_col: str, interval: timedelta
) -> DataFrame:
    """Return only the `id_col` of the emitted rows. The input must be unique on symbol and `time`."""
    timestamps = df.select(
        "symbol",
        unix_micros(time).alias("at"),
        col(id_col).alias("id"),
        lit(1).cast("bigint").alias("rows"),
    )
    return (
        _find_emissions(timestamps, TimeGrid.of(df, time, interval))
        .select(col("id").alias(id_col))
        .dropna()
    )


def _find_emissions(timestamps: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return each emission with the number of `rows` it covers in its block.

    An emission that also suppresses rows in the next block appears a second time with a null `id`.
    """
    gap, blocks = grid.gap, grid.blocks(timestamps)
    start = col("start")
    times = col("instants.at")
    boundary_blocks = blocks.where(
        (array_min(times) < start + gap) | (array_max(times) > col("end") - gap)
    )
    transitions = boundary_blocks.mapInArrow(
        partial(kernels.tabulate_crossings, gap=gap, width=grid.width),
        _TRANSITIONS_SCHEMA,
    )
    return _with_last_emission(
        blocks, _find_carryover_emissions(transitions, gap, grid.stretches), gap
    ).mapInArrow(
        partial(kernels.find_passes, gap=gap, width=grid.width),
        "symbol string, at bigint, id bigint, rows bigint",
    )


def _find_carryover_emissions(
    transitions: DataFrame, gap: int, segment_lengths: Sequence[int]
) -> DataFrame:
    """Return `last_pass` for each transition table whose first timestamp is suppressed by an emission before its start."""
    if segment_lengths:
        transitions = materialize(transitions).withColumn(
            "stretch", floor_div(col("start"), segment_lengths[0])
        )
        composed = _partition_by_segment(transitions).mapInPandas(
            partial(kernels.compose_crossings, gap=gap), _TRANSITIONS_SCHEMA
        )
        transitions = _with_last_emission(
            transitions,
            _find_carryover_emissions(composed, gap, segment_lengths[1:]),
            gap,
        )
    else:
        transitions = transitions.withColumns(
            {"stretch": lit(0), "last_pass": _no_emission_sentinel(gap)}
        )
    resolve_transitions = partial(kernels.follow_crossings, gap=gap)
    return _partition_by_segment(transitions).mapInPandas(
        resolve_transitions, "symbol string, start bigint, last_pass bigint"
    )


def _partition_by_segment(transitions: DataFrame) -> DataFrame:
    return transitions.repartition("symbol", "stretch").sortWithinPartitions(
        "symbol", "stretch", "start"
    )


def _with_last_emission(
    blocks: DataFrame, carryover_emissions: DataFrame, gap: int
) -> DataFrame:
    joined = blocks.join(carryover_emissions, ["symbol", "start"], "left")
    return joined.withColumn(
        "last_pass", coalesce("last_pass", _no_emission_sentinel(gap))
    )


def _no_emission_sentinel(gap: int) -> Column:
    """Return a `last_pass` value early enough to suppress no rows in the block."""
    return col("start") - gap
