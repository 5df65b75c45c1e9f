"""Exact sliding-window statistics per symbol, computed in linear time with bounded group sizes.

Spark recomputes a sliding RANGE frame for every row, which is quadratic in the tick rate. This
operator uses only expanding frames:

* Time is bucketed into blocks as long as the longest window. Each group contains a symbol's rows
  for one block, plus the previous block's rows as lookback (flagged by `_halo`).
* The longest window combines a prefix sum over the block with a suffix sum over the lookback rows.
  Nothing is subtracted, so an outlier leaves no rounding error after it exits the window.
* Skewed groups are split into subpartitions (`_lane`); see `_split_into_subpartitions`.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    desc,
    explode,
    greatest,
    last,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.numbers import floor_div, null_to_zero, ratio_or_zero
from tickloom.functions.times import to_micros
from tickloom.operators import moments
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.ranges import RANGES_PER_PARTITION
from tickloom.session import (
    broadcast_if_small,
    materialize,
    max_group_rows,
    get_shuffle_partitions,
)

_BLOCK_KEYS = ["symbol", "_block"]
_SUBPARTITION_KEYS = [*_BLOCK_KEYS, "_lane"]


@dataclass(frozen=True)
class WindowDurations:
    """Durations of the short, medium and long sliding windows."""

    short: timedelta = timedelta(minutes=1)
    medium: timedelta = timedelta(minutes=5)
    long: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.short <= self.medium <= self.long:
            raise ValueError(
                "window lengths must be positive and run from short to long"
            )

    @property
    def cycle_micros(self) -> int:
        """The greatest common divisor of the three durations, in microseconds."""
        return math.gcd(*map(to_micros, astuple(self)))


def with_sliding_stats(
    df: DataFrame,
    order_cols: Sequence[str],
    durations: WindowDurations = WindowDurations(),
    *,
    later_ties: bool = True,
    include_start: bool = True,
    sums: Sequence[str] = (),
    may_crowd: bool = True,
) -> DataFrame:
    """Add `short_mean`, `medium_mean`, `medium_count`, `long_vwap` and `long_std` to each row.

    Args:
        df: rows with `symbol`, the `order_cols` and the moments of the ticks each row represents.
        order_cols: the window end timestamp column, followed by any tiebreaker columns.
        durations: the window durations.
        later_ties: whether to include rows with the same timestamp that sort after the current row.
        include_start: whether to include rows exactly one window duration before the window end.
        sums: additional columns, each replaced by its sum over the long window.
        may_crowd: set to False to skip the skew-detection count if blocks have few rows per symbol.
    """
    time_col, *tiebreak_cols = order_cols
    ts_micros = unix_micros(time_col)
    blocks = df.withColumn("_halo", explode(array(lit(False), lit(True)))).withColumns(
        {
            "_at": ts_micros,
            "_block": floor_div(ts_micros, to_micros(durations.long))
            + col("_halo").cast("int"),
            "_lane": lit(0),
            "_wanted": ~col("_halo"),
        }
    )
    partitioned_df = (
        _split_skewed_blocks(blocks, tiebreak_cols, durations, sums)
        if may_crowd
        else blocks
    )
    lookback_micros = {
        name: to_micros(duration) - (0 if include_start else 1)
        for name, duration in asdict(durations).items()
    }
    frame_order_cols = ["_at"] if later_ties else ["_at", *tiebreak_cols]
    terms = _long_window_terms(sums)

    summed_df = _sum_backward(
        partitioned_df, frame_order_cols, terms, lookback_micros["long"]
    )
    within_medium_lookback = (
        col("_at")
        >= col("_block") * to_micros(durations.long) - lookback_micros["medium"]
    )
    summed_df = _sum_forward(
        summed_df.filter(within_medium_lookback),
        frame_order_cols,
        terms,
        lookback_micros,
    ).filter("_wanted")

    def long_window_sum(name: str) -> Column:
        return col(f"_block_{name}") + null_to_zero(f"_halo_{name}")

    def window_sum(window_name: str, name: str) -> Column:
        return col(f"_through_{name}") - null_to_zero(f"_before_{window_name}_{name}")

    def window_mean(window_name: str) -> Column:
        return (
            window_sum(window_name, "wholes") + window_sum(window_name, "fractions")
        ) / window_sum(window_name, "n")

    mean_offset = long_window_sum("offsets") / long_window_sum("n")
    variance = (
        long_window_sum("squares") / long_window_sum("n") - mean_offset * mean_offset
    )
    return summed_df.select(
        *[name for name in df.columns if name not in (*moments.MOMENTS, *sums)],
        *[long_window_sum(name).alias(name) for name in sums],
        window_mean("short").alias("short_mean"),
        window_mean("medium").alias("medium_mean"),
        window_sum("medium", "n").alias("medium_count"),
        ratio_or_zero(long_window_sum("notional"), long_window_sum("units")).alias(
            "long_vwap"
        ),
        sqrt(greatest(variance, lit(0.0))).alias("long_std"),
    )


def _long_window_terms(sums: Sequence[str]) -> dict[str, Column]:
    """Return the expressions to sum over the long window, with prices as offsets from the group's `_anchor`."""
    n = col("n")
    offset = col("mean") - col("_anchor")
    return {
        "offsets": n * offset,
        "squares": col("squared_deviations") + n * offset * offset,
        **{name: col(name) for name in ("n", "notional", "units", *sums)},
    }


def _sum_backward(
    df: DataFrame,
    order_cols: Sequence[str],
    terms: dict[str, Column],
    lookback_micros: int,
) -> DataFrame:
    """Add `_anchor` and each term's sum over previous-block rows within `lookback_micros` of the current row."""
    subpartition_window = Window.partitionBy(*_SUBPARTITION_KEYS)
    is_lookback = col("_halo")
    unbounded_window = subpartition_window.orderBy(*map(desc, order_cols)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookback_window = subpartition_window.orderBy(desc("_at")).rangeBetween(
        Window.unboundedPreceding, lookback_micros
    )
    # The block's first price is in every long window, so shifting by it keeps the variance numerically stable.
    anchored_df = df.withColumn(
        "_anchor",
        last(when(~is_lookback, col("mean")), ignorenulls=True).over(unbounded_window),
    )
    return anchored_df.withColumns(
        {
            f"_halo_{name}": F.sum(when(is_lookback, term)).over(lookback_window)
            for name, term in terms.items()
        }
    )


def _sum_forward(
    df: DataFrame,
    order_cols: Sequence[str],
    terms: dict[str, Column],
    lookback_micros: dict[str, int],
) -> DataFrame:
    """Add each term's running sum within the block, and prefix sums at both ends of the short and medium windows."""
    subpartition_window = Window.partitionBy(*_SUBPARTITION_KEYS)
    in_block = ~col("_halo")
    frames = {
        "through": subpartition_window.orderBy(*order_cols).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    }
    for window_name in ("short", "medium"):
        frames[f"before_{window_name}"] = subpartition_window.orderBy(
            "_at"
        ).rangeBetween(Window.unboundedPreceding, -lookback_micros[window_name] - 1)
    # Integer parts sum exactly and fractional parts stay small, so subtracting prefix sums preserves precision.
    n, integer_part = col("n"), rint("mean")
    mean_terms = {
        "n": n,
        "wholes": n * integer_part,
        "fractions": n * (col("mean") - integer_part),
    }
    return df.withColumns(
        {
            f"_block_{name}": F.sum(when(in_block, term)).over(frames["through"])
            for name, term in terms.items()
        }
        | {
            f"_{frame_name}_{name}": F.sum(mean_term).over(frame)
            for frame_name, frame in frames.items()
            for name, mean_term in mean_terms.items()
        }
    )


def _split_skewed_blocks(
    blocks: DataFrame,
    tiebreak_cols: Sequence[str],
    durations: WindowDurations,
    sums: Sequence[str],
) -> DataFrame:
    """Split groups that exceed both `max_group_rows` and the average row count per shuffle partition."""
    spark = blocks.sparkSession
    block_sizes = blocks.groupBy(*_BLOCK_KEYS).count()
    total_rows, largest_block_rows = block_sizes.agg(
        null_to_zero(F.sum("count")), null_to_zero(F.max("count"))
    ).first()
    skew_threshold = max(
        max_group_rows(spark), total_rows // get_shuffle_partitions(spark)
    )
    if largest_block_rows <= skew_threshold:
        return blocks
    skewed_keys = broadcast_if_small(
        block_sizes.filter(col("count") > skew_threshold).drop("count")
    )
    subpartitioned_df = _split_into_subpartitions(
        blocks.join(skewed_keys, _BLOCK_KEYS, "semi"),
        tiebreak_cols,
        durations,
        sums,
        skew_threshold // RANGES_PER_PARTITION,
    )
    return blocks.join(skewed_keys, _BLOCK_KEYS, "anti").unionByName(subpartitioned_df)


def _split_into_subpartitions(
    blocks: DataFrame,
    tiebreak_cols: Sequence[str],
    durations: WindowDurations,
    sums: Sequence[str],
    target_rows: int,
) -> DataFrame:
    """Split each group into equal-sized subpartitions whose windows can be computed independently.

    All window durations are multiples of one cycle (a minute by default), so every window starts
    and ends at the same phase (offset within the cycle). Each subpartition takes a contiguous range
    of phases from every cycle. Rows in other subpartitions then form runs that lie entirely inside
    or outside each of its windows, so it needs only one row of pre-aggregated moments per run.
    """
    cycle_micros = durations.cycle_micros
    phased_df = blocks.withColumn("_phase", pmod("_at", lit(cycle_micros)))
    ranked_df = OrderedRows(
        phased_df, _BLOCK_KEYS, ["_phase", *tiebreak_cols]
    ).with_positions()
    # Subpartition size scales with the square root of a very large group, so summary rows never outnumber data rows.
    runs_per_subpartition = 3 * 2 * to_micros(durations.long) // cycle_micros
    rows_per_subpartition = greatest(
        lit(target_rows), ceil(sqrt(col("key_rows") * runs_per_subpartition))
    )
    subpartition_cols = {
        "_lane": floor_div(col("position") - 1, rows_per_subpartition),
        "_last_lane": floor_div(col("key_rows") - 1, rows_per_subpartition),
    }
    subpartitioned_df = materialize(
        ranked_df.withColumns(subpartition_cols).drop("position", "key_rows")
    )

    # The first and last phases may be shared with adjacent subpartitions, so they form separate runs.
    subpartition_window = Window.partitionBy(*_SUBPARTITION_KEYS)
    phase = col("_phase")
    run_keys = {
        "_cycle": floor_div(col("_at"), cycle_micros),
        "_opens": phase == F.min(phase).over(subpartition_window),
        "_closes": phase == F.max(phase).over(subpartition_window),
    }
    run_moments = moments.merge(
        subpartitioned_df.withColumns(run_keys),
        [*_SUBPARTITION_KEYS, "_last_lane", "_halo", *run_keys],
        F.min(struct("_at", *tiebreak_cols)).alias("_start"),
        *[F.sum(name).alias(name) for name in sums],
    )
    other_subpartitions = array_except(sequence(lit(0), "_last_lane"), array("_lane"))
    summary_rows = run_moments.select(
        *_BLOCK_KEYS,
        "_halo",
        "_start.*",
        *moments.MOMENTS,
        *sums,
        explode(other_subpartitions).alias("_lane"),
    ).withColumn("_wanted", lit(False))
    return subpartitioned_df.select(*blocks.columns).unionByName(
        summary_rows, allowMissingColumns=True
    )
