"""Exact statistics of empirical distributions: quantiles and two-sample distances.

Duplicate values are pre-aggregated before sorting, and each distribution is range-partitioned by
value (see `ordered`), so neither a frequent value nor a large sample overloads a single task.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    max_by,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from tickloom.functions import kernels
from tickloom.functions.numbers import floor_div, null_to_zero
from tickloom.operators import moments
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.ranges import RANGE_COLUMN, RangeBoundaries
from tickloom.session import materialize, max_group_rows

_PARTIAL_STATS_FIELDS = ", ".join(
    f"{name} double" for name in kernels.RANGE_STAT_COLUMNS
)
_PACK_FIELDS = "slot array<bigint>, value array<double>, count array<bigint>"


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], **samples: Column
) -> DataFrame:
    """Return one row per key and distinct `value`, with cumulative counts for each sample.

    `samples` maps sample names to row predicates. Each adds `<sample>` (rows with this value),
    `<sample>_through` (rows at or below it) and `<sample>_total` (all of the sample's rows for the key).
    """
    count_exprs = [
        count_if(condition).alias(name) for name, condition in samples.items()
    ]
    boundaries = RangeBoundaries.of(df, ["value"])
    value_counts = boundaries.assign(df.groupBy(*keys, "value").agg(*count_exprs))
    return OrderedRows(value_counts, keys, ["value"], boundaries).with_running_sums(
        **{name: col(name) for name in samples}
    )


def interpolated_quantile(sample: str, quantile: float) -> Column:
    """Return an aggregate over `cumulative_counts` output for the exact, linearly interpolated quantile."""

    def value_at(index: Column) -> Column:
        return F.min(when(col(f"{sample}_through") > index, col("value")))

    position = (col(f"{sample}_total") - 1) * quantile
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def compare_samples(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each key's baseline and current samples of `value`, as flagged by `is_baseline`.

    Returns `baseline_n`, `current_n`, `baseline_mean`, `current_mean`, `baseline_std`, and two
    distances between the empirical CDFs, null if either sample is empty: their maximum difference
    (`ks_statistic`, the Kolmogorov-Smirnov statistic) and the area between them (`wasserstein`).
    """
    is_baseline = col("is_baseline")
    value = col("value")
    baseline = when(is_baseline, value)
    current = when(~is_baseline, value)
    summary_stats = df.groupBy(*keys).agg(
        count(baseline).alias("baseline_n"),
        count(current).alias("current_n"),
        avg(baseline).alias("baseline_mean"),
        avg(current).alias("current_mean"),
        stddev_pop(baseline).alias("baseline_std"),
    )
    cdf_steps = cumulative_counts(
        df, keys, baseline=is_baseline, current=~is_baseline
    ).withColumns(
        {
            "gap": F.abs(
                try_divide("baseline_through", "baseline_total")
                - try_divide("current_through", "current_total")
            ),
            "width": lead(value).over(
                Window.partitionBy(*keys, RANGE_COLUMN).orderBy(value)
            )
            - value,
        }
    )
    partial_stats = cdf_steps.groupBy(*keys, RANGE_COLUMN).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.max("gap").alias("largest_gap"),
        max_by("gap", value).alias("last_gap"),
        F.sum(col("gap") * null_to_zero("width")).alias("area"),
    )
    return summary_stats.join(
        _merge_partial_stats(partial_stats, keys), list(keys), "left"
    )


class AnchorSegments(NamedTuple):
    """Segments of consecutive anchors, for comparisons that read slot offsets `earliest` through `latest`.

    A segment (the `stretch` column) is twice as long as that span, so at most two segments need any value.
    """

    earliest: int
    latest: int

    def number(self, anchor: Column) -> Column:
        """Return the segment index of an anchor."""
        return floor_div(anchor, 2 * (self.latest - self.earliest + 1))

    def of_values(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every segment (`stretch`) that reads its `slot`."""
        return df.withColumn("stretch", explode(sequence(*self._ends().values())))

    def packed(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the `of_values` data packed into `slot`, `value` and `count` arrays, a few rows per key and segment.

        Values are counted and packed map-side, leaving far fewer rows to shuffle and sort.
        """
        segment_bounds = self._ends()
        segmented_df, group_cols = df.withColumns(segment_bounds), [
            *keys,
            *segment_bounds,
        ]
        group_fields = ", ".join(
            f"{name} {dtype}" for name, dtype in segmented_df.select(*group_cols).dtypes
        )
        segmented_df = segmented_df.select(
            *group_cols, col("slot").cast("bigint"), col("value").cast("double")
        )
        packed_df = segmented_df.mapInArrow(
            partial(kernels.pack_values, keys=group_cols),
            f"{group_fields}, {_PACK_FIELDS}",
        )
        return packed_df.withColumn("stretch", explode(sequence(*segment_bounds))).drop(
            *segment_bounds
        )

    def ranges(self, df: DataFrame) -> RangeBoundaries:
        """Compute `value` boundaries that split the largest segment into groups of about `max_group_rows`."""
        segment_sizes = self.of_values(df.select("slot")).groupBy("stretch").count()
        max_segment_rows = segment_sizes.agg(null_to_zero(F.max("count"))).first()[0]
        return RangeBoundaries.of(
            df,
            ["value"],
            at_least=math.ceil(max_segment_rows / max_group_rows(df.sparkSession)),
        )

    def _ends(self) -> dict[str, Column]:
        """Return expressions for the first and last segments that read a row's `slot`."""
        slot = col("slot")
        return {
            "_first_stretch": self.number(slot - self.latest),
            "_last_stretch": self.number(slot - self.earliest),
        }


def compare_rolling(
    df: DataFrame,
    keys: Sequence[str],
    anchors: DataFrame,
    baseline_offsets: range,
    current_offsets: range,
) -> DataFrame:
    """Compute the `compare_samples` distances over rolling windows, without replicating values into each window.

    Every value belongs to a numbered time bucket (`slot`). Each row of `anchors` defines one comparison
    by its `anchor` slot and, optionally, a subset of the keys. `baseline_offsets` and `current_offsets`
    give each sample's slots relative to the anchor. Anchors are grouped into time segments, and a task
    processes all comparisons for one segment and value range. The number of ranges scales to keep each
    group near `max_group_rows`, regardless of history length. Returns the keys, `anchor`, `baseline_n`,
    `current_n`, `baseline_std`, `ks_statistic` and `wasserstein` where both samples are non-empty.
    """
    anchor_keys = [name for name in anchors.columns if name != "anchor"]
    comparison_keys = [*keys, "anchor"]
    anchor_offsets = anchors.withColumn(
        "offset", explode(lit([*baseline_offsets, *current_offsets]))
    )
    anchor_slots = anchor_offsets.withColumns(
        {
            "slot": col("anchor") + col("offset"),
            "is_baseline": col("offset").between(
                baseline_offsets[0], baseline_offsets[-1]
            ),
        }
    )
    segments = AnchorSegments(
        min(baseline_offsets[0], current_offsets[0]),
        max(baseline_offsets[-1], current_offsets[-1]),
    )
    bucketed_df = segments.ranges(df).assign(df)
    slot_moments = materialize(
        bucketed_df.groupBy(*keys, RANGE_COLUMN, "slot").agg(
            *moments.of_values("value")
        )
    )
    partial_moments = slot_moments.join(anchor_slots, [*anchor_keys, "slot"])
    baseline_moments = moments.merge(
        partial_moments.filter("is_baseline"), comparison_keys
    )

    packed_df = segments.packed(bucketed_df, [*keys, RANGE_COLUMN])
    range_offsets = _range_offsets(partial_moments, comparison_keys).withColumn(
        "stretch", segments.number(col("anchor"))
    )
    key_fields = ", ".join(f"{name} {dtype}" for name, dtype in df.select(*keys).dtypes)
    partial_stats = (
        packed_df.groupBy(*keys, RANGE_COLUMN, "stretch")
        .cogroup(range_offsets.groupBy(*keys, RANGE_COLUMN, "stretch"))
        .applyInArrow(
            kernels.make_range_comparator(
                list(keys), baseline_offsets, current_offsets
            ),
            f"{key_fields}, anchor bigint, current_n bigint, {_PARTIAL_STATS_FIELDS}",
        )
    )
    return _merge_partial_stats(partial_stats, [*comparison_keys, "current_n"]).join(
        baseline_moments.select(
            *comparison_keys,
            col("n").alias("baseline_n"),
            moments.standard_deviation().alias("baseline_std"),
        ),
        comparison_keys,
    )


def _range_offsets(
    partial_moments: DataFrame, comparison_keys: Sequence[str]
) -> DataFrame:
    """For each comparison and range, count each sample's values below the range and in total."""
    sample_conditions = {"baseline": col("is_baseline"), "current": ~col("is_baseline")}
    range_counts = partial_moments.groupBy(*comparison_keys, RANGE_COLUMN).agg(
        *[
            F.sum(when(condition, col("n")).otherwise(0)).alias(name)
            for name, condition in sample_conditions.items()
        ]
    )
    cumulative_window = Window.partitionBy(*comparison_keys).orderBy(RANGE_COLUMN)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_counts.select(
        # Alias the keys to avoid ambiguous column references between the two sides of the cogroup.
        *[col(name).alias(name) for name in (*comparison_keys, RANGE_COLUMN)],
        *[
            (F.sum(name).over(cumulative_window) - col(name)).alias(f"{name}_below")
            for name in sample_conditions
        ],
        *[
            F.sum(name).over(unbounded_window).alias(f"{name}_n")
            for name in sample_conditions
        ],
    )
    return offsets.filter((col("baseline_n") > 0) & (col("current_n") > 0))


def _merge_partial_stats(partial_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each comparison's per-range statistics. A range's last CDF gap extends to the next range's first value."""
    distance_to_next_range = null_to_zero(
        lead("low").over(Window.partitionBy(*keys).orderBy("low")) - col("high")
    )
    return (
        partial_stats.withColumn(
            "area", col("area") + col("last_gap") * distance_to_next_range
        )
        .groupBy(*keys)
        .agg(
            F.max("largest_gap").alias("ks_statistic"),
            F.sum("area").alias("wasserstein"),
        )
    )
