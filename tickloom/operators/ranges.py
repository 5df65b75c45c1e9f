"""Range partitioning that splits a sort order into roughly equal-sized ranges, even for skewed data."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tickloom.defaults import SEED
from tickloom.session import max_group_rows, get_shuffle_partitions

RANGE_COLUMN = "_range"

# Use several ranges per shuffle partition so that hash partitioning balances the load.
RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 30


class _ColumnBoundaries(NamedTuple):
    """Split points for one order column, and its hot values (those with more rows than fit in one range)."""

    column: str
    cuts: list[float]
    crowded: list[float]


@dataclass(frozen=True)
class RangeBoundaries:
    """Range boundaries for a list of order columns, which must be non-null numbers or timestamps.

    Boundaries are quantiles of a sample whose size scales with the number of ranges. They affect
    only how work is partitioned, never the results.
    """

    levels: tuple[_ColumnBoundaries, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, order_cols: Sequence[str], at_least: int = 1) -> Self:
        """Compute boundaries targeting `at_least` ranges or more. Use a single range if `df` fits in one task."""
        spark, row_count = df.sparkSession, df.count()
        if row_count <= max_group_rows(spark):
            return cls()
        num_ranges = max(at_least, RANGES_PER_PARTITION * get_shuffle_partitions(spark))
        sort_keys_df = df.select(*[col(name).cast("double") for name in order_cols])
        sample_table = sort_keys_df.sample(
            min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), SEED
        ).toArrow()
        sample = np.column_stack([column.to_numpy() for column in sample_table.columns])
        step = math.ceil(len(sample) / num_ranges)
        levels = []
        for depth, name in enumerate(order_cols):
            cuts, cut_counts = np.unique(
                np.sort(sample[:, depth])[step::step], return_counts=True
            )
            levels.append(
                _ColumnBoundaries(name, cuts.tolist(), cuts[cut_counts > 1].tolist())
            )
            # Rows with a hot value are split further on the next order column.
            sample = sample[np.isin(sample[:, depth], levels[-1].crowded)]
            if len(sample) == 0:
                break
        return cls(tuple(levels))

    @property
    def is_single(self) -> bool:
        """Whether all rows fall in one range."""
        return not self.levels

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `RANGE_COLUMN`, a range ID that is non-decreasing in sort order."""
        bucketed_df = df
        range_id = lit(0)
        is_hot_value = lit(True)
        for depth, level in enumerate(self.levels):
            sort_value = col(level.column).cast("double")
            bucket_col = f"_cut_{depth}"
            overflow_bucket = len(level.cuts) + 1
            bucketed_df = with_bucket(bucketed_df, bucket_col, sort_value, level.cuts)
            range_id = range_id * (overflow_bucket + 1) + when(
                is_hot_value, col(bucket_col)
            ).otherwise(overflow_bucket)
            is_hot_value = is_hot_value & sort_value.isin(level.crowded)
        return bucketed_df.select(
            *df.columns, range_id.cast("bigint").alias(RANGE_COLUMN)
        )


def with_bucket(
    df: DataFrame, output_col: str, value: Column, cuts: Iterable[float]
) -> DataFrame:
    """Add a bucket index: the number of distinct `cuts` at or below `value`, found by binary search."""
    # Adding zero normalizes -0.0 to 0.0, which the binary search would otherwise treat as distinct.
    splits = sorted({cut + 0.0 for cut in cuts})
    if not splits:
        return df.withColumn(output_col, when(value.isNotNull(), 0).cast("bigint"))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_value", outputCol="_bucket"
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_value", value.cast("double") + 0.0)
    )
    return bucketed_df.withColumn(output_col, col("_bucket").cast("bigint")).drop(
        "_value", "_bucket"
    )
