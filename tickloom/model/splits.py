"""Split labelled rows into training and test sets with exact proportions."""

import math
from bisect import bisect_left
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, unix_micros, when

from tickloom.defaults import SEED
from tickloom.functions.numbers import deterministic_uniform
from tickloom.operators.ordered import OrderedRows
from tickloom.session import materialize
from tickloom.store.offline import ROW_ORDER

TRAIN = "train"
TEST = "test"
TEST_SHARE = Fraction(1, 5)

_NUM_BUCKETS = 1024


def split_at_random(
    df: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a stratified `split` that holds out `test_share` of each label, rounded to the nearest row.

    Rows are ranked by a hash of `row_id`, so the split is deterministic.
    `label_rows` and `label_test_rows` hold the total and test row counts for the row's label.

    The hashes are bucketed, and only the bucket containing each label's train/test boundary is sorted.
    The input is read more than once, so materialize it first if it is expensive to compute.
    """
    row_hash = deterministic_uniform("row_id", seed, "split")
    bucket = col("bucket")
    bucketed_df = df.withColumns(
        {"draw": row_hash, "bucket": floor(row_hash * _NUM_BUCKETS)}
    )
    boundary = _compute_split_boundaries(bucketed_df, test_share)
    on_boundary = bucket == boundary["bucket"]
    ranked_df = OrderedRows(
        bucketed_df.filter(on_boundary), ["label"], ["draw", "row_id"]
    ).with_positions()
    boundary_df = ranked_df.select(
        *df.columns, (col("position") <= boundary["bucket_test_rows"]).alias("held_out")
    )
    non_boundary_df = bucketed_df.filter(~on_boundary).select(
        *df.columns, (bucket < boundary["bucket"]).alias("held_out")
    )
    split = when(col("held_out"), TEST).otherwise(TRAIN)
    label_counts = [
        boundary[name].alias(name) for name in ("label_rows", "label_test_rows")
    ]
    return non_boundary_df.unionByName(materialize(boundary_df)).select(
        *df.columns, split.alias("split"), *label_counts
    )


def split_by_time(df: DataFrame, test_share: Fraction = TEST_SHARE) -> DataFrame:
    """Number the rows chronologically and hold out the last `test_share` of them.

    `leaks` flags label leakage: training rows whose label is derived from a row in the test period.
    """
    labels = materialize(
        df.select(*ROW_ORDER, "label", "next_computed_at", "next_row_id")
    )
    train_numerator, train_denominator = (1 - test_share).as_integer_ratio()
    ranked_df = materialize(OrderedRows(labels, [], ROW_ORDER).with_positions())
    is_train = col("position") * train_denominator <= col("key_rows") * train_numerator
    first_test_key = (
        ranked_df.filter(~is_train)
        .agg(F.min(struct(unix_micros("computed_at"), "row_id")))
        .first()[0]
    )
    cutoff_micros, cutoff_id = first_test_key or (0, 0)
    next_micros = unix_micros("next_computed_at")
    next_in_test = (next_micros > cutoff_micros) | (
        (next_micros == cutoff_micros) & (col("next_row_id") >= cutoff_id)
    )
    split = when(is_train, TRAIN).otherwise(TEST)
    has_leakage = is_train & next_in_test
    return ranked_df.select(
        "row_id", "position", "label", split.alias("split"), has_leakage.alias("leaks")
    )


def _compute_split_boundaries(
    bucketed_df: DataFrame, test_share: Fraction
) -> dict[str, Column]:
    """Build per-label expressions for the total and test row counts, the boundary bucket and its test row count."""
    names = "label_rows", "label_test_rows", "bucket", "bucket_test_rows"
    boundaries = dict.fromkeys(names, lit(0).cast("bigint"))
    counts_by_label = defaultdict(lambda: [0] * _NUM_BUCKETS)
    for label, bucket, row_count in (
        bucketed_df.groupBy("label", "bucket").count().collect()
    ):
        counts_by_label[label][bucket] = row_count
    for label, bucket_counts in counts_by_label.items():
        running_totals = list(accumulate(bucket_counts))
        test_rows = math.floor(running_totals[-1] * test_share + Fraction(1, 2))
        bucket = bisect_left(running_totals, test_rows)
        for name, value in zip(
            names,
            (
                running_totals[-1],
                test_rows,
                bucket,
                test_rows - sum(bucket_counts[:bucket]),
            ),
        ):
            boundaries[name] = when(col("label").eqNullSafe(label), value).otherwise(
                boundaries[name]
            )
    return boundaries
