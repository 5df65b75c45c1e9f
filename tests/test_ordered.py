"""Tests that ordered operators match Spark window functions and keep groups small under skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead

from tests.support import assert_same_rows, at, make_df
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.ranges import RANGE_COLUMN, RangeBoundaries

ORDER = ["time", "id"]


def reference_window():
    return Window.partitionBy("key").orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame where half the rows share one key and timestamp. Keys and values may be null."""
    rng = random.Random(5)
    hot_pairs = [("hot", at(50))] * 1500
    other_pairs = [
        (rng.choice(["hot", "a", "b", None]), at(rng.randrange(400)))
        for _ in range(1499)
    ]
    key_time_pairs = rng.sample([*hot_pairs, *other_pairs, ("alone", at(3))], 3000)
    data = [
        (*pair, row_id, rng.choice([None, rng.randrange(10**6)]))
        for row_id, pair in enumerate(key_time_pairs)
    ]
    return make_df(spark, data, "key string, time timestamp, id bigint, value bigint")


def test_ranges_preserve_sort_order_and_split_skewed_timestamp(rows, small_groups):
    range_ids = [
        row[0]
        for row in RangeBoundaries.of(rows, ORDER)
        .assign(rows)
        .orderBy(*ORDER)
        .select(RANGE_COLUMN)
        .collect()
    ]
    assert range_ids == sorted(range_ids)
    assert max(map(range_ids.count, set(range_ids))) < len(range_ids) / 10


def test_running_sums(rows, whole_and_split):
    expected_df = rows.withColumns(
        {
            "value_through": F.sum("value").over(reference_window()),
            "value_total": F.sum("value").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(
        OrderedRows(rows, ["key"], ORDER).with_running_sums(value=col("value")),
        expected_df,
    )


def test_positions_are_global_without_partition_keys(rows, whole_and_split):
    numbered = OrderedRows(rows, [], ORDER).with_positions().orderBy(*ORDER).collect()
    assert [(row.position, row.key_rows) for row in numbered] == [
        (position, 3000) for position in range(1, 3001)
    ]


def test_running_max(rows, whole_and_split):
    actual_df = OrderedRows(rows, ["key"], ORDER).with_running_max(peak=col("value"))
    assert_same_rows(
        actual_df, rows.withColumn("peak", F.max("value").over(reference_window()))
    )


def test_last_known_forward_fills_nulls(rows, whole_and_split):
    expected_df = rows.withColumn(
        "value", last("value", ignorenulls=True).over(reference_window())
    )
    assert_same_rows(
        OrderedRows(rows, ["key"], ORDER).with_last_known(value=col("value")),
        expected_df,
    )


def test_next_does_not_skip_nulls(rows, whole_and_split):
    actual_df = OrderedRows(rows, ["key"], ORDER).with_next(following=col("value"))
    assert_same_rows(
        actual_df, rows.withColumn("following", lead("value").over(reference_window()))
    )


def test_empty_input_returns_no_rows(rows):
    assert (
        OrderedRows(rows.limit(0), ["key"], ORDER)
        .with_next(following=col("value"))
        .isEmpty()
    )
