"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
)

from tickloom.session import MAX_BROADCAST_ROWS, materialize

# monotonically_increasing_id() stores the row number in the low 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for each array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it has at most `max_rows` rows. Assumes narrow rows."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` and derive columns from the matching row, avoiding column name collisions.

    `keys` maps each join key of `lookup_df` to an expression over `df`. `build_columns` receives the
    matching row as a struct (null if there is no match) and returns the columns to add or replace.
    """
    match_col = unique_column_name(df)
    key_aliases = {f"{match_col}{name}": name for name in keys}
    value_cols = [name for name in lookup_df.columns if name not in keys]
    right_df = lookup_df.select(
        *[col(name).alias(key) for key, name in key_aliases.items()],
        struct(*value_cols).alias(match_col),
    )
    joined_df = df.withColumns(
        {key: keys[name] for key, name in key_aliases.items()}
    ).join(right_df, list(key_aliases), "left")
    return joined_df.withColumns(build_columns(col(match_col))).drop(
        match_col, *key_aliases
    )


def with_ranks(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort by `order_by` (a total order), add an increasing but non-consecutive `rank`, and materialize."""
    return materialize(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], runs: Sequence[str] = ()
) -> DataFrame:
    """Sort by `order_by` (a total order) and add `total`, the inclusive cumulative sum of `step`.

    `runs` names low-cardinality leading sort columns; `step` must be constant within each run of equal values.
    Range partitions then exchange only one summary row per run, which avoids a second shuffle of the data.
    """
    ranked_df = with_ranks(df, order_by).withColumn(
        "range", shiftright("rank", _ROW_BITS)
    )
    subtotals_df = ranked_df.groupBy("range", *runs).agg(
        F.min("rank").alias("head"), F.sum("step").alias("change")
    )
    preceding_total = F.sum("change").over(Window.orderBy("head")) - col("change")
    # Safe to broadcast: one row per run and partition boundary, regardless of the input size.
    offsets_df = broadcast(
        subtotals_df.select("range", *runs, "head", preceding_total.alias("before"))
    )
    total = col("before") + col("step") * (col("rank") - col("head") + 1)
    return ranked_df.join(offsets_df, ["range", *runs]).select(
        *df.columns, total.alias("total")
    )
