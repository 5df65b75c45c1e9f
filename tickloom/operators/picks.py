"""Select the first, last or top N rows per key. Each operator reduces rows map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, min_by, row_number, struct


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by `order_cols` with all columns, plus `aggregates` over the key's rows."""
    return _select_row_per_key(max_by, df, keys, order_cols, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by `order_cols` with all columns, plus `aggregates` over the key's rows."""
    return _select_row_per_key(min_by, df, keys, order_cols, aggregates)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], n: int
) -> DataFrame:
    """Return each key's top `n` rows by `order_cols` (descending, nulls last), with a 1-based `position`."""
    rank_window = Window.partitionBy(*keys).orderBy(
        *[desc(name) for name in order_cols]
    )
    return df.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= n
    )


def _select_row_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    selected_df = df.groupBy(*keys).agg(
        selector(non_key_struct, struct(*order_cols)).alias("_picked"), *agg_exprs
    )
    return selected_df.select(*keys, "_picked.*", *aggregates)
