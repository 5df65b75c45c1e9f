"""Shared definitions of the six window-based features, so all jobs compute them consistently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tickloom.functions.numbers import round_price, round_to

# Number of decimal places for momentum and volatility.
HIGH_PRECISION_DECIMALS = 6


def feature_columns() -> list[Column]:
    """Return the rounded feature expressions. Requires `price` and the `with_sliding_stats` columns."""
    price = col("price")
    short_mean = col("short_mean")
    momentum = when(short_mean > 0, (price - short_mean) / short_mean).otherwise(0.0)
    return [
        round_price(col("medium_mean")).alias("avg_price_5m"),
        round_to(momentum, HIGH_PRECISION_DECIMALS).alias("momentum_1m"),
        round_price(col("long_vwap")).alias("vwap_10m"),
        round_to(col("long_std"), HIGH_PRECISION_DECIMALS).alias("volatility_10m"),
        col("medium_count").alias("trade_count_5m"),
        round_price(price).alias("current_price"),
    ]


def to_feature_rows(stats: DataFrame, computed_at: str) -> DataFrame:
    """Convert per-tick statistics to offline store rows, using `tick_id` as `row_id`."""
    row_id = col("tick_id").alias("row_id")
    return stats.select(
        row_id, "symbol", *feature_columns(), col(computed_at).alias("computed_at")
    )
