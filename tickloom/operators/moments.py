"""Mergeable tick statistics (moments) for computing mean, VWAP and volatility.

Variance is tracked as the sum of squared deviations from the mean for numerical stability. A raw sum
of squares would lose cent-level volatility to rounding at prices in the hundreds of thousands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, lit, sqrt, var_pop

MOMENTS = ("n", "mean", "squared_deviations", "notional", "units")
MOMENT_FIELDS = (
    "n bigint, mean double, squared_deviations double, notional double, units double"
)


def single_tick_moments() -> dict[str, Column]:
    """Return expressions for the moments of a single row with `price` and `volume`."""
    price = col("price")
    volume = col("volume").cast("double")
    return dict(
        zip(MOMENTS, [lit(1).cast("bigint"), price, lit(0.0), price * volume, volume])
    )


def of_values(value: Column | str) -> list[Column]:
    """Return aggregates for the count, mean and sum of squared deviations of a group's non-null values."""
    n = count(value)
    return [
        n.alias("n"),
        avg(value).alias("mean"),
        (var_pop(value) * n).alias("squared_deviations"),
    ]


def aggregate_tick_moments() -> list[Column]:
    """Return aggregates for the moments of a group of rows with `price` and `volume`."""
    volume = col("volume").cast("double")
    return [
        *of_values("price"),
        F.sum(col("price") * volume).alias("notional"),
        F.sum(volume).alias("units"),
    ]


def merge(
    partial_moments: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge partial moments into one row per key. The number of input rows per key must be bounded."""
    key_window = Window.partitionBy(*keys)
    n, mean = col("n"), col("mean")
    with_pooled_mean = partial_moments.withColumn(
        "_centre", F.sum(n * mean).over(key_window) / F.sum(n).over(key_window)
    )
    delta = mean - col("_centre")
    return with_pooled_mean.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        (first("_centre") + F.sum(n * delta) / F.sum(n)).alias("mean"),
        F.sum(col("squared_deviations") + n * delta * delta).alias(
            "squared_deviations"
        ),
        *[
            F.sum(name).alias(name)
            for name in ("notional", "units")
            if name in partial_moments.columns
        ],
        *aggregates,
    )


def standard_deviation() -> Column:
    """Compute the population standard deviation from a row of moments."""
    return sqrt(col("squared_deviations") / col("n"))
