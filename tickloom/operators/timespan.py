"""Helpers for finding a table's time bounds and filtering it to a time range."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_micros

from tickloom.functions.times import EPOCH, from_epoch_micros

DAY_COLUMN = "day"


def get_time_bounds(
    df: DataFrame, time_col: str, default: datetime = EPOCH
) -> tuple[datetime, datetime]:
    """Return the minimum and maximum of `time_col`, or `default` for both if `df` is empty."""
    min_us, max_us = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    return (
        (default, default)
        if min_us is None
        else (from_epoch_micros(min_us), from_epoch_micros(max_us))
    )


def get_latest_timestamp(
    df: DataFrame, time_col: str, default: datetime = EPOCH
) -> datetime:
    """Return the maximum of `time_col`. Used instead of the current time to keep reports reproducible."""
    return get_time_bounds(df, time_col, default)[1]


def between(df: DataFrame, time_col: str, start: datetime, end: datetime) -> DataFrame:
    """Filter to rows from `start` to `end` inclusive, with predicate pushdown and day partition pruning."""
    if DAY_COLUMN in df.columns:
        partition_filter = col(DAY_COLUMN).between(
            start.astimezone(UTC).date(), end.astimezone(UTC).date()
        )
        df = df.filter(partition_filter | isnull(DAY_COLUMN))
    return df.filter(col(time_col).between(start, end))
