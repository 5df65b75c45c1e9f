"""Find and recompute feature rows invalidated by late-arriving ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence, when

from tickloom.defaults import ALLOWED_DELAY
from tickloom.features.definitions import feature_columns
from tickloom.features.windows import TICK_COLUMNS, with_event_time_stats
from tickloom.functions.times import time_bucket_index
from tickloom.ingest.ticks import is_late
from tickloom.operators.sliding import WindowDurations
from tickloom.session import broadcast_if_small


def recompute_late_features(
    ticks: DataFrame,
    durations: WindowDurations = WindowDurations(),
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> DataFrame:
    """Recompute features, using all ticks, for each tick whose long window contains a late tick.

    `late_ticks` counts the late ticks in the window. `action` is 'insert' for a late tick and 'update' otherwise.
    Only time buckets around a late tick are shuffled: its own bucket and the next, whose rows may
    change, and the previous bucket, which is needed for the window lookback.
    """
    is_late_tick = is_late(allowed_delay)
    flagged_ticks = ticks.select(
        *TICK_COLUMNS,
        time_bucket_index("event_ts", durations.long).alias("block"),
        is_late_tick.cast("bigint").alias("late_ticks"),
        when(is_late_tick, "insert").otherwise("update").alias("action"),
    )
    adjacent_buckets = explode(sequence(col("block") - 1, col("block") + 1))
    required_buckets = (
        flagged_ticks.filter(col("late_ticks") > 0)
        .select("symbol", adjacent_buckets.alias("block"))
        .distinct()
    )
    candidates = flagged_ticks.join(
        broadcast_if_small(required_buckets), ["symbol", "block"], "semi"
    )
    affected_rows = with_event_time_stats(
        candidates, durations, sums=["late_ticks"]
    ).filter(col("late_ticks") > 0)
    return affected_rows.select(
        "tick_id", "symbol", "event_ts", "action", "late_ticks", *feature_columns()
    )
