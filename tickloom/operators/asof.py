"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tickloom.functions.times import is_within
from tickloom.operators.ordered import OrderedRows


def join_as_of(
    probes: DataFrame,
    history: DataFrame,
    *,
    probe_key: Column,
    probe_time: str,
    key: str,
    time: str,
    tiebreak: str,
    max_age: timedelta,
) -> DataFrame:
    """Left-join each probe row to the latest `history` row with the same key that is 0 to `max_age` older.

    Timestamp ties in `history` are resolved by the highest `tiebreak`. All history columns except
    `key` and `tiebreak` are added, and are null for unmatched rows. The tables are unioned and
    forward-filled rather than joined, so the cost is one sort however many rows fall within `max_age`.
    """
    value_cols = [name for name in history.columns if name not in (key, tiebreak)]
    tagged_history = history.select(
        col(key).alias("_key"),
        col(time).alias("_at"),
        lit(0).alias("_is_probe"),
        col(tiebreak).alias("_tiebreak"),
        struct(*value_cols).alias("_match"),
    )
    tagged_probes = probes.withColumns(
        # Probes with equal timestamps need no ordering, but a hash lets a hot timestamp be split across ranges.
        {
            "_key": probe_key,
            "_at": col(probe_time),
            "_is_probe": lit(1),
            "_tiebreak": xxhash64(*probes.columns),
        }
    )
    ordered_rows = OrderedRows(
        tagged_probes.unionByName(tagged_history, allowMissingColumns=True),
        ["_key"],
        ["_at", "_is_probe", "_tiebreak"],
    )
    filled_df = ordered_rows.with_last_known(_match=col("_match"))
    match = when(is_within(col("_match")[time], "_at", max_age), col("_match"))
    return filled_df.filter(col("_is_probe") == 1).select(
        *probes.columns, *[match[name].alias(name) for name in value_cols]
    )
