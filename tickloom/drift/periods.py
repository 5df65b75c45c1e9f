"""Comparison periods for drift checks: the baseline (48 to 24 hours earlier) and the most recent hour."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from tickloom.defaults import SEED
from tickloom.functions.numbers import null_to_zero, deterministic_uniform
from tickloom.functions.times import MICROSECOND
from tickloom.operators.picks import top_per_key
from tickloom.operators.timespan import between, get_latest_timestamp
from tickloom.schemas import MODEL_FEATURES
from tickloom.sources.inputs import create_names_df

BASELINE = "baseline"
CURRENT = "current"

# Lookback offsets from the check time to the baseline start, baseline end and current period start.
BASELINE_FROM = timedelta(hours=48)
BASELINE_UNTIL = timedelta(hours=24)
CURRENT_FROM = timedelta(hours=1)
# A check needs more than this many rows in each period.
MIN_ROWS = {BASELINE: 100, CURRENT: 10}
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Periods:
    """The baseline period [start, end) and current period [start, end] for a drift check at `as_of`."""

    as_of: datetime
    time: str = "computed_at"

    @classmethod
    def of(
        cls, df: DataFrame, as_of: datetime | None = None, time: str = "computed_at"
    ) -> "Periods":
        """Create the periods for a check at `as_of`, which defaults to the latest timestamp in `df`."""
        return cls(as_of or get_latest_timestamp(df, time), time)

    @property
    def baseline_end(self) -> datetime:
        """The exclusive end of the baseline period."""
        return self.as_of - BASELINE_UNTIL

    def baseline(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the baseline period."""
        return between(
            df, self.time, self.as_of - BASELINE_FROM, self.baseline_end - MICROSECOND
        )

    def current(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the current period."""
        return between(df, self.time, self.as_of - CURRENT_FROM, self.as_of)

    def since_baseline(self, df: DataFrame) -> DataFrame:
        """Filter to rows after the baseline period."""
        return df.filter(col(self.time) >= self.baseline_end)

    def both(self, df: DataFrame) -> DataFrame:
        """Union both periods with an `is_baseline` flag. Rows between the periods are not read."""
        baseline = self.baseline(df).withColumn("is_baseline", lit(True))
        return baseline.unionByName(
            self.current(df).withColumn("is_baseline", lit(False))
        )


def in_period(period: str) -> Column:
    """Return whether a row from `Periods.both` belongs to the given period."""
    return col("is_baseline") == (period == BASELINE)


def sample_counts() -> list[Column]:
    """Return the `baseline_samples` and `current_samples` aggregate expressions for `Periods.both`."""
    return [
        count_if(in_period(period)).alias(f"{period}_samples") for period in MIN_ROWS
    ]


def has_enough_rows() -> Column:
    """Return whether both `sample_counts` are large enough for a drift check."""
    return (col("baseline_samples") > MIN_ROWS[BASELINE]) & (
        col("current_samples") > MIN_ROWS[CURRENT]
    )


def unpivot_features(
    df: DataFrame, *id_cols: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Unpivot features to long format (`id_cols`, `feature`, `value`), dropping null values."""
    numeric = df.select(*id_cols, *[col(name).cast("double") for name in features])
    return numeric.unpivot(list(id_cols), list(features), "feature", "value").filter(
        isnotnull("value")
    )


def missing_values(both_periods: DataFrame) -> DataFrame:
    """Count nulls per period and model feature, along with the rows where any feature is null."""
    null_checks = [isnull(name) for name in MODEL_FEATURES]
    counts = both_periods.groupBy(_period_name().alias("period")).agg(
        count("*").alias("total_rows"),
        count_if(reduce(or_, null_checks)).alias("incomplete_rows"),
        array(*map(count_if, null_checks)).alias("nulls"),
    )
    periods = (
        create_names_df(both_periods.sparkSession, "period", MIN_ROWS)
        .join(counts, "period", "left")
        .fillna(0)
    )
    null_count = null_to_zero(get("nulls", "index"))
    min_rows = when(col("period") == BASELINE, MIN_ROWS[BASELINE]).otherwise(
        MIN_ROWS[CURRENT]
    )
    return periods.select(
        "*", posexplode(lit(list(MODEL_FEATURES))).alias("index", "feature")
    ).select(
        "period",
        "feature",
        "total_rows",
        null_count.alias("missing"),
        try_divide(null_count, "total_rows").alias("missing_share"),
        "incomplete_rows",
        (col("total_rows") > min_rows).alias("enough_rows"),
    )


def sample_periods(
    both_periods: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of `sample_size` rows per period, or all rows if there are fewer."""
    baseline_count, current_count = both_periods.agg(*sample_counts()).first()
    randomized = both_periods.withColumns(
        {
            "period": _period_name(),
            "period_rows": when(in_period(BASELINE), baseline_count)
            .otherwise(current_count)
            .cast("bigint"),
            "draw": deterministic_uniform("row_id", seed, "sample"),
        }
    )
    # Rank only the highest random draws. Oversampling keeps the probability of too few candidates below 1e-40.
    candidates = randomized.filter(
        (1 - col("draw")) * col("period_rows") <= 2 * sample_size + 100
    )
    sample = top_per_key(candidates, ["period"], ["draw", "row_id"], sample_size)
    return sample.select("period", "position", "period_rows", "row_id", *MODEL_FEATURES)


def _period_name() -> Column:
    return when(in_period(BASELINE), BASELINE).otherwise(CURRENT)
