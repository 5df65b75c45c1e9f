"""Drift metrics based on empirical CDFs: Kolmogorov-Smirnov (KS) tests and Wasserstein distances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tickloom.drift.periods import unpivot_features
from tickloom.functions.numbers import round_to
from tickloom.model.scoring import UP
from tickloom.operators.distributions import compare_samples
from tickloom.schemas import MODEL_FEATURES
from tickloom.sources.inputs import create_names_df

# Inclusive drift thresholds for the p-value and the normalized distance.
MAX_P_VALUE = 0.05
MIN_DISTANCE_SCORE = 0.1
# Lower bound on the standard deviation used to normalize distances.
MIN_STDDEV = 0.001
SCORE_PLACES = 4

# Truncate the Kolmogorov series at this many terms. Below the minimum statistic, the p-value is 1 to 12 decimals.
_SERIES_TERMS = 100
_SERIES_MIN_STATISTIC = 0.2


def scaled_ks_statistic() -> Column:
    """Scale the KS statistic by the sample sizes so that it follows the Kolmogorov distribution."""
    n = col("baseline_n").cast("double")
    m = col("current_n")
    return col("ks_statistic") * sqrt(try_divide(n * m, n + m))


def ks_p_value() -> Column:
    """Return the asymptotic p-value of the two-sample KS test."""
    statistic = scaled_ks_statistic()
    series = aggregate(
        sequence(lit(1), lit(_SERIES_TERMS)),
        lit(0.0),
        lambda acc, k: acc
        + F.pow(lit(-1), k - 1) * exp(-2 * k * k * statistic * statistic),
    )
    return when(statistic < _SERIES_MIN_STATISTIC, 1.0).otherwise(2 * series)


def distance_score() -> Column:
    """Return the Wasserstein distance normalized by the baseline standard deviation."""
    return col("wasserstein") / greatest("baseline_std", lit(MIN_STDDEV))


def null_to_false(condition: Column) -> Column:
    """Replace nulls in a boolean column with false."""
    return coalesce(condition, lit(False))


def fill_missing_features(
    stats: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add a row with sample sizes of 0 for each feature missing from `stats`."""
    feature_names = create_names_df(stats.sparkSession, "feature", features)
    return feature_names.join(stats, "feature", "left").fillna(
        0, ["baseline_n", "current_n"]
    )


def compare_periods(
    both: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return one row of `compare_samples` statistics per feature, across all symbols."""
    values = unpivot_features(both, "is_baseline", features=features)
    return fill_missing_features(compare_samples(values, ["feature"]), features)


def ks_tests(both: DataFrame) -> DataFrame:
    """Compute the exact two-sample KS statistic and a drift flag for each model feature."""
    return compare_periods(both).select(
        "feature",
        "baseline_n",
        "current_n",
        col("ks_statistic").alias("statistic"),
        round_to(ks_p_value(), SCORE_PLACES).alias("p_value"),
        null_to_false(ks_p_value() <= MAX_P_VALUE).alias("drifted"),
    )


def wasserstein_distances(both: DataFrame) -> DataFrame:
    """Compute the exact Wasserstein distance, its normalized score and a drift flag for each model feature."""
    return compare_periods(both).select(
        "feature",
        "baseline_n",
        "current_n",
        col("wasserstein").alias("distance"),
        "baseline_std",
        distance_score().alias("score"),
        null_to_false(distance_score() >= MIN_DISTANCE_SCORE).alias("drifted"),
    )


def prediction_distances(both: DataFrame) -> DataFrame:
    """Compute KS and Wasserstein metrics for the model outputs: probability, confidence and the UP indicator."""
    predictions = both.withColumn("up", col("prediction") == UP)
    return compare_periods(predictions, ("probability", "confidence", "up")).select(
        col("feature").alias("measure"),
        "baseline_n",
        "current_n",
        "baseline_mean",
        "current_mean",
        "ks_statistic",
        distance_score().alias("score"),
        null_to_false(distance_score() >= MIN_DISTANCE_SCORE).alias("drifted"),
    )
