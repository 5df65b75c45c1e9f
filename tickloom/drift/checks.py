"""Drift reports with per-feature results and a dataset-level drift flag.

Features with up to 1,000 baseline values use the Kolmogorov-Smirnov (KS) test. On larger samples the
KS test flags negligible differences, so the Wasserstein distance is used instead. Checks with too few
rows report insufficient data in `status`.

`feature_tests` holds each feature's method and method-specific score (a p-value or a distance).
`feature_scores` always holds normalized distances, so features can be ranked: higher means more drift.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    when,
)

from tickloom.drift.distances import (
    MAX_P_VALUE,
    MIN_DISTANCE_SCORE,
    SCORE_PLACES,
    compare_periods,
    distance_score,
    null_to_false,
    ks_p_value,
    scaled_ks_statistic,
)
from tickloom.drift.periods import (
    BASELINE_FROM,
    BASELINE_UNTIL,
    CURRENT_FROM,
    Periods,
    unpivot_features,
    has_enough_rows,
    sample_counts,
)
from tickloom.functions.numbers import floor_div, null_to_zero, round_to
from tickloom.functions.times import (
    EPOCH,
    HOUR,
    time_bucket_index,
    slot_start,
    to_micros,
)
from tickloom.operators.distributions import compare_rolling, compare_samples
from tickloom.operators.timespan import get_time_bounds
from tickloom.schemas import MODEL_FEATURES
from tickloom.session import broadcast_if_small, checkpoint

OK = "ok"
INSUFFICIENT_DATA = "insufficient_data"
REPORT_FIELDS = (
    "status string, baseline_samples bigint, current_samples bigint, n_drifted int, drift_score double, "
    "drift_detected boolean, worst_score double, feature_scores map<string,double>, "
    "feature_tests map<string,struct<method string, score double, drifted boolean>>, threshold double"
)
DETAIL_COLUMNS = ("feature_scores", "feature_tests", "threshold")

# Maximum baseline sample size for the KS test, and its critical value at the 5% significance level.
MAX_KS_VALUES = 1000
KS_CRITICAL_VALUE = 1.3581
# Default fraction of features that must drift to flag dataset-level drift.
MIN_DRIFTED_SHARE = 0.5

# The current period is end-inclusive, so each hour has two slots: the exact hour boundary and the remainder.
_BASELINE_SLOTS = range(-2 * (BASELINE_FROM // HOUR), -2 * (BASELINE_UNTIL // HOUR))
_CURRENT_SLOTS = range(-2 * (CURRENT_FROM // HOUR), 1)


def build_pooled_report(
    history: DataFrame, periods: Periods, threshold: float = MIN_DRIFTED_SHARE
) -> DataFrame:
    """Build a single drift report across all symbols."""
    both_periods = periods.both(history)
    as_of = lit(periods.as_of)
    sample_sizes = checkpoint(
        both_periods.agg(*sample_counts()).withColumn("as_of", as_of)
    )
    feature_results = _detect_feature_drift(
        compare_periods(both_periods), ks_rejects=ks_p_value() <= MAX_P_VALUE
    )
    return _summarize(
        sample_sizes,
        checkpoint(feature_results.withColumn("as_of", as_of)),
        ["as_of"],
        threshold,
    )


def explode_feature_results(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per model feature, with `method`, `score` and `drifted`."""
    test_result = when(col("status") == OK, col("feature_tests")[col("feature")])
    return reports.withColumn(
        "feature", explode(lit(list(MODEL_FEATURES)))
    ).withColumns(
        {
            "method": coalesce(test_result["method"], lit(INSUFFICIENT_DATA)),
            "score": test_result["score"],
            "drifted": null_to_false(test_result["drifted"]),
            "drift_score": null_to_zero("drift_score"),
        }
    )


def worst_feature() -> Column:
    """Return the name of a report's highest-scoring feature, breaking ties alphabetically."""
    scores = map_entries("feature_scores")
    sort_keys = transform(
        scores, lambda entry: struct(-entry["value"], entry["key"].alias("name"))
    )
    return array_min(sort_keys)["name"]


def build_symbol_reports(
    both_periods: DataFrame, threshold: float = MIN_DRIFTED_SHARE
) -> DataFrame:
    """Build a separate report per symbol, so a change in the symbol mix is not mistaken for drift."""
    sample_sizes = checkpoint(both_periods.groupBy("symbol").agg(*sample_counts()))
    eligible_rows = _filter_eligible_keys(both_periods, sample_sizes, ["symbol"])
    stats = compare_samples(
        unpivot_features(eligible_rows, "symbol", "is_baseline"), ["symbol", "feature"]
    )
    return _summarize(sample_sizes, _detect_feature_drift(stats), ["symbol"], threshold)


def build_hourly_reports(
    history: DataFrame, threshold: float = MIN_DRIFTED_SHARE
) -> DataFrame:
    """Build one report across all symbols for each hour boundary (`as_of`) in the history's time range."""
    min_ts, max_ts = get_time_bounds(history, "computed_at")
    hours = history.sparkSession.range(
        -((EPOCH - min_ts) // HOUR), (max_ts - EPOCH) // HOUR + 1
    )
    anchors = hours.filter(lit(not history.isEmpty())).select(
        (2 * col("id")).alias("anchor")
    )
    sample_sizes = anchors.join(
        _hourly_sample_counts(history, []), "anchor", "left"
    ).fillna(0)
    return _rolling_reports(history, sample_sizes, [], threshold)


def build_hourly_symbol_reports(
    history: DataFrame, threshold: float = MIN_DRIFTED_SHARE
) -> DataFrame:
    """Build one report per symbol and hour boundary (`as_of`) with enough rows, up to the latest timestamp."""
    _, max_ts = get_time_bounds(history, "computed_at")
    sample_sizes = _hourly_sample_counts(history, ["symbol"]).filter(
        col("anchor") <= 2 * ((max_ts - EPOCH) // HOUR)
    )
    return _rolling_reports(
        history, sample_sizes.filter(has_enough_rows()), ["symbol"], threshold
    )


def _detect_feature_drift(
    stats: DataFrame, ks_rejects: Column | None = None
) -> DataFrame:
    """Filter to features with values in both periods and add `method`, `score` and `drifted`."""
    if ks_rejects is None:
        ks_rejects = scaled_ks_statistic() >= KS_CRITICAL_VALUE
    use_wasserstein = col("baseline_n") > MAX_KS_VALUES
    return stats.filter(isnotnull("ks_statistic")).withColumns(
        {
            "method": when(use_wasserstein, "wasserstein").otherwise("ks"),
            "score": round_to(
                when(use_wasserstein, distance_score()).otherwise(ks_p_value()),
                SCORE_PLACES,
            ),
            "drifted": when(
                use_wasserstein, distance_score() >= MIN_DISTANCE_SCORE
            ).otherwise(ks_rejects),
        }
    )


def _summarize(
    sample_sizes: DataFrame,
    feature_results: DataFrame,
    keys: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Aggregate feature results into one report per row of `sample_sizes`, with the `REPORT_FIELDS` columns."""

    def collect_feature_map(value: Column) -> Column:
        return map_from_entries(sort_array(collect_list(struct("feature", value))))

    drift_summary = feature_results.groupBy(*keys).agg(
        count_if("drifted").alias("n_drifted"),
        F.max(distance_score()).alias("worst_score"),
        collect_feature_map(round_to(distance_score(), SCORE_PLACES)).alias(
            "feature_scores"
        ),
        collect_feature_map(struct("method", "score", "drifted")).alias(
            "feature_tests"
        ),
    )
    is_eligible = has_enough_rows()
    n_drifted = when(is_eligible, null_to_zero("n_drifted").cast("int"))
    drift_score = n_drifted / len(MODEL_FEATURES)
    return sample_sizes.join(drift_summary, list(keys), "left").select(
        *keys,
        when(is_eligible, OK).otherwise(INSUFFICIENT_DATA).alias("status"),
        "baseline_samples",
        "current_samples",
        n_drifted.alias("n_drifted"),
        drift_score.alias("drift_score"),
        null_to_false(drift_score >= threshold).alias("drift_detected"),
        *[
            when(is_eligible, col(name)).alias(name)
            for name in ("worst_score", "feature_scores", "feature_tests")
        ],
        lit(threshold).alias("threshold"),
    )


def _filter_eligible_keys(
    df: DataFrame, sample_sizes: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter to keys with enough rows for at least one check, so other keys are never compared."""
    if not keys:
        return df
    return df.join(
        broadcast_if_small(
            sample_sizes.filter(has_enough_rows()).select(*keys).distinct()
        ),
        keys,
        "semi",
    )


def _slot() -> Column:
    is_after_hour_start = col("computed_at") > slot_start("computed_at", HOUR)
    return 2 * time_bucket_index("computed_at", HOUR) + is_after_hour_start.cast("int")


def _hourly_sample_counts(history: DataFrame, keys: list[str]) -> DataFrame:
    """Count baseline and current rows per non-empty hourly check; `anchor` is the slot of its hour boundary."""
    slot_counts = history.groupBy(*keys, _slot().alias("slot")).count()
    exploded = slot_counts.withColumn(
        "offset", explode(lit([*_BASELINE_SLOTS, *_CURRENT_SLOTS]))
    )
    checks = exploded.withColumn("anchor", col("slot") - col("offset")).filter(
        col("anchor") % 2 == 0
    )
    in_baseline = col("offset") < _BASELINE_SLOTS.stop
    return checks.groupBy(*keys, "anchor").agg(
        F.sum(when(in_baseline, col("count")).otherwise(0)).alias("baseline_samples"),
        F.sum(when(~in_baseline, col("count")).otherwise(0)).alias("current_samples"),
    )


def _rolling_reports(
    history: DataFrame, sample_sizes: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    sample_sizes = checkpoint(sample_sizes)
    values = unpivot_features(
        _filter_eligible_keys(history, sample_sizes, keys).withColumn("slot", _slot()),
        *keys,
        "slot",
    )
    anchors = sample_sizes.filter(has_enough_rows()).select(*keys, "anchor")
    stats = compare_rolling(
        values, [*keys, "feature"], anchors, _BASELINE_SLOTS, _CURRENT_SLOTS
    )
    as_of = timestamp_micros(floor_div(col("anchor"), 2) * to_micros(HOUR))
    reports = _summarize(
        sample_sizes, _detect_feature_drift(stats), [*keys, "anchor"], threshold
    )
    return reports.withColumn("anchor", as_of).withColumnRenamed("anchor", "as_of")
