"""Drift metrics based on baseline deciles: bin proportions and the population stability index (PSI).

Edge k is the ceil(k * n / 10)-th smallest of a feature's n baseline values. A value's bin is 1 plus
the number of edges strictly below it, so duplicate edges produce empty bins.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    count_if,
    equal_null,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    map_from_arrays,
    min_by,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tickloom.drift.distances import fill_missing_features, null_to_false
from tickloom.drift.periods import BASELINE, CURRENT, unpivot_features, in_period
from tickloom.functions.numbers import floor_div, null_to_zero
from tickloom.functions.times import HOUR, slot_start
from tickloom.operators.distributions import cumulative_counts

BINS = 10
# PSI threshold above which a feature has drifted, and the proportion substituted for empty bins.
MAX_PSI = 0.2
EMPTY_BIN_SHARE = 0.0001

BASELINE_PROFILES_SCHEMA = (
    "feature string, edges array<double>, baseline_counts array<bigint>"
)


@dataclass(frozen=True)
class BaselineProfile:
    """The baseline bin edges and counts needed to compute a feature's PSI."""

    feature: str
    edges: list[float]
    baseline_counts: list[int]


def decile_profiles(both: DataFrame) -> DataFrame:
    """Compute exact decile `edges` and per-period sample sizes and bin counts for each feature with values."""
    periods = {period: in_period(period) for period in (BASELINE, CURRENT)}
    counts = cumulative_counts(
        unpivot_features(both, "is_baseline"), ["feature"], **periods
    )
    # Edge k is below a value if and only if at least k/10 of the baseline values are below that value.
    count_below = col("baseline_through") - col(BASELINE)
    deciles_below = floor_div(BINS * count_below, greatest("baseline_total", lit(1)))
    bins = counts.groupBy(
        "feature", least(deciles_below + 1, lit(BINS)).alias("bin")
    ).agg(
        *[F.sum(period).alias(period) for period in periods],
        F.max(when(col(BASELINE) > 0, col("value"))).alias("top"),
    )
    features = bins.groupBy("feature").agg(
        collect_list(struct("bin", "top", *periods)).alias("bins"),
        *[F.sum(period).alias(f"{period}_n") for period in periods],
    )

    def get_upper_edge(bin_id: Column) -> Column:
        return array_max(F.filter("bins", lambda entry: entry["bin"] <= bin_id)["top"])

    def get_bin_counts(period: str) -> Column:
        count_by_bin = map_from_arrays("bins.bin", f"bins.{period}")
        return transform(
            sequence(lit(1), lit(BINS)),
            lambda bin_id: null_to_zero(count_by_bin[bin_id]),
        )

    edges = transform(sequence(lit(1), lit(BINS - 1)), get_upper_edge)
    return features.withColumns(
        {
            "edges": edges,
            **{f"{period}_counts": get_bin_counts(period) for period in periods},
        }
    )


def population_stability_index(
    baseline_counts: Column, current_counts: Column
) -> Column:
    """Compute the PSI between two arrays of bin counts, returning null if either sums to zero."""

    def normalize(counts: Column) -> Column:
        total = aggregate(counts, lit(0.0), lambda acc, count: acc + count)
        return transform(
            counts,
            lambda count: when(count > 0, count / total).when(
                total > 0, EMPTY_BIN_SHARE
            ),
        )

    terms = zip_with(
        normalize(baseline_counts),
        normalize(current_counts),
        lambda b, c: (c - b) * log(c / b),
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def stability_indexes(both: DataFrame) -> DataFrame:
    """Compute the PSI and a drift flag for each model feature, and flag the feature with the highest PSI."""
    psi = population_stability_index(col("baseline_counts"), col("current_counts"))
    features = fill_missing_features(decile_profiles(both)).select(
        "feature", "baseline_n", "current_n", psi.alias("psi")
    )
    max_psi_feature = min_by(
        "feature", when(isnotnull("psi"), struct(-col("psi"), "feature"))
    )
    summary = features.agg(
        collect_list(struct("*")).alias("features"),
        max_psi_feature.alias("worst_feature"),
    )
    flags = {
        "drifted": null_to_false(col("psi") > MAX_PSI),
        "worst": equal_null("feature", "worst_feature"),
    }
    return (
        summary.select(inline("features"), "worst_feature")
        .withColumns(flags)
        .drop("worst_feature")
    )


def bin_shares(both: DataFrame) -> DataFrame:
    """Return each bin's edges and per-period count and proportion, for model features with baseline values."""
    profiles = decile_profiles(both).filter(col("baseline_n") > 0)
    index = col("bin") - 1
    baseline_count = get("baseline_counts", index)
    current_count = get("current_counts", index)
    return profiles.withColumn("bin", explode(sequence(lit(1), lit(BINS)))).select(
        "feature",
        "bin",
        get("edges", index - 1).alias("lower_edge"),
        get("edges", index).alias("upper_edge"),
        baseline_count.alias("baseline_count"),
        current_count.alias("current_count"),
        try_divide(baseline_count, "baseline_n").alias("baseline_share"),
        try_divide(current_count, "current_n").alias("current_share"),
    )


def hourly_psi(df: DataFrame, profiles: list[BaselineProfile]) -> DataFrame:
    """Compute hourly PSI against a fixed baseline for each profiled feature. Supports streaming DataFrames."""
    by_feature = {profile.feature: profile for profile in profiles}
    profile_map = from_json(
        lit(json.dumps(by_feature, default=asdict)),
        f"map<string, struct<{BASELINE_PROFILES_SCHEMA}>>",
    )
    profile = profile_map[col("feature")]
    edges_below = sum(
        (profile["edges"][index] < col("value")).cast("int")
        for index in range(BINS - 1)
    )
    values = unpivot_features(
        df.withColumn("hour_start", slot_start("computed_at", HOUR)), "hour_start"
    )
    values = values.filter(col("feature").isin(list(by_feature))).withColumn(
        "bin", edges_below
    )
    hourly_counts = values.groupBy("hour_start", "feature").agg(
        F.count("*").alias("current_n"),
        array(*[count_if(col("bin") == index) for index in range(BINS)]).alias(
            "current_counts"
        ),
    )
    psi = population_stability_index(profile["baseline_counts"], col("current_counts"))
    scored = hourly_counts.select(
        "hour_start", "feature", "current_n", psi.alias("psi")
    )
    return scored.withColumn("alert", col("psi") > MAX_PSI)
