"""Approximate the Kolmogorov-Smirnov (KS) statistic without sorting the values.

Values are binned by baseline quantile, and the CDFs are compared at the bin edges. Each quantile
value gets its own bin, which keeps the error below the baseline fraction of a single bin even
when there are many ties.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    transform,
)

from tickloom.drift.periods import Periods, unpivot_features
from tickloom.functions.numbers import null_to_zero
from tickloom.functions.times import HOUR, slot_start
from tickloom.operators.ranges import with_bucket
from tickloom.schemas import MODEL_FEATURES
from tickloom.session import coalesce_to_cores


def hourly_ks_estimates(
    history: DataFrame, periods: Periods, tolerance: float = 0.01
) -> DataFrame:
    """Estimate the KS statistic against the baseline for each later hour and model feature, within `tolerance`."""
    num_intervals = math.ceil(2 / tolerance)
    baseline = periods.baseline(history)
    probabilities = [i / num_intervals for i in range(1, num_intervals)]
    quantiles = coalesce_to_cores(baseline).approxQuantile(
        MODEL_FEATURES, probabilities, tolerance / 10
    )

    # Aggregate the baseline together with the hourly groups; a null `hour_start` identifies it.
    post_baseline = periods.since_baseline(history).withColumn(
        "hour_start", slot_start(periods.time, HOUR)
    )
    frequencies = _bin_frequencies(
        post_baseline.unionByName(baseline, allowMissingColumns=True), quantiles
    )
    cdfs = _baseline_cdfs(
        frequencies.filter(isnull("hour_start")), cells=2 * num_intervals
    )

    bin_id = col("cell")
    cdf_diff = greatest(
        F.abs(col("below") - get("curve", bin_id)),
        F.abs(col("through") - get("curve", bin_id + 1)),
    )
    hourly_bins = frequencies.filter(isnotnull("hour_start")).join(cdfs, "feature")
    return hourly_bins.groupBy("hour_start", "feature", "baseline_n").agg(
        F.sum("count").alias("current_n"), F.max(cdf_diff).alias("statistic")
    )


def _bin_frequencies(df: DataFrame, quantiles: list[list[float]]) -> DataFrame:
    """Count values per hour, feature and non-empty bin, with the exclusive (`below`) and inclusive (`through`) CDF."""
    binned = df.select("hour_start", *MODEL_FEATURES)
    for name, edges in zip(MODEL_FEATURES, quantiles):
        binned = with_bucket(
            binned,
            name,
            col(name),
            [*edges, *(math.nextafter(edge, math.inf) for edge in edges)],
        )
    bin_id = col("value").cast("int").alias("cell")
    counts = (
        unpivot_features(binned, "hour_start")
        .groupBy("hour_start", "feature", bin_id)
        .count()
    )

    bin_window = Window.partitionBy("hour_start", "feature").orderBy("cell")
    total = F.sum("count").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_count = F.sum("count").over(bin_window)
    return counts.withColumns(
        {
            "below": (running_count - col("count")) / total,
            "through": running_count / total,
        }
    )


def _baseline_cdfs(baseline_frequencies: DataFrame, cells: int) -> DataFrame:
    """Return each feature's `baseline_n` and `curve`, the baseline fraction below each bin, including empty bins."""

    def fraction_below(bin_id: Column) -> Column:
        return null_to_zero(
            array_max(F.filter("steps", lambda step: step["cell"] < bin_id)["through"])
        )

    features = baseline_frequencies.groupBy("feature").agg(
        collect_list(struct("cell", "through")).alias("steps"),
        F.sum("count").alias("baseline_n"),
    )
    cdf = transform(sequence(lit(0), lit(cells)), fraction_below)
    return features.select("feature", "baseline_n", cdf.alias("curve"))
