"""Prediction latency reports, measured against the p99 SLA target.

All reports exclude log rows with a null latency.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tickloom.functions.numbers import null_to_zero
from tickloom.functions.times import HOUR, slot_start
from tickloom.model.scoring import UNKNOWN_VERSION
from tickloom.operators.distributions import cumulative_counts, interpolated_quantile
from tickloom.session import coalesce_to_cores

TARGET_MS = 100
# Histogram bucket upper bounds in milliseconds. An additional '+Inf' bucket is unbounded.
BUCKET_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500)
SLOT_ALERTS_SCHEMA = (
    "slot_start timestamp, predictions bigint, slow bigint, max_ms double"
)


def sla_status(latency_ms: Column) -> Column:
    """Return the SLA status label for a latency, or null if the latency is null."""
    return when(latency_ms < TARGET_MS, "NOMINAL").when(
        latency_ms >= TARGET_MS, "SLA BREACH"
    )


def histogram(log: DataFrame, *keys: str) -> DataFrame:
    """Build a cumulative latency histogram per key, with bucket bounds (`le`) in seconds, total count and sum."""
    latency = col("latency_ms")
    bucket_counts = {
        str(bound / 1000): count_if(latency <= bound) for bound in BUCKET_BOUNDS_MS
    }
    bucket_counts["+Inf"] = count("*")
    totals = (
        _drop_null_latencies(log)
        .groupBy(*keys)
        .agg(
            map_from_arrays(
                lit(list(bucket_counts)), array(*bucket_counts.values())
            ).alias("buckets"),
            count("*").alias("total_count"),
            null_to_zero(F.sum(latency) / 1000).alias("sum_seconds"),
        )
    )
    return totals.select(
        *keys,
        explode("buckets").alias("le", "bucket_count"),
        "total_count",
        "sum_seconds"
    )


def histogram_by_version(log: DataFrame) -> DataFrame:
    """Build a latency `histogram` for each model version."""
    return histogram(log.fillna(UNKNOWN_VERSION, ["model_ver"]), "model_ver")


def hourly_p99(log: DataFrame) -> DataFrame:
    """Compute the exact p99 latency, maximum latency and number of predictions that missed the target per hour."""
    latencies = _drop_null_latencies(log).select(
        slot_start("logged_at", HOUR).alias("hour_start"),
        col("latency_ms").alias("value"),
    )
    hourly_stats = (
        cumulative_counts(latencies, ["hour_start"], answers=lit(True))
        .groupBy("hour_start")
        .agg(
            F.sum("answers").alias("predictions"),
            interpolated_quantile("answers", 0.99).alias("p99_ms"),
            F.max("value").alias("max_ms"),
            null_to_zero(F.sum(when(col("value") >= TARGET_MS, col("answers")))).alias(
                "slow"
            ),
        )
    )
    return hourly_stats.withColumn("sla", sla_status(col("p99_ms")))


def symbol_quantiles(log: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p95 and p99 latency per symbol using a mergeable sketch, accurate to `rank_error` in rank."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "latency_ms", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        coalesce_to_cores(_drop_null_latencies(log))
        .groupBy("symbol")
        .agg(
            count("*").alias("predictions"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)]
        )
    )


def find_sla_breaches(
    log: DataFrame, bucket_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return the time buckets where more than 1% of predictions missed the target. Supports streaming input."""
    bucket_stats = (
        _drop_null_latencies(log)
        .groupBy(slot_start("logged_at", bucket_duration).alias("slot_start"))
        .agg(
            count("*").alias("predictions"),
            count_if(col("latency_ms") >= TARGET_MS).alias("slow"),
            F.max("latency_ms").alias("max_ms"),
        )
    )
    return bucket_stats.filter(col("slow") * 100 > col("predictions"))


def _drop_null_latencies(log: DataFrame) -> DataFrame:
    return log.filter(isnotnull("latency_ms"))
