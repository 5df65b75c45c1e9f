"""Operations dashboard metrics: live signals, recent history and feature distributions."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from tickloom.functions.numbers import null_to_zero, truncate
from tickloom.monitoring.latency import sla_status
from tickloom.operators.picks import last_per_key, top_per_key
from tickloom.operators.timespan import between, get_latest_timestamp
from tickloom.session import broadcast_if_small
from tickloom.store.offline import ROW_ORDER, get_latest_features
from tickloom.store.online import get_unexpired_entries

# Exclusive lower thresholds for a strong signal and for the tiers of absolute momentum.
# The displayed momentum score is absolute momentum times the factor, up to the cap.
STRONG_CONFIDENCE = 0.65
AGGRESSIVE_MOMENTUM = 0.003
MODERATE_MOMENTUM = 0.001
MOMENTUM_SCORE_FACTOR = 20000
MOMENTUM_SCORE_CAP = 99
# Radar chart scaling: momentum and volatility factors, the full-scale trade count and the fallback price.
RADAR_MOMENTUM_FACTOR = 500
RADAR_VOLATILITY_FACTOR = 100
RADAR_FULL_TRADE_COUNT = 5000
RADAR_DEFAULT_PRICE = 100
# Lookback windows for the histograms.
HORIZONS = {
    "1H": timedelta(hours=1),
    "24H": timedelta(hours=24),
    "7D": timedelta(days=7),
}

# The log has no unique key, so sort by every displayed column for deterministic results.
_LOG_ORDER = ("logged_at", "confidence", "latency_ms", "prediction")
_TRADE_COUNT_SECONDS = 300


def signal_strength(confidence: Column) -> Column:
    """Classify confidence as 'STRONG' or 'MODERATE', preserving nulls."""
    return when(confidence > STRONG_CONFIDENCE, "STRONG").when(
        confidence <= STRONG_CONFIDENCE, "MODERATE"
    )


def build_snapshot(
    symbols: DataFrame,
    entries: DataFrame,
    log_df: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Return the live price, momentum tier, trade rate and latest served signal for each listed symbol."""
    latest_df = last_per_key(
        log_df.select("symbol", *_LOG_ORDER), ["symbol"], _LOG_ORDER
    )
    momentum = F.abs(null_to_zero("momentum_1m"))
    tier = when(momentum > AGGRESSIVE_MOMENTUM, "AGGRESSIVE").when(
        momentum > MODERATE_MOMENTUM, "MODERATE"
    )
    score = least(truncate(momentum * MOMENTUM_SCORE_FACTOR), lit(MOMENTUM_SCORE_CAP))
    snapshot_df = symbols.join(
        get_unexpired_entries(entries, now), "symbol", "left"
    ).join(latest_df, "symbol", "left")
    return snapshot_df.select(
        "symbol",
        null_to_zero("current_price").alias("price"),
        null_to_zero("vwap_10m").alias("vwap_10m"),
        tier.otherwise("NEUTRAL").alias("momentum_tier"),
        score.cast("int").alias("momentum_score"),
        F.round(null_to_zero("trade_count_5m") / _TRADE_COUNT_SECONDS, 1).alias(
            "trades_per_second"
        ),
        "prediction",
        "confidence",
        "latency_ms",
        signal_strength(col("confidence")).alias("signal"),
        sla_status(col("latency_ms")).alias("sla"),
    )


def get_recent_predictions(
    log_df: DataFrame, max_rows: int = 60, max_signals: int = 40
) -> DataFrame:
    """Return each symbol's last `max_rows` log rows, newest first, with signals for the latest `max_signals`."""
    recent_df = top_per_key(
        log_df.select("symbol", *_LOG_ORDER), ["symbol"], _LOG_ORDER, max_rows
    )
    show_signal = col("position") <= max_signals
    return recent_df.select(
        "symbol",
        "position",
        "logged_at",
        "latency_ms",
        sla_status(col("latency_ms")).alias("sla"),
        when(show_signal, col("prediction")).alias("prediction"),
        when(show_signal, col("confidence")).alias("confidence"),
        when(show_signal, signal_strength(col("confidence"))).alias("signal"),
    )


def price_trend(history: DataFrame, max_prices: int = 120, span: int = 6) -> DataFrame:
    """Return each symbol's last `max_prices` positive prices, oldest first, with their exponential moving average."""
    prices = history.select(
        "symbol", *ROW_ORDER, col("current_price").alias("price")
    ).filter(col("price") > 0)
    oldest_first = Window.partitionBy("symbol").orderBy(*ROW_ORDER)
    decay = (span - 1) / (span + 1)
    running_prices = collect_list("price").over(oldest_first)
    position = row_number().over(oldest_first)
    weighted_sum = aggregate(
        running_prices, lit(0.0), lambda acc, price: acc * decay + price
    )
    total_weight = (1 - F.pow(lit(decay), position)) / (1 - decay)
    return top_per_key(prices, ["symbol"], ROW_ORDER, max_prices).select(
        "symbol",
        position.alias("position"),
        "computed_at",
        "price",
        (weighted_sum / total_weight).alias("ema"),
    )


def radar_scores(history: DataFrame) -> DataFrame:
    """Normalise each symbol's latest features to radar chart scores capped at 1."""
    base_price = when(col("current_price") > 1, col("current_price")).otherwise(
        RADAR_DEFAULT_PRICE
    )
    scores = {
        "momentum_score": F.abs("momentum_1m") * RADAR_MOMENTUM_FACTOR,
        "vwap_score": F.abs("vwap_10m") / base_price,
        "avg_price_score": F.abs("avg_price_5m") / base_price,
        "volatility_score": col("volatility_10m") * RADAR_VOLATILITY_FACTOR,
        "trade_count_score": col("trade_count_5m") / RADAR_FULL_TRADE_COUNT,
    }
    capped_scores = [
        least(null_to_zero(score), lit(1.0)).alias(name)
        for name, score in scores.items()
    ]
    return get_latest_features(history).select("symbol", "computed_at", *capped_scores)


def value_histograms(
    history: DataFrame,
    feature: str = "vwap_10m",
    bins: int = 14,
    horizons: Mapping[str, timedelta] = HORIZONS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute an equal-width histogram of `feature` per symbol and horizon.

    If all values are equal, they fall in the middle bin of a range of width 1. `modal` flags the most frequent bin.
    """
    as_of = as_of or get_latest_timestamp(history, "computed_at")
    recent_df = between(
        history, "computed_at", as_of - max(horizons.values()), as_of
    ).filter(isnotnull(feature))
    row_horizons = array(
        *[
            when(col("computed_at") >= as_of - span, name)
            for name, span in horizons.items()
        ]
    )
    values = recent_df.select(
        "symbol",
        col(feature).cast("double").alias("value"),
        explode(row_horizons).alias("horizon"),
    )
    values = values.filter(isnotnull("horizon"))

    group_keys = ["symbol", "horizon"]
    low, high = col("low"), col("high")
    bounds = values.groupBy(*group_keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    scaled_value = when(low < high, (col("value") - low) / (high - low)).otherwise(0.5)
    bin_index = least(floor(bins * scaled_value), lit(bins - 1))
    binned_df = values.join(broadcast_if_small(bounds), group_keys).withColumn(
        "index", bin_index
    )
    counts = array(*[count_if(col("index") == index) for index in range(bins)])
    histograms = binned_df.groupBy(*group_keys, low, high).agg(counts.alias("counts"))

    padding = when(low < high, 0.0).otherwise(0.5)
    range_start = low - padding
    range_width = (high + padding) - (low - padding)
    bin_number = col("index") + 1
    return histograms.select(
        "*", posexplode("counts").alias("index", "value_count")
    ).select(
        *group_keys,
        bin_number.alias("bin"),
        (range_start + col("index") * range_width / bins).alias("lower_edge"),
        (range_start + bin_number * range_width / bins).alias("upper_edge"),
        "value_count",
        (bin_number == array_position("counts", array_max("counts"))).alias("modal"),
    )
