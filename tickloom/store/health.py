"""Feature store health metrics: freshness, online/offline consistency and request hit rates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    format_number,
    format_string,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    printf,
    rint,
    struct,
    try_divide,
    when,
)

from tickloom.defaults import ONLINE_TTL
from tickloom.functions.numbers import truncate
from tickloom.functions.times import HOUR, micros_between, seconds_between, slot_start
from tickloom.operators.timespan import get_latest_timestamp
from tickloom.schemas import FEATURES
from tickloom.store.offline import get_latest_features
from tickloom.store.online import get_unexpired_entries, cast_features_to_numeric
from tickloom.store.requests import with_listed_symbol
from tickloom.store.retrieval import join_features_as_of
from tickloom.store.view import TICK_VIEW, Feature

# Feature age should stay below the target; at or above the limit, features are unhealthy.
FRESHNESS_TARGET = timedelta(seconds=2)
STALENESS_LIMIT = timedelta(seconds=30)
# Lower bounds on the reported sync latency and message age, in milliseconds.
MIN_SYNC_LATENCY_MS = 12
MIN_MESSAGE_AGE_MS = 10

_OUTCOMES = ("rejected", "fresh", "stale", "offline_only", "missing")


def compute_freshness(
    history: DataFrame, listed_symbols: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Compute the age of each listed symbol's latest features at `now` (default: the latest `computed_at` overall)."""
    now = lit(now or get_latest_timestamp(history, "computed_at"))
    last_computed = history.groupBy("symbol").agg(
        F.max("computed_at").alias("last_computed_at")
    )
    age = seconds_between("last_computed_at", now)
    age_ms = micros_between("last_computed_at", now) / 1000
    has_age = age.isNotNull()
    return listed_symbols.join(last_computed, "symbol", "left").select(
        "symbol",
        "last_computed_at",
        age.alias("age_seconds"),
        _is_below_limit(age, FRESHNESS_TARGET).alias("meets_target"),
        _is_below_limit(age, STALENESS_LIMIT).alias("ok"),
        when(has_age, greatest(floor(age_ms), lit(MIN_SYNC_LATENCY_MS))).alias(
            "sync_latency_ms"
        ),
        when(
            has_age, greatest(rint(age_ms).cast("bigint"), lit(MIN_MESSAGE_AGE_MS))
        ).alias("message_age_ms"),
    )


def compute_catalog_status(
    listed_symbols: DataFrame, entries: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the current value, display string and health status for each listed symbol and catalog feature."""
    feature_structs = [
        struct(
            lit(feature.name).alias("feature"),
            lit(feature.dtype).alias("dtype"),
            lit(feature.storage).alias("storage"),
            col(feature.name).alias("value"),
            _format_feature_value(feature).alias("display"),
        )
        for feature in TICK_VIEW.features
    ]
    symbol_entries = listed_symbols.join(
        get_unexpired_entries(entries, now), "symbol", "left"
    )
    age = when(isnotnull("value"), col("age_seconds"))
    return symbol_entries.select(
        "symbol", "age_seconds", inline(array(*feature_structs))
    ).select(
        "symbol",
        "feature",
        "dtype",
        "storage",
        "value",
        age.alias("age_seconds"),
        _is_below_limit(age, STALENESS_LIMIT).alias("ok"),
        "display",
    )


def compare_online_offline(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the online value with the latest offline row's value for each symbol and feature."""

    def nest_features(df: DataFrame, name: str) -> DataFrame:
        return df.select("symbol", struct("computed_at", *FEATURES).alias(name))

    joined = nest_features(cast_features_to_numeric(entries), "online").join(
        nest_features(get_latest_features(history), "offline"), "symbol", "full"
    )
    value_pairs = [
        struct(
            lit(name).alias("feature"),
            col("online")[name].alias("online_value"),
            col("offline")[name].cast("double").alias("offline_value"),
        )
        for name in FEATURES
    ]
    online = col("online_value")
    offline = col("offline_value")
    status = (
        when(online.isNull() & offline.isNull(), "both_missing")
        .when(online.isNull(), "online_missing")
        .when(offline.isNull(), "offline_missing")
        .when(online == offline, "equal")
        .otherwise("different")
    )
    return joined.select("*", inline(array(*value_pairs))).select(
        "symbol",
        "feature",
        online,
        offline,
        (online - offline).alias("difference"),
        status.alias("status"),
        seconds_between("offline.computed_at", "online.computed_at").alias(
            "lag_seconds"
        ),
    )


def compute_hit_rates(
    requests: DataFrame, listed_symbols: DataFrame, history: DataFrame
) -> DataFrame:
    """Count requests by feature freshness and compute the online hit rate, per hour and endpoint.

    `offline_only` requests would be served zeros, although training would see features for them.
    """
    resolved = with_listed_symbol(requests, listed_symbols).select(
        "request_id", "requested_at", "endpoint", "listed_symbol"
    )
    joined = join_features_as_of(
        resolved,
        history,
        col("listed_symbol"),
        "requested_at",
        TICK_VIEW.ttl,
        columns=(),
    )
    age = seconds_between("computed_at", "requested_at")
    outcome = (
        when(isnull("listed_symbol"), "rejected")
        .when(age < FRESHNESS_TARGET.total_seconds(), "fresh")
        .when(age <= ONLINE_TTL.total_seconds(), "stale")
        .when(age.isNotNull(), "offline_only")
        .otherwise("missing")
    )
    counts = joined.groupBy(
        slot_start("requested_at", HOUR).alias("hour_start"), "endpoint"
    ).agg(
        count("*").alias("requests"),
        *[count_if(outcome == name).alias(name) for name in _OUTCOMES],
    )
    hit_count = col("fresh") + col("stale")
    accepted_count = col("requests") - col("rejected")
    return counts.withColumn("hit_rate", try_divide(hit_count, accepted_count))


def format_age(seconds: Column) -> Column:
    """Format an age for display, such as `1.25s`, using fewer decimal places for larger values."""
    precision = (
        when(seconds < 5, 2)
        .when(seconds < STALENESS_LIMIT.total_seconds(), 1)
        .when(seconds.isNotNull(), 0)
    )
    return printf(concat(lit("%."), precision.cast("string"), lit("fs")), seconds)


def _is_below_limit(seconds: Column, limit: timedelta) -> Column:
    return coalesce(seconds < limit.total_seconds(), lit(False))


def _format_feature_value(feature: Feature) -> Column:
    value = col(feature.name)
    if feature.dtype == "INT64":
        return format_number(truncate(value), 0)
    formatted = when(F.abs(value) >= 1000, format_number(value, 2))
    formatted = formatted.when(value.isNotNull(), format_string("%.6f", value))
    return concat(lit("$"), formatted) if feature.is_price else formatted
