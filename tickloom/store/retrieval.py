"""Feature retrieval for requests: online lookups and point-in-time joins."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, upper, when

from tickloom.defaults import ONLINE_TTL
from tickloom.functions.numbers import null_to_zero
from tickloom.operators.asof import join_as_of
from tickloom.schemas import FEATURES
from tickloom.store.online import OnlineStore, get_unexpired_entries
from tickloom.store.requests import with_listed_symbol
from tickloom.store.view import TICK_VIEW


def join_features_as_of(
    df: DataFrame,
    history: DataFrame,
    symbol: Column,
    time_col: str,
    max_age: timedelta,
    columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add `computed_at` and `columns` from the symbol's latest feature row as of `time_col`, at most `max_age` old."""
    return join_as_of(
        df,
        history.select("symbol", "row_id", "computed_at", *columns),
        probe_key=symbol,
        probe_time=time_col,
        key="symbol",
        time="computed_at",
        tiebreak="row_id",
        max_age=max_age,
    )


def get_point_in_time_features(
    requests: DataFrame, history: DataFrame, ttl: timedelta = TICK_VIEW.ttl
) -> DataFrame:
    """Join each request to its point-in-time features for training. Features are null if no row matches."""
    request_keys = requests.select("request_id", "requested_at", "symbol")
    return join_features_as_of(
        request_keys, history, upper("symbol"), "requested_at", ttl
    ).drop("symbol")


def get_served_features(
    accepted_requests: DataFrame, history: DataFrame, ttl: timedelta = ONLINE_TTL
) -> DataFrame:
    """Join accepted requests to the features the online store held at request time. Missing values become 0."""
    enriched = join_features_as_of(
        accepted_requests, history, col("symbol"), "requested_at", ttl
    )
    return enriched.withColumns({name: null_to_zero(name) for name in FEATURES})


def lookup_online_features(
    requests: DataFrame,
    listed_symbols: DataFrame,
    entries: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Serve requests from the online `entries`, returning status 400 for an unlisted symbol and zeros on a miss."""
    resolved = with_listed_symbol(requests, listed_symbols).select(
        "request_id", col("listed_symbol").alias("symbol")
    )
    is_valid = isnotnull("symbol")
    return resolved.join(get_unexpired_entries(entries, now), "symbol", "left").select(
        "request_id",
        when(is_valid, HTTPStatus.OK.value)
        .otherwise(HTTPStatus.BAD_REQUEST.value)
        .alias("status"),
        "symbol",
        when(is_valid, isnotnull("age_seconds")).alias("found"),
        "age_seconds",
        *[when(is_valid, null_to_zero(name)).alias(name) for name in FEATURES],
    )


def lookup_symbol_features(
    store: OnlineStore, symbol: str, now: datetime | None = None
) -> dict:
    """Return a symbol's features by name, with `found` and `age_seconds`. A missing or expired entry gives zeros."""
    entry = store.live(now).filter(col("symbol") == symbol.upper()).first()
    fields = entry.asDict() if entry else {}
    features = {name: fields.get(name) or 0.0 for name in FEATURES}
    return {
        "symbol": symbol.upper(),
        "found": bool(fields),
        "age_seconds": fields.get("age_seconds"),
        **features,
    }
