"""Validation of API request symbols against the listed symbols."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    isnotnull,
    isnull,
    lit,
    sort_array,
    upper,
    when,
)

PREDICT_ENDPOINT = "predict"
LOOKUP_ENDPOINT = "features"
REJECTED_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, symbol string, reason string, error string"


def filter_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests for the given endpoint."""
    return requests.filter(col("endpoint") == endpoint)


def with_listed_symbol(requests: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Add `listed_symbol`: the request's symbol uppercased but not trimmed, or null if it is not listed."""
    symbol_lookup = listed_symbols.select(col("symbol").alias("listed_symbol"))
    return requests.join(symbol_lookup, upper("symbol") == col("listed_symbol"), "left")


def get_accepted_requests(requests: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Return the requests for listed symbols, with each symbol normalized to its listed form."""
    accepted = with_listed_symbol(requests, listed_symbols).filter(
        isnotnull("listed_symbol")
    )
    return accepted.select(
        "request_id", "requested_at", col("listed_symbol").alias("symbol")
    )


def get_rejected_requests(requests: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Return invalid requests with their raw symbol, the rejection reason and an error listing the valid symbols."""
    rejected = with_listed_symbol(requests, listed_symbols).filter(
        isnull("listed_symbol")
    )
    reason = when(isnull("symbol"), "missing_symbol").otherwise("unlisted_symbol")
    valid_symbols = listed_symbols.agg(
        array_join(sort_array(collect_set("symbol")), ", ")
    ).scalar()
    error = concat(lit("symbol must be one of: "), valid_symbols)
    return rejected.select(
        "request_id",
        "requested_at",
        "symbol",
        reason.alias("reason"),
        error.alias("error"),
    )
