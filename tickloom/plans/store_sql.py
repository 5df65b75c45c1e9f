"""DuckDB SQL equivalents of the queries in `store`."""

from tickloom.plans.shared_sql import (
    ACCEPTED_REQUESTS,
    FEATURES,
    DEDUPLICATED_HISTORY,
    LATEST_FEATURES,
    LIVE_ENTRIES,
    ONLINE_ENTRIES,
    format_columns,
    features_as_of_sql,
    seconds_between_sql,
)

_CHECKED_CALLS = """
    SELECT request_id, requested_at, endpoint, l.symbol
    FROM api_requests r LEFT JOIN listed_symbols l ON upper(r.symbol) = l.symbol"""

STORE_AFTER_PUSH = f"""
    WITH candidates AS (
        SELECT symbol, 'kept' AS origin, {FEATURES}, computed_at, NULL AS row_id FROM ({ONLINE_ENTRIES})
        UNION ALL
        SELECT symbol, 'pushed', {FEATURES}, computed_at, row_id FROM feature_history
    )
    SELECT * EXCLUDE (row_id), count(row_id) OVER (PARTITION BY symbol) AS offline_rows FROM candidates
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY computed_at DESC, row_id DESC NULLS LAST) = 1"""

MATERIALIZED_ENTRIES = f"""
    SELECT 'features:' || symbol AS store_key, symbol, {FEATURES}, computed_at,
        computed_at + INTERVAL 120 SECOND AS expires_at,
        computed_at + INTERVAL 120 SECOND >= max(computed_at) OVER () AS live
    FROM ({LATEST_FEATURES})"""

EXPORTED_FEATURES = (
    f"SELECT symbol, computed_at, {FEATURES}, copies FROM ({DEDUPLICATED_HISTORY})"
)

LOOKUP_ANSWERS = f"""
    SELECT request_id, if(c.symbol IS NULL, 400, 200) AS status, c.symbol,
        if(c.symbol IS NULL, NULL, e.symbol IS NOT NULL) AS found, age_seconds,
        {format_columns("if(c.symbol IS NULL, NULL, coalesce({0}, 0)) AS {0}")}
    FROM ({_CHECKED_CALLS}) c LEFT JOIN ({LIVE_ENTRIES}) e ON c.symbol = e.symbol WHERE endpoint = 'features'"""

POINT_IN_TIME_FEATURES = f"""
    SELECT * EXCLUDE (symbol)
    FROM ({features_as_of_sql("SELECT request_id, requested_at, upper(symbol) AS symbol FROM api_requests", 300)})"""

ENRICHED_REQUESTS = f"""
    SELECT request_id, symbol, computed_at, {format_columns("coalesce({0}, 0) AS {0}")}
    FROM ({features_as_of_sql(ACCEPTED_REQUESTS, 120)})"""

OUTAGES = f"""
    WITH writes AS (
        SELECT symbol, computed_at + INTERVAL 120 SECOND AS expired_at, max(computed_at) OVER () AS now,
            lead(computed_at) OVER (PARTITION BY symbol ORDER BY computed_at) AS restored_at
        FROM (SELECT DISTINCT symbol, computed_at FROM feature_history)
    )
    SELECT symbol, expired_at, restored_at, {seconds_between_sql("expired_at", "restored_at")} AS outage_seconds
    FROM writes WHERE coalesce(restored_at, now) > expired_at"""

ONLINE_OFFLINE_DIFFERENCES = f"""
    WITH pairs AS (
        SELECT symbol, unnest([{format_columns("'{0}'")}]) AS feature, unnest([{format_columns("e.{0}")}]) AS online_value,
            unnest([{format_columns("h.{0}::DOUBLE")}]) AS offline_value,
            {seconds_between_sql("h.computed_at", "e.computed_at")} AS lag_seconds
        FROM ({ONLINE_ENTRIES}) e FULL JOIN ({LATEST_FEATURES}) h USING (symbol)
    )
    SELECT symbol, feature, online_value, offline_value, online_value - offline_value AS difference,
        CASE WHEN online_value IS NULL AND offline_value IS NULL THEN 'both_missing'
            WHEN online_value IS NULL THEN 'online_missing' WHEN offline_value IS NULL THEN 'offline_missing'
            WHEN online_value = offline_value THEN 'equal' ELSE 'different' END AS status,
        lag_seconds
    FROM pairs"""

FRESHNESS = """
    WITH ages AS (
        SELECT symbol, max(computed_at) AS last_computed_at,
            epoch_us(max(max(computed_at)) OVER ()) - epoch_us(max(computed_at)) AS micros
        FROM feature_history GROUP BY symbol
    )
    SELECT symbol, last_computed_at, micros / 1e6 AS age_seconds, coalesce(micros < 2e6, false) AS meets_target,
        coalesce(micros < 30e6, false) AS ok, if(micros IS NULL, NULL, greatest(micros // 1000, 12)) AS sync_latency_ms,
        if(micros IS NULL, NULL, greatest(round_even(micros / 1000, 0)::BIGINT, 10)) AS message_age_ms
    FROM listed_symbols LEFT JOIN ages USING (symbol)"""

CATALOG_STATUS = f"""
    WITH entries AS (
        SELECT symbol, unnest([{format_columns("'{0}'")}]) AS feature, unnest([{FEATURES}]) AS value, age_seconds AS age
        FROM listed_symbols LEFT JOIN ({LIVE_ENTRIES}) USING (symbol)
    )
    SELECT symbol, feature, if(feature = 'trade_count_5m', 'INT64', 'FLOAT64') AS dtype,
        CASE WHEN feature IN ('momentum_1m', 'current_price') THEN 'online'
            WHEN feature = 'volatility_10m' THEN 'offline' ELSE 'both' END AS storage,
        value, if(value IS NULL, NULL, age) AS age_seconds, value IS NOT NULL AND age < 30 AS ok,
        if(feature IN ('avg_price_5m', 'vwap_10m', 'current_price'), '$', '') || CASE
            WHEN feature = 'trade_count_5m' THEN format('{{:,}}', trunc(value)::BIGINT)
            WHEN abs(value) >= 1000 THEN format('{{:,.2f}}', value) ELSE format('{{:.6f}}', value) END AS display
    FROM entries"""

HIT_RATES = f"""
    WITH calls AS (
        SELECT *, {seconds_between_sql("computed_at", "requested_at")} AS age FROM ({features_as_of_sql(_CHECKED_CALLS, 300)})
    )
    SELECT date_trunc('hour', requested_at) AS hour_start, endpoint, count(*) AS requests,
        count(*) FILTER (symbol IS NULL) AS rejected, count(*) FILTER (age < 2) AS fresh,
        count(*) FILTER (age BETWEEN 2 AND 120) AS stale, count(*) FILTER (age > 120) AS offline_only,
        count(symbol) FILTER (age IS NULL) AS missing,
        count(*) FILTER (age <= 120) / nullif(count(symbol), 0) AS hit_rate
    FROM calls GROUP BY ALL"""
