"""DuckDB SQL equivalents of the queries in `monitoring` that produce exact results."""

from tickloom.plans.drift_sql import FEATURE_VERDICTS_SQL
from tickloom.plans.shared_sql import (
    LATEST_FEATURES,
    LIVE_ENTRIES,
    ONLINE_ENTRIES,
    format_columns,
)

_BUCKETS = """
    unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '+Inf']) AS le,
    unnest([5, 10, 25, 50, 100, 250, 500, 1000, 2500, 'inf'::DOUBLE]) AS bound"""
_CUMULATIVE_BUCKET_COUNT = (
    "coalesce(len(list_filter(latencies, lambda ms: ms <= bound)), 0)"
)

_RANKED_PREDICTION_LOG = """
    SELECT *, (row_number() OVER (
            PARTITION BY symbol
            ORDER BY logged_at DESC, confidence DESC NULLS LAST, latency_ms DESC NULLS LAST, prediction DESC
        ))::INT AS position,
        CASE WHEN confidence > 0.65 THEN 'STRONG' WHEN confidence IS NOT NULL THEN 'MODERATE' END AS signal,
        CASE WHEN latency_ms < 100 THEN 'NOMINAL' WHEN latency_ms IS NOT NULL THEN 'SLA BREACH' END AS sla
    FROM prediction_log"""

METRIC_SERIES = f"""
    SELECT 'predictions_total' AS metric, symbol AS label_1, prediction AS label_2, '' AS label_3,
        count(*)::DOUBLE AS value
    FROM prediction_log GROUP BY symbol, prediction
    UNION ALL SELECT 'latency_seconds_bucket', le, '', '', {_CUMULATIVE_BUCKET_COUNT}
    FROM (SELECT list(latency_ms) AS latencies, {_BUCKETS} FROM prediction_log)
    UNION ALL SELECT 'latency_seconds_count', '', '', '', count(latency_ms) FROM prediction_log
    UNION ALL SELECT 'latency_seconds_sum', '', '', '', coalesce(sum(latency_ms), 0) / 1000 FROM prediction_log
    UNION ALL SELECT 'http_requests_total', method, path, coalesce(status::VARCHAR, ''), count(*)
    FROM access_log GROUP BY method, path, status
    UNION ALL SELECT 'feature_freshness_seconds', symbol, '', '', age_seconds FROM ({LIVE_ENTRIES})"""

HOURLY_REQUESTS = """
    SELECT *, (sum(requests) OVER (PARTITION BY method, path, status ORDER BY hour_start))::BIGINT AS counter
    FROM (
        SELECT date_trunc('hour', logged_at) AS hour_start, method, path, coalesce(status, 0) AS status,
            count(*) AS requests
        FROM access_log GROUP BY 1, 2, 3, 4
    )"""

HOURLY_PREDICTIONS = """
    SELECT date_trunc('hour', logged_at) AS hour_start, symbol, prediction, count(*) AS predictions,
        count(*) FILTER (model_ver = 'fallback-v0') AS fallback_predictions
    FROM prediction_log GROUP BY ALL"""

SLA_BREACH_WINDOWS = """
    SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS slot_start, count(*) AS predictions,
        count(*) FILTER (latency_ms >= 100) AS slow, max(latency_ms) AS max_ms
    FROM prediction_log WHERE latency_ms IS NOT NULL GROUP BY 1 HAVING slow * 100 > predictions"""

LATENCY_HISTOGRAMS = f"""
    SELECT model_ver, le, {_CUMULATIVE_BUCKET_COUNT} AS bucket_count, len(latencies) AS total_count,
        list_sum(latencies) / 1000 AS sum_seconds
    FROM (
        SELECT coalesce(model_ver, 'unknown') AS model_ver, list(latency_ms) AS latencies, {_BUCKETS}
        FROM prediction_log WHERE latency_ms IS NOT NULL GROUP BY 1
    )"""

HOURLY_P99 = """
    SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS predictions,
        quantile_cont(latency_ms, 0.99) AS p99_ms, max(latency_ms) AS max_ms,
        count(*) FILTER (latency_ms >= 100) AS slow, if(p99_ms < 100, 'NOMINAL', 'SLA BREACH') AS sla
    FROM prediction_log WHERE latency_ms IS NOT NULL GROUP BY 1"""

DASHBOARD_SNAPSHOT = f"""
    SELECT symbol, current_price AS price, vwap_10m,
        CASE WHEN abs(momentum_1m) > 0.003 THEN 'AGGRESSIVE' WHEN abs(momentum_1m) > 0.001 THEN 'MODERATE'
            ELSE 'NEUTRAL' END AS momentum_tier,
        least(trunc(abs(momentum_1m) * 20000), 99)::INT AS momentum_score,
        floor(trade_count_5m / 30 + 0.5) / 10 AS trades_per_second, prediction, confidence, latency_ms, signal, sla
    FROM (
        SELECT symbol, {format_columns("coalesce({0}, 0) AS {0}")} FROM listed_symbols LEFT JOIN ({LIVE_ENTRIES}) USING (symbol)
    ) LEFT JOIN (SELECT * FROM ({_RANKED_PREDICTION_LOG}) WHERE position = 1) USING (symbol)"""

RECENT_PREDICTIONS = f"""
    SELECT symbol, position, logged_at, latency_ms, sla,
        {format_columns("if(position <= 40, {0}, NULL) AS {0}", "prediction, confidence, signal")}
    FROM ({_RANKED_PREDICTION_LOG}) WHERE position <= 60"""

PRICE_TRENDS = """
    WITH recent AS (
        SELECT * FROM feature_history WHERE current_price > 0
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY computed_at DESC, row_id DESC) <= 120
    ), kept AS (
        SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY computed_at, row_id))::INT AS position FROM recent
    )
    SELECT i.symbol, i.position, i.computed_at, i.current_price AS price,
        sum(j.current_price * pow(5 / 7, i.position - j.position)) / sum(pow(5 / 7, i.position - j.position)) AS ema
    FROM kept i JOIN kept j ON j.symbol = i.symbol AND j.position <= i.position GROUP BY ALL"""

RADAR_SCORES = f"""
    SELECT symbol, computed_at, least(abs(momentum_1m) * 500, 1) AS momentum_score,
        least(abs(vwap_10m) / base, 1) AS vwap_score, least(abs(avg_price_5m) / base, 1) AS avg_price_score,
        least(volatility_10m * 100, 1) AS volatility_score, least(trade_count_5m / 5000, 1) AS trade_count_score
    FROM (
        SELECT symbol, computed_at, if(current_price > 1, current_price, 100) AS base, {format_columns("coalesce({0}, 0) AS {0}")}
        FROM ({LATEST_FEATURES})
    )"""

VALUE_HISTOGRAMS = """
    WITH points AS (
        SELECT symbol, horizon, vwap_10m AS v, min(v) OVER chart AS lo, max(v) OVER chart AS hi
        FROM (SELECT *, unnest(['1H', '24H', '7D']) AS horizon, unnest([1, 24, 168]) AS span FROM feature_history)
        WHERE v IS NOT NULL AND computed_at >= (SELECT max(computed_at) FROM feature_history) - to_hours(span)
        WINDOW chart AS (PARTITION BY symbol, horizon)
    ), charts AS (
        SELECT symbol, horizon, if(lo = hi, lo - 0.5, lo) AS low, if(lo = hi, hi + 0.5, hi) AS high,
            list(if(lo = hi, 8, least(1 + floor(14 * ((v - lo) / (hi - lo))), 14))) AS bins
        FROM points GROUP BY ALL
    ), counted AS (
        SELECT symbol, horizon, bin, low + (bin - 1) * (high - low) / 14 AS lower_edge,
            low + bin * (high - low) / 14 AS upper_edge, len(list_filter(bins, lambda b: b = bin)) AS value_count
        FROM (SELECT *, unnest(range(1, 15))::INT AS bin FROM charts)
    )
    SELECT *, row_number() OVER (PARTITION BY symbol, horizon ORDER BY value_count DESC, bin) = 1 AS modal
    FROM counted"""

COMPONENT_HEALTH = f"""
    WITH probes AS (
        SELECT DISTINCT greatest(event_ts, max(ingest_ts) OVER () - INTERVAL 1 HOUR) AS probe FROM raw_ticks
    ), measured AS (
        SELECT 'feed' AS part, max(waiting)::DOUBLE AS value, 1000::DOUBLE AS target FROM (
            SELECT count(tick_id) AS waiting
            FROM probes LEFT JOIN raw_ticks ON event_ts <= probe AND probe < ingest_ts GROUP BY probe
        )
        UNION ALL
        SELECT 'online_store', max(age_seconds), 2 FROM ({ONLINE_ENTRIES}) SEMI JOIN listed_symbols USING (symbol)
        UNION ALL
        SELECT 'latency', quantile_cont(latency_ms, 0.99), 100
        FROM prediction_log WHERE logged_at >= (SELECT max(logged_at) - INTERVAL 1 HOUR FROM prediction_log)
        UNION ALL
        SELECT 'drift', max(drift_score), 0.5 FROM ({FEATURE_VERDICTS_SQL}) WHERE method <> 'insufficient_data'
    ), parts AS (
        SELECT *, coalesce(value < target, false) AS ok FROM measured
        UNION ALL
        SELECT 'model', max(version), NULL, coalesce(last(len(nodes) > 0 ORDER BY version), false)
        FROM model_versions WHERE model_name = 'price_direction' AND stage = 'Production'
    )
    SELECT *, if(bool_and(ok) OVER (), 'ok', 'degraded') AS status FROM parts"""
