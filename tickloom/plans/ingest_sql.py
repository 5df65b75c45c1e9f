"""DuckDB SQL reference implementations of the `ingest` queries."""

from tickloom.plans.shared_sql import (
    FIRST_ARRIVAL_FILTER,
    IS_LATE,
    PARSED_MESSAGES,
    TRADES,
    format_columns,
    number,
    seconds_between_sql,
)

_NUMERIC_COLUMNS = "price, volume, bid, ask"

_PARSED_RECORDS = f"""
    WITH objects AS (
        SELECT record_id, ingest_ts, CASE WHEN json_valid(payload) THEN payload::JSON END AS body, deliveries
        FROM (SELECT record_id, ingest_ts, payload, count(*) AS deliveries FROM tick_events GROUP BY ALL)
    ), members AS (
        SELECT *, body->>'event_id' AS event_id, body->>'symbol' AS symbol,
            {format_columns("body->>'{0}' AS {0}_text", _NUMERIC_COLUMNS)}, try_cast(body->>'timestamp' AS TIMESTAMPTZ) AS event_ts
        FROM objects
    ), numbers AS (
        SELECT *, {format_columns(number("{0}_text") + " AS {0}", _NUMERIC_COLUMNS)} FROM members
    )
    SELECT *, json_type(body) IS DISTINCT FROM 'OBJECT'
        OR list_bool_or([{format_columns("{0}_text IS NOT NULL AND {0} IS NULL", _NUMERIC_COLUMNS)}]) AS is_malformed
    FROM numbers"""

PUBLISHED_TICKS = f"""
    SELECT msg_id, 'B-' || symbol || '-' || trade_number AS event_id, symbol, price, volume,
        round(price * 0.99995 + 1e-9, 4) AS bid, round(price * 1.00005 + 1e-9, 4) AS ask, event_ts
    FROM ({TRADES})"""

REJECTED_MESSAGES = f"SELECT msg_id, received_at, reason, payload FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL"

FEED_COUNTERS = f"""
    SELECT symbol, count(*) AS sent, last(price ORDER BY received_at, msg_id) AS last_price,
        max(received_at) AS last_received_at
    FROM ({TRADES}) GROUP BY symbol"""

ARCHIVED_TICKS = f"""
    SELECT record_id, coalesce(event_id, '') AS event_id, coalesce(symbol, 'UNKNOWN') AS symbol,
        coalesce(price, 0) AS price, trunc(coalesce(volume, 0))::BIGINT AS volume, coalesce(bid, 0) AS bid,
        coalesce(ask, 0) AS ask, coalesce(r.event_ts, ingest_ts) AS event_ts, ingest_ts,
        r.event_ts IS NULL AS time_defaulted
    FROM ({_PARSED_RECORDS}) r WHERE NOT is_malformed"""

DECODE_AUDIT = f"""
    SELECT date_trunc('hour', ingest_ts) AS hour_start, sum(deliveries)::BIGINT AS deliveries, count(*) AS records,
        count(*) FILTER (is_malformed) AS malformed, count(*) FILTER (NOT is_malformed) AS decoded,
        {format_columns("count(*) FILTER (NOT is_malformed AND {0} IS NULL) AS no_{0}", "event_id, symbol, price, volume")},
        count(*) FILTER (NOT is_malformed AND (bid IS NULL OR ask IS NULL)) AS no_quote,
        count(*) FILTER (NOT is_malformed AND event_ts IS NULL) AS bad_timestamp
    FROM ({_PARSED_RECORDS}) GROUP BY 1"""

DEDUPLICATED_TICKS = f"""
    SELECT tick_id, event_id, symbol, price, volume, event_ts, ingest_ts FROM raw_ticks
    WHERE NOT {IS_LATE} {FIRST_ARRIVAL_FILTER}"""

LATEST_TRADES = """
    SELECT symbol, count(*) OVER (PARTITION BY symbol) AS ticks, event_id, price, bid, ask, event_ts FROM raw_ticks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, ingest_ts DESC, tick_id DESC) = 1"""

LATENESS = f"""
    WITH arrivals AS (
        SELECT symbol, {seconds_between_sql("event_ts", "ingest_ts")} AS delay,
            {seconds_between_sql("event_ts", "max(event_ts) OVER earlier")} AS behind
        FROM raw_ticks
        WINDOW earlier AS (
            PARTITION BY symbol ORDER BY ingest_ts, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    SELECT symbol, count(*) AS ticks, count(*) FILTER (behind > 0) AS out_of_order,
        count(*) FILTER (delay > 600) AS too_late, count(*) FILTER (delay < 0) AS early,
        max(delay) AS max_delay_seconds, coalesce(max(behind) FILTER (behind > 0), 0) AS max_behind_seconds
    FROM arrivals GROUP BY symbol"""

THROUGHPUT = """
    SELECT *, ticks / 300 AS ticks_per_second,
        (sum(ticks) OVER (PARTITION BY symbol ORDER BY slot_start))::BIGINT AS processed
    FROM (
        SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ingest_ts) AS slot_start, count(*) AS ticks
        FROM raw_ticks GROUP BY ALL
    )"""

BACKLOG = """
    WITH waits AS (
        SELECT least(event_ts, ingest_ts) AS since, ingest_ts AS until FROM raw_ticks
    ), probes AS (
        SELECT date_trunc('minute', probe) AS slot_start, probe FROM (
            SELECT unnest([since, until]) AS probe FROM waits
            UNION
            SELECT unnest(generate_series(date_trunc('minute', min(since)), max(until), INTERVAL 1 MINUTE)) FROM waits
        )
    ), levels AS (
        SELECT slot_start, probe, count(*) FILTER (probe < until) AS waiting,
            count(*) FILTER (probe = until) AS arriving
        FROM probes LEFT JOIN waits ON probe BETWEEN since AND until GROUP BY ALL
    )
    SELECT slot_start, sum(arriving)::BIGINT AS ingested, max(waiting) AS peak_backlog,
        arg_max(waiting, probe) AS closing_backlog, max(waiting) < 1000 AS meets_target
    FROM levels GROUP BY slot_start"""
