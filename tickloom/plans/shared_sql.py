"""DuckDB SQL fragments shared by the query modules."""

MODEL_FEATURES = "avg_price_5m, momentum_1m, vwap_10m, volatility_10m, trade_count_5m"
FEATURES = f"{MODEL_FEATURES}, current_price"


def format_columns(template: str, columns: str = FEATURES) -> str:
    """Build a select list by substituting each of the comma-separated `columns` for `{0}` in `template`."""
    return ", ".join(template.format(column) for column in columns.split(", "))


def number(string_expr: str) -> str:
    """Build an expression that casts `string_expr` to DOUBLE, or yields null if it is not a finite decimal number."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"try_cast({string_expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({string_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END)"


def seconds_between_sql(start: str, end: str) -> str:
    """Build an expression for the elapsed seconds from `start` to `end`."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def leaf_nodes_sql(input_table: str) -> str:
    """Build a query for the leaf node that each row of `input_table` (id, version and features) reaches in each tree."""
    feature_cases = " ".join(
        f"WHEN '{name}' THEN i.{name}" for name in MODEL_FEATURES.split(", ")
    )
    return f"""
        WITH RECURSIVE nodes AS (
            SELECT version, unnest(nodes, recursive := true) FROM model_versions WHERE model_name = 'price_direction'
        ), walk AS (
            SELECT i.id, n.* FROM {input_table} i JOIN nodes n ON n.version = i.version AND n.node = 0
            UNION ALL
            SELECT w.id, n.* FROM walk w
            JOIN {input_table} i ON i.id = w.id AND i.version = w.version
            JOIN nodes n ON n.version = w.version AND n.tree = w.tree
                AND n.node = if(coalesce(CASE w.feature {feature_cases} END, 0) <= w.threshold, w.left_node, w.right_node)
            WHERE w.feature IS NOT NULL
        )
        SELECT id, version, tree, leaf_value FROM walk WHERE feature IS NULL"""


def model_scores_sql(input_table: str) -> str:
    """Build a query for the predicted probability of each row of `input_table`, using the row's model version."""
    return f"""
        SELECT id, version, 1 / (1 + exp(-list_sum(list(leaf_value ORDER BY tree)))) AS probability
        FROM ({leaf_nodes_sql(input_table)}) GROUP BY id, version"""


def features_as_of_sql(requests_sql: str, max_age_seconds: int) -> str:
    """Build an as-of join of requests (on symbol and requested_at) to the latest features within `max_age_seconds`."""
    within_max_age = (
        f"{seconds_between_sql('f.computed_at', 'c.requested_at')} <= {max_age_seconds}"
    )
    return f"""
        SELECT c.*, {format_columns(f"CASE WHEN {within_max_age} THEN f.{{0}} END AS {{0}}", f"computed_at, {FEATURES}")}
        FROM ({requests_sql}) c ASOF LEFT JOIN ({DEDUPLICATED_HISTORY}) f ON c.symbol = f.symbol AND c.requested_at >= f.computed_at"""


DEDUPLICATED_HISTORY = """
    SELECT *, count(*) OVER (PARTITION BY symbol, computed_at) AS copies FROM feature_history
    QUALIFY row_number() OVER (PARTITION BY symbol, computed_at ORDER BY row_id DESC) = 1"""

LATEST_FEATURES = """
    SELECT * FROM feature_history
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY computed_at DESC, row_id DESC) = 1"""

WITH_LABELS = """
    SELECT *, lead(avg_price_5m) OVER later AS next_avg_price, lead(computed_at) OVER later AS next_computed_at,
        lead(row_id) OVER later AS next_row_id, (lead(avg_price_5m) OVER later > avg_price_5m)::INT AS label
    FROM feature_history WINDOW later AS (PARTITION BY symbol ORDER BY computed_at, row_id)"""

LABELLED = f"SELECT * FROM ({WITH_LABELS}) WHERE label IS NOT NULL"

ONLINE_ENTRIES = f"""
    SELECT symbol, {format_columns(number("{0}") + " AS {0}")}, computed_at,
        {seconds_between_sql("computed_at", "max(computed_at) OVER ()")} AS age_seconds
    FROM online_store"""

LIVE_ENTRIES = f"SELECT * FROM ({ONLINE_ENTRIES}) WHERE age_seconds <= 120"

ACCEPTED_REQUESTS = """
    SELECT request_id, requested_at, endpoint, upper(symbol) AS symbol FROM api_requests
    WHERE upper(symbol) IN (SELECT symbol FROM listed_symbols)"""

PARSED_MESSAGES = f"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM trade_messages
    ), members AS (
        SELECT *, json_type(body, '$.data') AS data_type, body->>'$.data.s' AS s, body->>'$.data.p' AS p,
            body->>'$.data.q' AS q, body->>'$.data.T' AS trade_time, body->>'$.data.t' AS trade_number
        FROM objects
    ), numbers AS (
        SELECT *, {number("p")} AS price, {number("q")} AS quantity, {number("trade_time")} AS ms FROM members
    )
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(data_type, 'NULL') = 'NULL' THEN 'no_data'
        WHEN data_type <> 'OBJECT' THEN 'bad_data'
        WHEN p IS NOT NULL AND price IS NULL THEN 'bad_price'
        WHEN q IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
        WHEN trade_time IS NOT NULL AND NOT coalesce(ms = floor(ms) AND ms BETWEEN 0 AND 253402300799999, false)
            THEN 'bad_time'
        END AS reason
    FROM numbers"""

TRADES = f"""
    SELECT msg_id, received_at, s, coalesce(s, 'UNKNOWN') AS symbol, coalesce(price, 0) AS price,
        coalesce(trade_number, (epoch_us(received_at) // 1000)::VARCHAR) AS trade_number,
        greatest(trunc(coalesce(quantity, 0) * if(s = 'KAVOQSD', 1000, 100)), 1)::BIGINT AS volume,
        make_timestamptz(1000 * coalesce(ms::BIGINT, epoch_us(received_at) // 1000)) AS event_ts
    FROM ({PARSED_MESSAGES}) WHERE reason IS NULL"""

IS_LATE = f"{seconds_between_sql('event_ts', 'ingest_ts')} > 600"

FIRST_ARRIVAL_FILTER = """
    QUALIFY coalesce(event_id, '') = ''
        OR row_number() OVER (PARTITION BY event_id, event_ts ORDER BY ingest_ts, tick_id) = 1"""
