"""DuckDB SQL reference implementations of the `features` queries.

Each window is expressed as an explicit join between a row `t` and every tick `w` in its window.
"""

from tickloom.plans.ingest_sql import ARCHIVED_TICKS
from tickloom.plans.shared_sql import (
    FEATURES,
    FIRST_ARRIVAL_FILTER,
    IS_LATE,
    MODEL_FEATURES,
    TRADES,
)


def _feature_aggregates_sql(filter_1m: str, filter_5m: str) -> str:
    """Build the six feature aggregates over the ten-minute window, using the given filters for the shorter windows."""
    mean_1m = f"favg(w.price) FILTER ({filter_1m})"
    return f"""
        round(favg(w.price) FILTER ({filter_5m}) + 1e-9, 4) AS avg_price_5m,
        round(if({mean_1m} > 0, (any_value(t.price) - {mean_1m}) / {mean_1m}, 0), 6) AS momentum_1m,
        round(if(sum(w.volume) = 0, 0, fsum(w.price * w.volume) / sum(w.volume)) + 1e-9, 4) AS vwap_10m,
        round(stddev_pop(w.price), 6) AS volatility_10m,
        count(*) FILTER ({filter_5m}) AS trade_count_5m,
        round(any_value(t.price) + 1e-9, 4) AS current_price"""


def _window_condition_sql(seconds: int) -> str:
    return f"epoch_us(w.event_ts) BETWEEN epoch_us(t.event_ts) - {seconds * 10**6} AND epoch_us(t.event_ts)"


def _event_time_features_sql(columns: str, anchor_rows: str, ticks: str) -> str:
    return f"""
        SELECT {columns}, {_feature_aggregates_sql(_window_condition_sql(60), _window_condition_sql(300))}
        FROM {anchor_rows} t JOIN {ticks} w ON w.symbol = t.symbol AND {_window_condition_sql(600)} GROUP BY ALL"""


def _per_second_features_sql(time_col: str) -> str:
    return f"""
        WITH cut AS (
            SELECT * REPLACE (date_trunc('second', {time_col}) AS event_ts), {time_col} AS exact_ts FROM raw_ticks
        ), seconds AS (
            SELECT symbol, event_ts, last(price ORDER BY exact_ts, tick_id) AS price FROM cut GROUP BY ALL
        )
        SELECT t.symbol, t.event_ts AS second_start, {_feature_aggregates_sql(_window_condition_sql(59), _window_condition_sql(299))}
        FROM seconds t JOIN cut w ON w.symbol = t.symbol AND {_window_condition_sql(599)} GROUP BY ALL"""


def _throttled_ticks_sql(ticks: str, time_col: str, tiebreak_col: str) -> str:
    """Build SQL selecting the ticks the throttle emits, using a sequential scan of each symbol's timestamps."""
    return f"""(
        SELECT * FROM {ticks} SEMI JOIN (
            SELECT symbol AS passing_symbol, unnest(list_reduce(
                list([epoch_us({time_col})] ORDER BY {time_col}),
                lambda passed, next: if(next[1] >= passed[-1] + 500000, passed || next, passed)
            )) AS passing_at
            FROM {ticks} GROUP BY symbol
        ) ON symbol = passing_symbol AND epoch_us({time_col}) = passing_at
        QUALIFY row_number() OVER (PARTITION BY symbol, {time_col} ORDER BY {tiebreak_col}) = 1
    )"""


def _backfill_features_sql(ticks: str) -> str:
    return f"""
        WITH kept AS (SELECT * FROM {ticks} {FIRST_ARRIVAL_FILTER})
        {_event_time_features_sql("t.symbol, t.event_ts AS computed_at", _throttled_ticks_sql("kept", "event_ts", "tick_id"), "kept")}"""


def _window_start_index_sql(seconds: int) -> str:
    """Build SQL for the arrival index (`turn`) of a live window's first tick, as a running maximum over arrivals."""
    in_window = f"epoch_us(w.event_ts) >= epoch_us(t.event_ts) - {seconds * 10**6}"
    return f"max(min(w.turn) FILTER ({in_window})) OVER (PARTITION BY t.symbol ORDER BY t.turn) AS front_{seconds}"


def _window_start_ctes_sql(ticks: str, tiebreak_col: str) -> str:
    return f"""
        arrivals AS (
            SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingest_ts, {tiebreak_col}) AS turn FROM {ticks}
        ), queued AS (
            SELECT * FROM arrivals JOIN (
                SELECT t.symbol, t.turn, {_window_start_index_sql(60)}, {_window_start_index_sql(300)}, {_window_start_index_sql(600)}
                FROM arrivals t JOIN arrivals w ON w.symbol = t.symbol AND w.turn <= t.turn GROUP BY t.symbol, t.turn
            ) USING (symbol, turn)
        )"""


TICK_FEATURES = _event_time_features_sql(
    "t.tick_id, t.symbol, t.event_ts", "raw_ticks", "raw_ticks"
)

SECOND_FEATURES = _per_second_features_sql("event_ts")

ARRIVAL_SECOND_FEATURES = _per_second_features_sql("ingest_ts")

THROTTLED_TICKS = f"""
    WITH arrivals AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingest_ts, tick_id) AS turn,
            count(*) OVER (PARTITION BY symbol) AS ticks
        FROM raw_ticks
    )
    SELECT tick_id, symbol, ingest_ts,
        coalesce(lead(turn) OVER (PARTITION BY symbol ORDER BY turn), ticks + 1) - turn - 1 AS suppressed
    FROM {_throttled_ticks_sql("arrivals", "ingest_ts", "tick_id")}"""

BACKFILLED_FEATURES = _backfill_features_sql("raw_ticks")

REPAIRED_FEATURES = f"""
    WITH marked AS (SELECT *, {IS_LATE} AS late FROM raw_ticks), recomputed AS (
        {_event_time_features_sql("t.tick_id, t.symbol, t.late, count(*) FILTER (w.late) AS late_ticks", "marked", "marked")}
    )
    SELECT tick_id, symbol, if(late, 'insert', 'update') AS action, late_ticks, {FEATURES}
    FROM recomputed WHERE late_ticks > 0"""

LIVE_BACKFILL_DIFFERENCES = f"""
    WITH {_window_start_ctes_sql("raw_ticks", "tick_id")}, live AS (
        SELECT t.tick_id, t.symbol, count(*) AS live_count, favg(w.price) AS live_avg_price
        FROM queued t JOIN arrivals w ON w.symbol = t.symbol AND w.turn BETWEEN t.front_300 AND t.turn GROUP BY ALL
    ), backfill AS (
        SELECT t.tick_id, count(*) AS backfill_count, favg(w.price) AS backfill_avg_price
        FROM raw_ticks t JOIN raw_ticks w ON w.symbol = t.symbol AND {_window_condition_sql(300)} GROUP BY ALL
    )
    SELECT tick_id, symbol, live_count, backfill_count, live_avg_price, backfill_avg_price
    FROM live JOIN backfill USING (tick_id) WHERE live_count <> backfill_count"""

TRAINING_SET = f"""
    WITH emitted AS (
        {_event_time_features_sql("t.symbol, t.event_ts", _throttled_ticks_sql("raw_ticks", "event_ts", "tick_id"), "raw_ticks")}
    )
    SELECT symbol, event_ts AS computed_at, {MODEL_FEATURES},
        (lead(avg_price_5m) OVER (PARTITION BY symbol ORDER BY event_ts) > avg_price_5m)::INT AS label
    FROM emitted QUALIFY label IS NOT NULL"""

CURRENT_SIGNALS = f"""
    WITH trades AS (SELECT * FROM ({TRADES}) WHERE s IN (SELECT symbol FROM listed_symbols)), latest AS (
        SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, msg_id DESC) = 1
    ), scored AS (
        SELECT *, least(greatest(0.5 + 50 * momentum_1m, 0.05), 0.95) AS probability
        FROM ({_event_time_features_sql("t.symbol, t.event_ts", "latest", "trades")})
    )
    SELECT * EXCLUDE (probability), if(probability >= 0.5, 'UP', 'DOWN') AS prediction, probability FROM scored"""

LIVE_FEATURES = f"""
    WITH {_window_start_ctes_sql(f"({ARCHIVED_TICKS})", "record_id")}
    SELECT t.record_id, t.symbol, {_feature_aggregates_sql("w.turn >= t.front_60", "w.turn >= t.front_300")},
        t.ingest_ts AS computed_at
    FROM {_throttled_ticks_sql("queued", "ingest_ts", "record_id")} t
    JOIN arrivals w ON w.symbol = t.symbol AND w.turn BETWEEN t.front_600 AND t.turn GROUP BY ALL"""

_TODAY = "(SELECT date_trunc('day', max(ingest_ts)) FROM tick_events)"

STORED_FEATURES = f"""
    SELECT symbol, computed_at, origin, {FEATURES},
        lead(avg_price_5m) OVER (PARTITION BY symbol ORDER BY computed_at) AS next_avg_price
    FROM (
        SELECT *, 'live' AS origin FROM ({LIVE_FEATURES}) WHERE computed_at >= {_TODAY}
        UNION ALL BY NAME
        SELECT *, 'backfill' AS origin FROM ({_backfill_features_sql(f"(SELECT *, record_id AS tick_id FROM ({ARCHIVED_TICKS}))")})
        WHERE computed_at < {_TODAY}
    )"""

ON_TIME_TICK_FEATURES = f"""
    WITH kept AS (SELECT * FROM raw_ticks WHERE NOT {IS_LATE} {FIRST_ARRIVAL_FILTER})
    {_event_time_features_sql("t.tick_id, t.symbol, t.event_ts", "kept", "kept")}"""

HOPPING_STATISTICS = f"""
    SELECT symbol, date_trunc('minute', event_ts) - to_minutes(back) AS window_start, count(*) AS trade_count,
        round(favg(price) + 1e-9, 4) AS avg_price,
        round(if(sum(volume) = 0, 0, fsum(price * volume) / sum(volume)) + 1e-9, 4) AS vwap,
        round(stddev_pop(price), 6) AS volatility
    FROM (SELECT *, unnest(range(10)) AS back FROM raw_ticks WHERE NOT {IS_LATE}) GROUP BY ALL"""
