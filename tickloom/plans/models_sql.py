"""DuckDB SQL equivalents of the queries in `models`."""

from tickloom.plans.shared_sql import (
    ACCEPTED_REQUESTS,
    LABELLED,
    LIVE_ENTRIES,
    WITH_LABELS,
    format_columns,
    features_as_of_sql,
    leaf_nodes_sql,
    model_scores_sql,
    seconds_between_sql,
)

_METRICS = "accuracy, roc_auc, precision_up, recall_up, f1_up"

_VERSIONS_WITH_METRICS = f"""
    SELECT * FROM model_versions LEFT JOIN (
        SELECT run_id,
            {format_columns("last(metric_value ORDER BY logged_at, metric_value) FILTER (metric = '{0}') AS {0}", _METRICS)}
        FROM run_metrics GROUP BY run_id
    ) USING (run_id)"""

_CHAMPION_VERSION = "(SELECT max(version) FROM model_versions WHERE model_name = 'price_direction' AND stage = 'Production')"

# The `stages` CTE replays accepted requests in order, recording every version's stage after each request for its model.
_REPLAYED_STAGES = """
    accepted AS (
        SELECT model_name, version, requested_at, upper(stage[1]) || lower(stage[2:]) AS new_stage,
            row_number() OVER (PARTITION BY model_name ORDER BY requested_at, change_id) AS turn
        FROM stage_requests SEMI JOIN model_versions USING (model_name, version)
        WHERE lower(stage) IN ('production', 'staging', 'archived', 'none')
    ), stages AS (
        SELECT model_name, version, stage, 0::BIGINT AS turn FROM model_versions
        UNION ALL
        SELECT s.model_name, s.version, CASE WHEN a.version = s.version THEN new_stage
            WHEN new_stage = 'Production' AND s.stage = 'Production' THEN 'Archived' ELSE s.stage END, a.turn
        FROM stages s JOIN accepted a ON a.model_name = s.model_name AND a.turn = s.turn + 1
    )"""


def _classification_metrics_sql(scored_table: str, keys: str) -> str:
    """Build a classification metrics query over `label`, `score` and `says_up`. ROC AUC is computed from mid-ranks."""
    return f"""
        WITH ranked AS (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
            FROM {scored_table}
        ), counts AS (
            SELECT {keys}, count(*) FILTER (says_up AND label = 1) AS tp, count(*) FILTER (says_up AND label = 0) AS fp,
                count(*) FILTER (NOT says_up AND label = 0) AS tn, count(*) FILTER (NOT says_up AND label = 1) AS fn,
                sum(mid_rank) FILTER (label = 1) AS rank_sum
            FROM ranked GROUP BY ALL
        )
        SELECT {keys}, tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
            (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
            if(tp = 0, 0, tp / (tp + fp)) AS precision_up, if(tp = 0, 0, tp / (tp + fn)) AS recall_up,
            if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_up
        FROM counts"""


VERSION_LIST = f"""
    SELECT model_name, version, (row_number() OVER (PARTITION BY model_name ORDER BY version DESC))::INT AS position,
        stage, status, make_timestamptz(created_ms * 1000) AS created_at,
        strftime(make_timestamp(created_ms * 1000), '%Y-%m-%d %H:%M') AS created_text,
        left(run_id, 8) AS run_short, {_METRICS}
    FROM ({_VERSIONS_WITH_METRICS})"""

PRODUCTION_STATUS = """
    SELECT model_name, count(*) AS versions, count(*) FILTER (stage = 'Production') AS production_versions,
        bool_or(stage = 'Production') AS ok,
        coalesce('v' || max(version) FILTER (stage = 'Production'), 'none') AS health_tag,
        coalesce(max(version) FILTER (stage = 'Production'), max(version)) AS shown_production,
        coalesce(max(version) FILTER (stage = 'Staging'), min(version)) AS shown_staging
    FROM model_versions GROUP BY model_name"""

IMPORTANCE_SHIFTS = """
    WITH named AS (
        SELECT *, unnest(['avg_price_5m', 'momentum_1m', 'vwap_10m', 'volatility_10m', 'trade_count_5m']) AS feature
        FROM model_versions WHERE len(nodes) > 0
    ), counted AS (
        SELECT model_name, version, feature, len(list_filter(nodes, lambda n: n.feature = named.feature)) AS splits
        FROM named
    ), shares AS (
        SELECT *, coalesce(splits / nullif(sum(splits) OVER (PARTITION BY model_name, version), 0), 0) AS importance
        FROM counted
    )
    SELECT *, lag(version) OVER earlier AS previous_version, importance - lag(importance) OVER earlier AS shift
    FROM shares WINDOW earlier AS (PARTITION BY model_name, feature ORDER BY version)"""

GATE_DECISIONS = f"""
    WITH rated AS ({_VERSIONS_WITH_METRICS}), challengers AS (
        SELECT * FROM rated QUALIFY version = max(version) OVER (PARTITION BY model_name)
    ), champions AS (
        SELECT * FROM rated WHERE stage = 'Production' QUALIFY version = max(version) OVER (PARTITION BY model_name)
    ), contests AS (
        SELECT model_name, a.version AS challenger_version, b.version AS champion_version, a.roc_auc AS challenger_auc,
            coalesce(b.roc_auc, 0) AS champion_auc, a.roc_auc - coalesce(b.roc_auc, 0) AS improvement
        FROM challengers a LEFT JOIN champions b USING (model_name)
    )
    SELECT *, if(improvement >= 0, 'Production', 'Staging') AS new_stage, (
        SELECT count(*) FROM model_versions v
        WHERE v.model_name = c.model_name AND stage = 'Production'
            AND version <> challenger_version AND improvement >= 0
    ) AS archived
    FROM contests c"""

STAGES_AFTER_REQUESTS = f"""
    WITH RECURSIVE {_REPLAYED_STAGES}
    SELECT model_name, version, old_stage, stage, coalesce(accepted, 0) AS accepted, last_requested_at
    FROM (
        SELECT model_name, version, arg_min(stage, turn) AS old_stage, arg_max(stage, turn) AS stage
        FROM stages GROUP BY ALL
    ) LEFT JOIN (
        SELECT model_name, version, count(*) AS accepted, max(requested_at) AS last_requested_at
        FROM accepted GROUP BY ALL
    ) USING (model_name, version)"""

PRODUCTION_SCORES = f"""
    WITH inputs AS (SELECT *, row_id AS id, {_CHAMPION_VERSION} AS version FROM feature_history)
    SELECT row_id, symbol, computed_at, if(s.probability >= 0.5, 'UP', 'DOWN') AS prediction,
        round(greatest(s.probability, 1 - s.probability), 4) AS confidence, round(s.probability, 4) AS probability,
        'v' || version AS model_ver
    FROM inputs JOIN ({model_scores_sql("inputs")}) s USING (id, version)"""

RULE_SCORES = """
    SELECT row_id, symbol, computed_at, if(m >= 0, 'UP', 'DOWN') AS prediction,
        least(0.5 + 50 * abs(m), 0.95) AS confidence, if(m >= 0, confidence, 1 - confidence) AS probability,
        'fallback-v0' AS model_ver
    FROM (SELECT *, coalesce(momentum_1m, 0) AS m FROM feature_history)"""

_PREDICTION_RESPONSES = f"""
    SELECT request_id, symbol, if(p >= 0.5, 'UP', 'DOWN') AS prediction, greatest(p, 1 - p) AS confidence,
        p AS probability, model_ver
    FROM (
        SELECT request_id, symbol, if(probability IS NULL, 'fallback-v0', 'v' || version) AS model_ver,
            coalesce(probability, least(greatest(0.5 + 50 * coalesce(momentum_1m, 0), 0.05), 0.95)) AS p
        FROM inputs LEFT JOIN ({model_scores_sql("inputs")}) USING (id, version)
    )"""

SERVED_PREDICTIONS = f"""
    WITH inputs AS (
        SELECT *, request_id AS id, {_CHAMPION_VERSION} AS version
        FROM ({features_as_of_sql(ACCEPTED_REQUESTS, 120)}) WHERE endpoint = 'predict'
    )
    {_PREDICTION_RESPONSES}"""

ONLINE_PREDICTIONS = f"""
    WITH inputs AS (
        SELECT *, request_id AS id, {_CHAMPION_VERSION} AS version, age_seconds IS NOT NULL AS found
        FROM ({ACCEPTED_REQUESTS}) LEFT JOIN ({LIVE_ENTRIES}) USING (symbol) WHERE endpoint = 'predict'
    )
    SELECT request_id, if(found IS NULL, 422, 200) AS status, a.symbol, found, a.* EXCLUDE (request_id, symbol)
    FROM api_requests r LEFT JOIN inputs USING (request_id) LEFT JOIN ({_PREDICTION_RESPONSES}) a USING (request_id)
    WHERE r.endpoint = 'predict'"""

REFRESHED_SCORES = f"""
    WITH RECURSIVE {_REPLAYED_STAGES}, checks AS (
        SELECT -1e18::BIGINT AS micros, 0 AS turn
        UNION ALL
        SELECT (epoch_us(requested_at) + 299999999) // 300000000 * 300000000, max(turn)
        FROM accepted WHERE model_name = 'price_direction' GROUP BY 1
    ), seen AS (
        SELECT micros, model_name, max(version) AS version FROM checks JOIN stages USING (turn)
        WHERE model_name = 'price_direction' AND stage = 'Production' GROUP BY ALL
    ), loaded AS (
        SELECT micros, max(version) OVER (ORDER BY micros) AS version
        FROM seen JOIN model_versions USING (model_name, version) WHERE len(nodes) > 0
    ), inputs AS (
        SELECT h.*, row_id AS id, version
        FROM feature_history h ASOF LEFT JOIN loaded ON epoch_us(computed_at) >= micros
    )
    SELECT row_id, version, probability FROM inputs LEFT JOIN ({model_scores_sql("inputs")}) USING (id, version)"""

REGISTERED_MODEL_METRICS = f"""
    WITH inputs AS (
        SELECT *, row_id AS id, unnest((
            SELECT list({{'version': version, 'stage': stage}}) FROM model_versions
            WHERE model_name = 'price_direction' AND stage IN ('Production', 'Staging')
        ), recursive := true)
        FROM ({LABELLED})
    ), scored AS (
        SELECT version, stage, label, probability AS score, probability >= 0.5 AS says_up
        FROM inputs JOIN ({model_scores_sql("inputs")}) USING (id, version)
    )
    SELECT * FROM ({_classification_metrics_sql("scored", "version, stage")})"""

RULE_METRICS = f"""
    WITH scored AS (
        SELECT symbol, label, 0.5 + 50 * m AS score, m >= 0 AS says_up
        FROM (SELECT *, least(greatest(coalesce(momentum_1m, 0), -0.009), 0.009) AS m FROM ({LABELLED}))
    )
    SELECT * FROM ({_classification_metrics_sql("scored", "symbol")})"""

EARLY_STOPPING_CURVE = f"""
    WITH inputs AS (SELECT *, row_id AS id, {_CHAMPION_VERSION} AS version FROM ({LABELLED})), paths AS (
        SELECT id, list(leaf_value ORDER BY tree) AS leaves FROM ({leaf_nodes_sql("inputs")}) GROUP BY id
    ), scored AS (
        SELECT boost_round, label, list_sum(leaves[:boost_round]) AS score, true AS says_up
        FROM (SELECT *, generate_subscripts(leaves, 1)::INT AS boost_round FROM paths) JOIN inputs USING (id)
    ), curve AS (
        SELECT boost_round, roc_auc FROM ({_classification_metrics_sql("scored", "boost_round")}) WHERE roc_auc IS NOT NULL
    ), bests AS (
        SELECT c.boost_round, c.roc_auc, first(e.boost_round ORDER BY e.roc_auc DESC, e.boost_round) AS best_round
        FROM curve c JOIN curve e ON e.boost_round <= c.boost_round GROUP BY ALL
    )
    SELECT * FROM bests WHERE boost_round <= ALL (SELECT boost_round FROM bests WHERE boost_round - best_round = 20)"""

SERVED_ACCURACY = f"""
    WITH starts AS (
        SELECT * FROM ({WITH_LABELS})
        QUALIFY row_number() OVER (PARTITION BY symbol, computed_at ORDER BY row_id DESC) = 1
    ), matched AS (
        SELECT p.*, CASE WHEN {seconds_between_sql("computed_at", "logged_at")} <= 120 THEN ['DOWN', 'UP'][label + 1] END AS outcome
        FROM prediction_log p ASOF LEFT JOIN starts s ON p.symbol = s.symbol AND logged_at >= computed_at
    )
    SELECT coalesce(model_ver, 'unknown') AS model_ver, logged_at::DATE AS log_date, count(*) AS predictions,
        count(outcome) AS judged, count(*) FILTER (prediction = outcome) AS correct,
        avg((prediction = outcome)::INT) AS accuracy, avg(confidence) FILTER (outcome IS NOT NULL) AS mean_confidence
    FROM matched GROUP BY 1, 2"""
