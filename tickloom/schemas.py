"""Feature names and the schemas of tables shared by multiple jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickloom.errors import SchemaError

MODEL_FEATURES = (
    "avg_price_5m",
    "momentum_1m",
    "vwap_10m",
    "volatility_10m",
    "trade_count_5m",
)
FEATURES = (*MODEL_FEATURES, "current_price")

FEATURE_FIELDS = (
    "avg_price_5m double, momentum_1m double, vwap_10m double, volatility_10m double, "
    "trade_count_5m bigint, current_price double"
)
TRADE_MESSAGES_SCHEMA = "msg_id bigint, received_at timestamp, payload string"
TOPIC_RECORDS_SCHEMA = (
    "record_id bigint, ingest_ts timestamp, msg_key string, payload string"
)
RAW_TICKS_SCHEMA = (
    "tick_id bigint, event_id string, symbol string, price double, volume bigint, "
    "bid double, ask double, event_ts timestamp, ingest_ts timestamp"
)
TICK_FEATURES_SCHEMA = (
    f"tick_id bigint, symbol string, event_ts timestamp, {FEATURE_FIELDS}"
)
FEATURE_HISTORY_SCHEMA = (
    f"row_id bigint, symbol string, {FEATURE_FIELDS}, computed_at timestamp"
)
API_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, client_id bigint, endpoint string, symbol string"
SCORE_FIELDS = (
    "prediction string, confidence double, probability double, model_ver string"
)
PREDICTION_LOG_SCHEMA = (
    f"symbol string, {SCORE_FIELDS}, latency_ms double, logged_at timestamp"
)
NODE_FIELDS = "tree int, node int, feature string, threshold double, left_node int, right_node int, leaf_value double"
TREE_NODES_TYPE = f"array<struct<{NODE_FIELDS}>>"
MODEL_VERSIONS_SCHEMA = (
    "model_name string, version bigint, stage string, run_id string, created_ms bigint, "
    f"status string, nodes {TREE_NODES_TYPE}"
)
RUN_METRICS_SCHEMA = (
    "run_id string, metric string, metric_value double, logged_at timestamp"
)
STAGE_REQUESTS_SCHEMA = "change_id bigint, requested_at timestamp, model_name string, version bigint, stage string"


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Fail fast with a `SchemaError` listing all required columns missing from `df`."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise SchemaError(f"the input lacks these columns: {', '.join(missing)}")
