"""Queries for the model registry, model scoring and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.registry import apply_stage_requests, gate_latest_versions
from tickloom.jobs.scoring import score_with_production_model, score_with_rule
from tickloom.model import evaluation, scoring, versions
from tickloom.model.registry import ModelRegistry
from tickloom.sources.files import join_path, create_scratch_dir
from tickloom.sources.inputs import read_table, read_tables, get_table_path
from tickloom.store import requests
from tickloom.store.online import OnlineStore
from tickloom.streaming.serving import (
    OnlineServing,
    PredictionServing,
    RefreshingScorer,
)


def model_version_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all registered versions, ranked newest first, with their stage, creation time and metrics."""
    return versions.list_versions(
        *read_tables(spark, data_dir, "model_versions", "run_metrics")
    )


def production_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model has a Production version. Use `versions.require_production` to enforce this per model."""
    return versions.production_status(read_table(spark, data_dir, "model_versions"))


def feature_importance_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored version's feature importances with those of the previous version."""
    return versions.importance_shifts(read_table(spark, data_dir, "model_versions"))


def champion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the promotion gate on each model's latest version in a copy of the registry and return the decisions."""
    registry = ModelRegistry(spark, create_scratch_dir(spark, "registry"))
    return gate_latest_versions(
        registry.open(*read_tables(spark, data_dir, "model_versions", "run_metrics"))
    )


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual stage transitions to a copy of the registry and return each version's outcome."""
    registry = ModelRegistry(spark, create_scratch_dir(spark, "registry")).open(
        read_table(spark, data_dir, "model_versions")
    )
    return apply_stage_requests(registry, read_table(spark, data_dir, "stage_requests"))


def batch_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored feature row with the Production model."""
    history_df, versions_df = read_tables(
        spark, data_dir, "feature_history", "model_versions"
    )
    return score_with_production_model(
        history_df, versions_df, create_scratch_dir(spark, "scores")
    ).read()


def fallback_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored feature row with the fallback momentum rule."""
    return score_with_rule(
        read_table(spark, data_dir, "feature_history"),
        create_scratch_dir(spark, "scores"),
    )


def prediction_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream prediction requests through validation, feature lookup and scoring, and return the responses."""
    job = PredictionServing(
        spark,
        source=get_table_path(data_dir, "api_requests"),
        output=create_scratch_dir(spark, "serving"),
        symbols=get_table_path(data_dir, "listed_symbols"),
        features=get_table_path(data_dir, "feature_history"),
        versions=get_table_path(data_dir, "model_versions"),
    )
    return job.drain().responses.read().drop("requested_at", "found", "features")


def online_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an online store from the dump, serve predictions using only that store, and return each request's outcome."""
    output_dir = create_scratch_dir(spark, "online-serving")
    store_path = join_path(output_dir, "online")
    OnlineStore(spark, store_path).seed(read_table(spark, data_dir, "online_store"))
    table_names = "api_requests", "listed_symbols", "model_versions"
    requests_path, symbols_path, versions_path = (
        get_table_path(data_dir, name) for name in table_names
    )
    return (
        OnlineServing(
            spark, requests_path, output_dir, symbols_path, store_path, versions_path
        )
        .drain()
        .outcomes()
    )


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed feature row with the model version loaded as of its event time."""
    job = RefreshingScorer(
        spark,
        source=get_table_path(data_dir, "feature_history"),
        output=create_scratch_dir(spark, "refresh"),
        versions=get_table_path(data_dir, "model_versions"),
        stage_requests=get_table_path(data_dir, "stage_requests"),
    )
    return job.drain().scores.read().drop("computed_at")


def ab_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accepted prediction request to the champion or the staged challenger in an 80/20 A/B test."""
    requests_df, symbols_df, versions_df = read_tables(
        spark, data_dir, "api_requests", "listed_symbols", "model_versions"
    )
    accepted_df = requests.get_accepted_requests(
        requests.filter_by_endpoint(requests_df, requests.PREDICT_ENDPOINT), symbols_df
    )
    return scoring.route_traffic(accepted_df, versions_df)


def evaluate_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion and all staged challengers on the same labelled feature history."""
    return evaluation.registered_model_metrics(
        *read_tables(spark, data_dir, "feature_history", "model_versions")
    )


def evaluate_fallback_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fallback momentum rule per symbol on the labelled feature history."""
    return evaluation.rule_metrics_by_symbol(
        read_table(spark, data_dir, "feature_history")
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Production model's ROC AUC after each boosting round, up to the early stopping point."""
    return evaluation.stopping_curve(
        *read_tables(spark, data_dir, "feature_history", "model_versions")
    )


def live_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of served predictions per model version and day."""
    return evaluation.served_accuracy(
        *read_tables(spark, data_dir, "prediction_log", "feature_history")
    )
