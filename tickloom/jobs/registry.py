"""Jobs that apply stage transitions to the persisted model registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tickloom.model import promotion
from tickloom.model.registry import ModelRegistry
from tickloom.model.versions import VERSION_KEY
from tickloom.schemas import STAGE_REQUESTS_SCHEMA
from tickloom.session import checkpoint


def apply_stage_requests(registry: ModelRegistry, requests: DataFrame) -> DataFrame:
    """Merge valid requests into the registry and upsert invalid ones into `rejected_stage_requests`.

    Returns every version with its old stage, new stage and accepted requests.
    """
    versions_df = registry.versions.read()
    validated_df = promotion.validate_requests(requests, versions_df)
    updated_df = checkpoint(promotion.apply_requests(versions_df, validated_df))
    rejected_table = registry.table(
        "rejected_stage_requests", f"{STAGE_REQUESTS_SCHEMA}, reason string"
    )
    rejected_table.upsert(validated_df.filter(isnotnull("reason")), ["change_id"])
    registry.versions.upsert(
        updated_df.filter(col("stage") != col("old_stage")), VERSION_KEY
    )
    return updated_df.select(
        *VERSION_KEY, "old_stage", "stage", "accepted", "last_requested_at"
    )


def gate_latest_versions(
    registry: ModelRegistry, min_improvement: float = 0.0
) -> DataFrame:
    """Compare each model's latest version with its champion, update the stages, and return the decisions."""
    decisions = checkpoint(
        promotion.evaluate_promotion_gate(
            registry.versions.read(), registry.metrics.read(), min_improvement
        )
    )
    registry.decisions.upsert(decisions, promotion.DECISION_KEY)
    registry.versions.merge(
        decisions, lambda existing_df: promotion.apply_decisions(existing_df, decisions)
    )
    return decisions
