"""Model stage transitions: the promotion gate, manual requests and the scorer's reload schedule.

Any promotion to Production archives the model's other Production versions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    equal_null,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    max_by,
    struct,
    substr,
    substring,
    unix_micros,
    upper,
    when,
)

from tickloom.functions.numbers import null_to_zero
from tickloom.functions.times import time_bucket_ceiling
from tickloom.model.versions import (
    ARCHIVED,
    PRODUCTION,
    STAGES,
    STAGING,
    VERSION_KEY,
    get_latest_metrics,
    is_loadable,
    highest_version,
    in_stage,
)

GATE_DECISIONS_SCHEMA = (
    "model_name string, challenger_version bigint, champion_version bigint, challenger_auc double, "
    "champion_auc double, improvement double, new_stage string, archived bigint"
)
DECISION_KEY = ("model_name", "challenger_version")

REFRESH_INTERVAL = timedelta(minutes=5)
# Sentinel epoch microseconds that sort before and after every real timestamp.
STARTUP_MICROS = -(2**63)
_MAX_MICROS = 2**63 - 1


def evaluate_promotion_gate(
    versions: DataFrame, run_metrics: DataFrame, min_improvement: float = 0.0
) -> DataFrame:
    """Check whether each model's latest version beats the champion's ROC AUC by at least `min_improvement`.

    The champion's AUC defaults to 0 if it or its metric is missing. A challenger with no AUC goes to Staging.
    """
    version_metrics = versions.join(get_latest_metrics(run_metrics), "run_id", "left")
    comparisons = version_metrics.groupBy("model_name").agg(
        F.max("version").alias("challenger_version"),
        highest_version(PRODUCTION).alias("champion_version"),
        max_by("roc_auc", "version").alias("challenger_auc"),
        null_to_zero(
            max_by("roc_auc", when(in_stage(PRODUCTION), col("version")))
        ).alias("champion_auc"),
        count_if(in_stage(PRODUCTION)).alias("in_production"),
    )
    improvement = col("challenger_auc") - col("champion_auc")
    is_promoted = improvement >= min_improvement
    is_already_champion = equal_null("challenger_version", "champion_version")
    return comparisons.withColumns(
        {
            "improvement": improvement,
            "new_stage": when(is_promoted, PRODUCTION).otherwise(STAGING),
            "archived": when(
                is_promoted, col("in_production") - is_already_champion.cast("int")
            ).otherwise(0),
        }
    ).drop("in_production")


def apply_decisions(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply `evaluate_promotion_gate` decisions to the registry. Models without a decision are unchanged."""
    stage = (
        when(col("version") == col("challenger_version"), col("new_stage"))
        .when(in_stage(PRODUCTION) & (col("new_stage") == PRODUCTION), ARCHIVED)
        .otherwise(col("stage"))
    )
    return (
        versions.join(decisions, "model_name", "left")
        .withColumn("stage", stage)
        .select(*versions.columns)
    )


def validate_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `new_stage` (the capitalised requested stage) and a rejection `reason` (null if valid)."""
    raw_stage = col("stage")
    new_stage = concat(
        upper(substring(raw_stage, 1, 1)), lower(substr(raw_stage, lit(2)))
    )
    joined_df = requests.join(
        versions.select(*VERSION_KEY, lit(True).alias("registered")),
        VERSION_KEY,
        "left",
    )
    reason = when(raw_stage.isNull() | ~new_stage.isin(*STAGES), "invalid_stage")
    reason = reason.when(isnull("registered"), "unknown_version")
    return joined_df.select(
        *requests.columns, new_stage.alias("new_stage"), reason.alias("reason")
    )


def apply_requests(versions: DataFrame, validated_requests: DataFrame) -> DataFrame:
    """Apply accepted requests to the registry, adding `old_stage`, `accepted` and `last_requested_at`.

    No sequential replay is needed: a version ends up in its most recently requested stage,
    unless that is Production and another version was promoted afterwards.
    """
    accepted_df = validated_requests.filter(isnull("reason")).withColumn(
        "turn", struct("requested_at", "change_id")
    )
    per_version_df = accepted_df.groupBy(*VERSION_KEY).agg(
        max_by("new_stage", "turn").alias("asked_stage"),
        F.max("turn").alias("last_turn"),
        count("*").alias("accepted"),
    )
    per_model_df = (
        accepted_df.filter(_is_promotion())
        .groupBy("model_name")
        .agg(F.max("turn").alias("last_promotion"))
    )
    stage = coalesce("asked_stage", "stage")
    is_superseded = coalesce(
        col("last_promotion") > col("last_turn"), isnotnull("last_promotion")
    )
    audit_columns = {
        "old_stage": col("stage"),
        "accepted": null_to_zero("accepted"),
        "last_requested_at": col("last_turn.requested_at"),
    }
    return (
        versions.join(per_version_df, VERSION_KEY, "left")
        .join(per_model_df, "model_name", "left")
        .withColumns(audit_columns)
        .withColumn(
            "stage",
            when((stage == PRODUCTION) & is_superseded, ARCHIVED).otherwise(stage),
        )
        .select(*versions.columns, *audit_columns)
    )


def build_reload_schedule(
    versions: DataFrame, requests: DataFrame, interval: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Return the scorer's model reload schedule as `model_name`, `from_micros` and `version`.

    The scorer polls the registry at startup (`STARTUP_MICROS`) and at every multiple of `interval`.
    It loads the highest Production version if that is loadable and higher than its current version.
    """
    intervals = _get_production_intervals(versions, requests, interval).filter(
        col("from_micros") < col("until_micros")
    )
    loadable_df = intervals.join(versions.filter(is_loadable()), VERSION_KEY, "semi")
    prior_window = (
        Window.partitionBy("model_name")
        .orderBy("from_micros")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_loaded_df = loadable_df.withColumn(
        "loaded", F.max("version").over(prior_window)
    )
    reloads = with_loaded_df.filter(isnull("loaded") | (col("version") > col("loaded")))
    return reloads.select("model_name", "from_micros", "version")


def _get_production_intervals(
    versions: DataFrame, requests: DataFrame, interval: timedelta
) -> DataFrame:
    """Return the poll-aligned intervals during which each version is its model's highest in Production."""
    request_order = ("requested_at", "change_id")
    poll_micros = unix_micros(time_bucket_ceiling("requested_at", interval))
    changes = (
        validate_requests(requests, versions)
        .filter(isnull("reason"))
        .withColumn("from_micros", poll_micros)
    )
    initial_df = versions.filter(in_stage(PRODUCTION)).select(
        *VERSION_KEY, lit(STARTUP_MICROS).alias("from_micros")
    )
    events = changes.unionByName(initial_df, allowMissingColumns=True)

    def min_over_later_events(value: Column, *partition_keys: str) -> Column:
        latest_first = Window.partitionBy(*partition_keys).orderBy(
            *map(desc, request_order)
        )
        return F.min(value).over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        )

    next_stage_change = min_over_later_events(col("from_micros"), *VERSION_KEY)
    next_promotion = min_over_later_events(
        when(_is_promotion(), col("from_micros")), "model_name"
    )
    is_initial = isnull("change_id")
    intervals = events.withColumn(
        "until_micros", least(next_stage_change, next_promotion, lit(_MAX_MICROS))
    )
    # Only the initial state can have several Production versions. Each one's interval starts once all higher ones end.
    higher_window = (
        Window.partitionBy("model_name")
        .orderBy(desc("version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_start = when(
        is_initial, F.max(when(is_initial, col("until_micros"))).over(higher_window)
    )
    return intervals.filter(is_initial | _is_promotion()).withColumn(
        "from_micros", coalesce(initial_start, "from_micros")
    )


def _is_promotion() -> Column:
    return col("new_stage") == PRODUCTION
