"""Score feature rows with a registered model or the fallback momentum rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from tickloom.defaults import MODEL_NAME, SEED
from tickloom.functions.numbers import null_to_zero, round_to, deterministic_uniform
from tickloom.model.metrics import DECISION_THRESHOLD
from tickloom.model.trees import probability_by_choice
from tickloom.model.versions import (
    PRODUCTION,
    STAGING,
    LoadedVersion,
    highest_version,
    filter_by_model,
    version_tag,
)

UP = "UP"
DOWN = "DOWN"
UNKNOWN_VERSION = "unknown"
SCORE_COLUMNS = ("prediction", "confidence", "probability", "model_ver")
SCORE_DECIMALS = 4
CHALLENGER_SHARE = 0.2

# Fallback rule settings: version tag, confidence gain per unit of momentum, and maximum confidence.
FALLBACK_TAG = "fallback-v0"
RULE_SLOPE = 50
RULE_MAX_CONFIDENCE = 0.95


def direction(is_up: Column) -> Column:
    """Map a boolean column to 'UP' or 'DOWN', preserving nulls."""
    return when(is_up, UP).when(~is_up, DOWN)


def score_by_rule(df: DataFrame) -> DataFrame:
    """Add `SCORE_COLUMNS` using the fallback rule, which predicts that the price follows its momentum."""
    return df.withColumns(_rule_scores())


def score(df: DataFrame, loaded_version: LoadedVersion | None) -> DataFrame:
    """Add `SCORE_COLUMNS` using the loaded version, or the fallback rule if there is none."""
    if loaded_version is None:
        return score_by_rule(df)
    return df.withColumns(
        _model_scores(loaded_version.model.probability(), lit(loaded_version.version))
    )


def score_by_schedule(
    df: DataFrame, time_col: str, schedule: Sequence[tuple[int, LoadedVersion]]
) -> DataFrame:
    """Score each row with the model version active at its `time_col`, and record it in `version`.

    `schedule` holds (start time in epoch microseconds, version) pairs in chronological order. Rows
    before the first entry are scored by the fallback rule and get a null version.
    """
    active_index = sum(
        ((unix_micros(time_col) >= start).cast("int") for start, _ in schedule), lit(-1)
    )
    version = get(
        lit([loaded.version for _, loaded in schedule]).cast("array<bigint>"),
        active_index,
    )
    model_scores = _model_scores(
        probability_by_choice([loaded.model for _, loaded in schedule], active_index),
        version,
    )
    scores = {
        name: coalesce(model_scores[name], rule_score)
        for name, rule_score in _rule_scores().items()
    }
    return df.withColumns({**scores, "version": version})


def round_scores(scored_df: DataFrame) -> DataFrame:
    """Round confidence and probability to the precision used for logging and storage."""
    return scored_df.withColumns(
        {
            name: round_to(col(name), SCORE_DECIMALS)
            for name in ("confidence", "probability")
        }
    )


def route_traffic(
    accepted_requests: DataFrame,
    versions: DataFrame,
    model_name: str = MODEL_NAME,
    challenger_share: float = CHALLENGER_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Route a share of requests to the highest Staging version, if any, and the rest to the champion.

    Arm assignment is based on a hash of `request_id`, so it is stable across reruns.
    """
    max_versions = (
        filter_by_model(versions, model_name)
        .agg(highest_version(PRODUCTION), highest_version(STAGING))
        .first()
    )
    champion, challenger = (lit(version).cast("bigint") for version in max_versions)
    use_challenger = challenger.isNotNull() & (
        deterministic_uniform("request_id", seed, "routing") < challenger_share
    )
    return accepted_requests.select(
        "request_id",
        "symbol",
        champion.alias("production_version"),
        challenger.alias("staging_version"),
        when(use_challenger, "challenger").otherwise("champion").alias("arm"),
        when(use_challenger, challenger).otherwise(champion).alias("version"),
    )


def _rule_scores() -> dict[str, Column]:
    momentum = null_to_zero("momentum_1m")
    confidence = least(0.5 + RULE_SLOPE * F.abs(momentum), lit(RULE_MAX_CONFIDENCE))
    probability = when(momentum >= 0, confidence).otherwise(1 - confidence)
    return dict(
        zip(
            SCORE_COLUMNS,
            (direction(momentum >= 0), confidence, probability, lit(FALLBACK_TAG)),
        )
    )


def _model_scores(probability: Column, version: Column) -> dict[str, Column]:
    prediction = direction(probability >= DECISION_THRESHOLD)
    confidence = greatest(probability, 1 - probability)
    return dict(
        zip(SCORE_COLUMNS, (prediction, confidence, probability, version_tag(version)))
    )
