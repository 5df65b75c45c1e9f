"""Query the model registry for versions, run metrics and stored models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    map_from_arrays,
    row_number,
    struct,
    substring,
    timestamp_millis,
    when,
)

from tickloom.defaults import MODEL_NAME
from tickloom.errors import NoProductionModelError
from tickloom.functions.numbers import ratio_or_zero
from tickloom.functions.times import format_minute
from tickloom.model.metrics import METRICS
from tickloom.model.trees import Node, TreeModel
from tickloom.schemas import MODEL_FEATURES

PRODUCTION = "Production"
STAGING = "Staging"
ARCHIVED = "Archived"
UNSTAGED = "None"
STAGES = (PRODUCTION, STAGING, ARCHIVED, UNSTAGED)
VERSION_KEY = ["model_name", "version"]


@dataclass(frozen=True)
class LoadedVersion:
    """A registered model version loaded for scoring."""

    version: int
    stage: str
    model: TreeModel


def in_stage(*stages: str) -> Column:
    """Return whether a version is in one of `stages`."""
    return col("stage").isin(*stages)


def is_loadable() -> Column:
    """Return whether a version has a non-empty stored model to load."""
    return coalesce(array_size("nodes") > 0, lit(False))


def highest_version(stage: str) -> Column:
    """Return an aggregate expression for the highest version in `stage`, null if there is none."""
    return F.max(when(in_stage(stage), col("version")))


def version_tag(version: Column) -> Column:
    """Format a version number as the tag used in responses and logs."""
    return concat(lit("v"), version.cast("string"))


def filter_by_model(df: DataFrame, model_name: str) -> DataFrame:
    """Return the rows for `model_name`."""
    return df.filter(col("model_name") == model_name)


def load_versions(versions: DataFrame) -> list[LoadedVersion]:
    """Load all loadable versions in ascending order. Collects to the driver, so keep the input small."""
    rows = versions.filter(is_loadable()).select("version", "stage", "nodes").collect()
    return [
        LoadedVersion(
            row.version,
            row.stage,
            TreeModel(Node(**node.asDict()) for node in row.nodes),
        )
        for row in sorted(rows, key=lambda row: row.version)
    ]


def load_production(
    versions: DataFrame, model_name: str = MODEL_NAME
) -> LoadedVersion | None:
    """Load a model's highest Production version, or return None if it is missing or not loadable."""
    champion_df = (
        filter_by_model(versions, model_name)
        .filter(in_stage(PRODUCTION))
        .orderBy(desc("version"))
        .limit(1)
    )
    return next(iter(load_versions(champion_df)), None)


def require_production(versions: DataFrame, model_name: str = MODEL_NAME) -> int:
    """Return a model's highest Production version number, or raise `NoProductionModelError` if it has none."""
    version = (
        filter_by_model(versions, model_name)
        .agg(highest_version(PRODUCTION))
        .first()[0]
    )
    if version is None:
        raise NoProductionModelError(
            f"model '{model_name}' has no version in stage {PRODUCTION}"
        )
    return version


def get_latest_metrics(run_metrics: DataFrame) -> DataFrame:
    """Return one row per run with the latest value of each metric, breaking ties by highest value."""
    sort_key = struct("logged_at", "metric_value")
    latest_values = [
        F.max(when(col("metric") == name, sort_key))["metric_value"].alias(name)
        for name in METRICS
    ]
    return run_metrics.groupBy("run_id").agg(*latest_values)


def list_versions(versions: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """List every version with its creation time and run metrics. `position` 1 is a model's latest version."""
    created_at = timestamp_millis("created_ms")
    return versions.join(get_latest_metrics(run_metrics), "run_id", "left").select(
        *VERSION_KEY,
        row_number()
        .over(Window.partitionBy("model_name").orderBy(desc("version")))
        .alias("position"),
        "stage",
        "status",
        created_at.alias("created_at"),
        format_minute(created_at).alias("created_text"),
        substring("run_id", 1, 8).alias("run_short"),
        *METRICS,
    )


def production_status(versions: DataFrame) -> DataFrame:
    """Report whether each model has a Production version, and which champion and challenger to display."""
    champion = highest_version(PRODUCTION)
    return versions.groupBy("model_name").agg(
        count("*").alias("versions"),
        count_if(in_stage(PRODUCTION)).alias("production_versions"),
        champion.isNotNull().alias("ok"),
        coalesce(version_tag(champion), lit("none")).alias("health_tag"),
        coalesce(champion, F.max("version")).alias("shown_production"),
        coalesce(highest_version(STAGING), F.min("version")).alias("shown_staging"),
    )


def importance_shifts(versions: DataFrame) -> DataFrame:
    """Compute split-based feature importance per loadable version, and its change from the previous one."""

    def count_splits(*features: str) -> Column:
        return array_size(
            F.filter("nodes", lambda node: node["feature"].isin(*features))
        ).cast("bigint")

    splits = map_from_arrays(
        lit(list(MODEL_FEATURES)), array(*map(count_splits, MODEL_FEATURES))
    )
    split_counts = versions.filter(is_loadable()).select(
        *VERSION_KEY,
        count_splits(*MODEL_FEATURES).alias("decisions"),
        explode(splits).alias("feature", "splits"),
    )
    importance = ratio_or_zero("splits", "decisions")
    version_window = Window.partitionBy("model_name", "feature").orderBy("version")
    return split_counts.select(
        *VERSION_KEY,
        "feature",
        "splits",
        importance.alias("importance"),
        lag("version").over(version_window).alias("previous_version"),
        (importance - lag(importance).over(version_window)).alias("shift"),
    )
