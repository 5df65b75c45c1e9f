"""Jobs for the direction model: nightly training, drift-triggered retraining and backtesting."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, count_if, lit

from tickloom.defaults import MODEL_NAME
from tickloom.drift.checks import MIN_DRIFTED_SHARE
from tickloom.drift.distances import wasserstein_distances
from tickloom.drift.periods import CURRENT_FROM, Periods, has_enough_rows, sample_counts
from tickloom.errors import NoTrainingRowsError
from tickloom.functions.numbers import null_to_zero
from tickloom.functions.times import (
    DAY,
    EPOCH,
    MILLISECOND,
    add_duration,
    time_bucket_index,
)
from tickloom.model import boosting, promotion, splits, versions
from tickloom.model.boosting import BoostingParams
from tickloom.model.labels import labelled_rows
from tickloom.model.metrics import METRICS, classification_metrics, compare_scores
from tickloom.model.registry import TRAINING_RUNS_SCHEMA, ModelRegistry
from tickloom.model.trees import TreeModel
from tickloom.operators.timespan import get_latest_timestamp
from tickloom.schemas import MODEL_FEATURES, MODEL_VERSIONS_SCHEMA, require_columns
from tickloom.session import (
    MAX_CONCURRENT_ACTIONS,
    checkpoint,
    run_concurrently,
    materialize,
)
from tickloom.sources import files
from tickloom.sources.inputs import create_literal_df
from tickloom.sources.tables import Table

# Time of day (UTC) of the nightly run.
NIGHTLY_AT = timedelta(hours=2)
# A fit uses only one core while building trees, so fits get a higher concurrency limit than other actions.
MAX_CONCURRENT_FITS = 2 * MAX_CONCURRENT_ACTIONS

RETRAINING_DECISIONS_SCHEMA = (
    "as_of timestamp, n_drifted int, triggered boolean, champion_auc double, challenger_auc double, "
    "promote boolean, model_path string"
)
BACKTEST_RESULTS_SCHEMA = "cutoff timestamp, train_rows bigint, test_rows bigint, momentum_auc double, roc_auc double, accuracy double"


@dataclass(frozen=True)
class TrainingRun:
    """A training run. Its id is derived from the model name and `as_of`, so retries get the same id."""

    as_of: datetime
    model_name: str = MODEL_NAME
    params: BoostingParams = BoostingParams()

    @property
    def id(self) -> str:
        """The deterministic run id used in the registry."""
        return uuid.uuid5(
            uuid.NAMESPACE_OID,
            f"{self.model_name}@{self.as_of.astimezone(UTC).isoformat()}",
        ).hex


@dataclass(frozen=True)
class TrainingResult:
    """A run's fitted model, its labelled rows with their `split` column, and its run log entry."""

    run: TrainingRun
    model: TreeModel
    rows: DataFrame
    entry: dict


def train(
    history: DataFrame,
    registry: ModelRegistry,
    run: TrainingRun,
    stop_on_test_rows: bool = False,
) -> TrainingResult:
    """Fit a model on a stratified split of the rows up to `run.as_of`, save it, and log the run.

    Early stopping uses a validation subset of the training set, which keeps test metrics unbiased.
    With `stop_on_test_rows`, trees are fitted on the full training set and the test set selects the best round.
    """
    result = _fit_run(
        _labelled_rows_as_of(history, run.as_of),
        registry.new_model_path(run.id),
        run,
        stop_on_test_rows,
    )
    _log_run(registry, result)
    return result


def nightly_run_times(after: datetime, before: datetime) -> list[datetime]:
    """Return the nightly run times strictly between `after` and `before`."""
    first_run = after + DAY - (after - EPOCH - NIGHTLY_AT) % DAY
    return [
        first_run + offset * DAY for offset in range(-((first_run - before) // DAY))
    ]


def train_and_register(
    history: DataFrame,
    registry: ModelRegistry,
    runs: Sequence[TrainingRun],
    min_improvement: float = 0.0,
) -> None:
    """Fit the runs' models concurrently, then register each one and apply the promotion gate, in order.

    The history is labelled once for all runs. Runs without labelled rows are skipped.
    """
    if not runs:
        return
    spark = registry.spark
    labelled = _labelled_rows_as_of(history, max(run.as_of for run in runs))

    def fit_and_evaluate(run: TrainingRun) -> tuple[TrainingResult, DataFrame | None]:
        result = _fit_run(labelled, registry.new_model_path(run.id), run)
        return result, _held_out_metrics(result) if result.entry["samples"] else None

    fit_tasks = [partial(fit_and_evaluate, run) for run in runs]
    for result, metrics in run_concurrently(
        spark, *fit_tasks, at_once=MAX_CONCURRENT_FITS
    ):
        if metrics is not None:
            log_metrics = partial(
                registry.metrics.upsert, metrics, ["run_id", "metric"]
            )
            run_concurrently(spark, partial(_log_run, registry, result), log_metrics)
            _register(registry, result.run, result.model, min_improvement)


def train_nightly(
    history: DataFrame,
    registry: ModelRegistry,
    as_of: datetime | None = None,
    model_name: str = MODEL_NAME,
    params: BoostingParams = BoostingParams(),
    min_improvement: float = 0.0,
) -> DataFrame:
    """Train a model, register it as a new version, and promote it unless the champion is better.

    Returns a one-row run summary. Training is skipped if the run's version is already registered.
    Raises if there are no labelled rows, or if the model is left without a Production version.
    """
    require_columns(history, ["symbol", "computed_at", "row_id", *MODEL_FEATURES])
    run = TrainingRun(
        as_of or get_latest_timestamp(history, "computed_at"), model_name, params
    )
    run_filter = col("run_id") == run.id
    if registry.versions.read().filter(run_filter).isEmpty():
        train_and_register(history, registry, [run], min_improvement)
        if registry.versions.read().filter(run_filter).isEmpty():
            raise NoTrainingRowsError("there are no labelled rows to train on")
    versions.require_production(registry.versions.read(), model_name)

    decisions = registry.decisions.read().withColumnsRenamed(
        {"challenger_version": "version", "new_stage": "stage"}
    )
    return (
        registry.versions.read()
        .filter(run_filter)
        .select(*versions.VERSION_KEY, "run_id")
        .join(decisions, versions.VERSION_KEY)
        .join(registry.runs.read(), "run_id")
        .join(versions.get_latest_metrics(registry.metrics.read()), "run_id", "left")
        .select(
            "version",
            "run_id",
            "samples",
            "class_balance",
            *METRICS,
            "champion_auc",
            "improvement",
            "stage",
        )
    )


def retrain_on_drift(
    history: DataFrame,
    model_versions: DataFrame,
    output: str,
    as_of: datetime | None = None,
    model_name: str = MODEL_NAME,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """If most features have drifted, fit a challenger on the rows before the last hour and evaluate it on that hour.

    Saves the challenger under `output`, upserts the decision into the `decisions` table there, and returns it.
    """
    periods = Periods.of(history, as_of)
    periods_df = periods.both(history)
    has_min_samples = (
        periods_df.agg(*sample_counts()).select(has_enough_rows()).first()[0]
    )
    n_drifted = (
        wasserstein_distances(periods_df).filter("drifted").count()
        if has_min_samples
        else 0
    )
    triggered = n_drifted / len(MODEL_FEATURES) >= MIN_DRIFTED_SHARE

    labelled = materialize(labelled_rows(history))
    train_df = labelled.filter(col("next_computed_at") < periods.as_of - CURRENT_FROM)
    scores, aucs, model_path = {}, {}, None
    if champion := versions.load_production(model_versions, model_name):
        scores["champion_auc"] = champion.model.probability()
    if triggered and not train_df.isEmpty():
        model_path = files.make_unique_path(
            files.join_path(output, "challengers"), model_name
        )
        scores["challenger_auc"] = boosting.fit(
            train_df, model_path, params
        ).model.probability()
    if scores:
        aucs = dict(
            compare_scores(periods.current(labelled), scores)
            .select("scorer", "roc_auc")
            .collect()
        )

    challenger_auc = aucs.get("challenger_auc")
    decision = {
        "as_of": periods.as_of,
        "n_drifted": n_drifted,
        "triggered": triggered,
        "promote": challenger_auc is not None
        and challenger_auc >= (aucs.get("champion_auc") or 0.0),
        "model_path": model_path,
        **aucs,
    }
    decision_df = create_literal_df(
        history.sparkSession, [decision], RETRAINING_DECISIONS_SCHEMA
    )
    Table(
        history.sparkSession,
        files.join_path(output, "decisions"),
        RETRAINING_DECISIONS_SCHEMA,
    ).upsert(decision_df, ["as_of"])
    return decision_df


def backtest_nights(
    history: DataFrame, output: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Run a walk-forward backtest: fit on the labels known at each nightly cutoff and test on the next 24 hours.

    Momentum alone is evaluated as a baseline. The models are saved in `output`.
    """
    spark = history.sparkSession
    labelled = materialize(labelled_rows(history))

    def previous_night_index(time_col: str) -> Column:
        return time_bucket_index(add_duration(time_col, -NIGHTLY_AT), DAY)

    nights, first_label_night = labelled.agg(
        collect_set(previous_night_index("computed_at")),
        F.min(previous_night_index("next_computed_at")),
    ).first()
    cutoffs = [
        EPOCH + night * DAY + NIGHTLY_AT
        for night in sorted(nights)
        if night > first_label_night
    ]
    results = run_concurrently(
        spark,
        *[
            partial(_backtest_night, labelled, cutoff, output, params)
            for cutoff in cutoffs
        ],
    )
    return create_literal_df(spark, results, BACKTEST_RESULTS_SCHEMA)


def _backtest_night(
    labelled: DataFrame, cutoff: datetime, output: str, params: BoostingParams
) -> dict:
    train_df = labelled.filter(col("next_computed_at") < cutoff)
    test_df = labelled.filter(
        (col("computed_at") >= cutoff) & (col("computed_at") < cutoff + DAY)
    )
    fit_result = boosting.fit(
        train_df,
        files.make_unique_path(
            files.join_path(output, "models"), cutoff.date().isoformat()
        ),
        params,
    )
    scores = {
        "model": fit_result.model.probability(),
        "momentum": null_to_zero("momentum_1m"),
    }
    metrics = {row.scorer: row for row in compare_scores(test_df, scores).collect()}
    model_metrics = metrics["model"]
    return {
        "cutoff": cutoff,
        "train_rows": train_df.count(),
        "test_rows": model_metrics.tp
        + model_metrics.fp
        + model_metrics.tn
        + model_metrics.fn,
        "momentum_auc": metrics["momentum"].roc_auc,
        "roc_auc": model_metrics.roc_auc,
        "accuracy": model_metrics.accuracy,
    }


def _labelled_rows_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the labelled rows available at `as_of`. `next_computed_at` is when each label became available."""
    labelled = labelled_rows(history.filter(col("computed_at") <= as_of))
    return materialize(
        labelled.select("row_id", *MODEL_FEATURES, "label", "next_computed_at")
    )


def _fit_run(
    labelled: DataFrame,
    model_path: str,
    run: TrainingRun,
    stop_on_test_rows: bool = False,
) -> TrainingResult:
    available_df = labelled.filter(col("next_computed_at") <= run.as_of).drop(
        "next_computed_at"
    )
    split_df = splits.split_at_random(available_df, seed=run.params.seed)
    is_train = col("split") == splits.TRAIN
    validation_df = split_df.filter(~is_train) if stop_on_test_rows else None
    fit_result = boosting.fit(
        split_df.filter(is_train), model_path, run.params, validation_df
    )
    sample_stats = split_df.agg(
        count("*").alias("samples"),
        count_if(is_train).alias("train_samples"),
        count_if(~is_train).alias("test_samples"),
        avg("label").alias("class_balance"),
    )
    entry = {
        "run_id": run.id,
        "model_name": run.model_name,
        "as_of": run.as_of,
        "params": json.dumps(asdict(run.params)),
        "features": MODEL_FEATURES,
        "best_round": fit_result.model.tree_count,
        "best_auc": fit_result.curve.best_auc,
        "learning_curve": fit_result.curve.aucs,
        "feature_importance": json.dumps(fit_result.model.split_counts()),
        "model_path": model_path,
        **sample_stats.first().asDict(),
    }
    return TrainingResult(run, fit_result.model, split_df, entry)


def _log_run(registry: ModelRegistry, trained: TrainingResult) -> None:
    registry.runs.upsert(
        create_literal_df(registry.spark, [trained.entry], TRAINING_RUNS_SCHEMA),
        ["run_id"],
    )


def _held_out_metrics(trained: TrainingResult) -> DataFrame:
    test_df = trained.rows.filter(col("split") == splits.TEST).withColumn(
        "score", trained.model.probability()
    )
    metrics = classification_metrics(test_df, ["split"]).unpivot(
        [], list(METRICS), "metric", "metric_value"
    )
    run_metrics = metrics.dropna().withColumns(
        {"run_id": lit(trained.run.id), "logged_at": lit(datetime.now(UTC))}
    )
    return checkpoint(run_metrics)


def _register(
    registry: ModelRegistry, run: TrainingRun, model: TreeModel, min_improvement: float
) -> None:
    """Add the version and apply its promotion decision in one write, so a failure cannot leave a partial update."""
    all_versions = registry.versions.read()
    model_versions = versions.filter_by_model(all_versions, run.model_name)
    entry = {
        "model_name": run.model_name,
        "version": model_versions.agg(null_to_zero(F.max("version")) + 1).first()[0],
        "stage": versions.UNSTAGED,
        "run_id": run.id,
        "created_ms": (datetime.now(UTC) - EPOCH) // MILLISECOND,
        "status": "READY",
        "nodes": [node._asdict() for node in model.nodes],
    }
    new_version = create_literal_df(registry.spark, [entry], MODEL_VERSIONS_SCHEMA)
    decision = checkpoint(
        promotion.evaluate_promotion_gate(
            model_versions.unionByName(new_version),
            registry.metrics.read(),
            min_improvement,
        )
    )
    registry.decisions.upsert(decision, promotion.DECISION_KEY)
    registry.versions.merge(
        new_version,
        lambda existing_df: promotion.apply_decisions(
            existing_df.unionByName(new_version), decision
        ),
    )
