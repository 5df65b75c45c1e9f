"""Tests for train/test splits, model fitting and registration, using held-out AUC and registry contents."""

import json
import random
from dataclasses import asdict
from itertools import batched
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    at,
    make_df,
    collect_by_key,
    pairwise_auc,
    collect_records,
    run_sql,
    write_table,
)
from tickloom.defaults import SEED
from tickloom.errors import NoTrainingRowsError, SchemaError
from tickloom.functions import kernels
from tickloom.functions.numbers import deterministic_uniform
from tickloom.jobs import training as jobs
from tickloom.model import boosting, labels, splits
from tickloom.model.registry import ModelRegistry
from tickloom.model.trees import TreeModel
from tickloom.model.versions import load_production
from tickloom.plans import training
from tickloom.plans.shared_sql import LABELLED
from tickloom.schemas import FEATURE_HISTORY_SCHEMA, MODEL_FEATURES
from tickloom.session import run_concurrently
from tickloom.sources.inputs import read_table

FAST_PARAMS = boosting.BoostingParams(max_trees=2, max_depth=3)


def momentum_auc(rows: list[dict]) -> float:
    return pairwise_auc([(row["momentum_1m"] or 0, row["label"]) for row in rows])


def test_labelling_error_lists_missing_columns(spark):
    history_df = make_df(spark, [], FEATURE_HISTORY_SCHEMA).drop(
        "vwap_10m", "momentum_1m", "current_price"
    )
    with pytest.raises(SchemaError, match="momentum_1m, vwap_10m$"):
        labels.labelled_rows(history_df)


def test_held_out_auc_is_close_to_momentum_baseline(spark, sample_dir):
    scored, (nightly,) = run_concurrently(
        spark,
        lambda: collect_by_key(
            training.train_direction_model(spark, sample_dir), "row_id"
        ),
        lambda: collect_records(training.nightly_training_job(spark, sample_dir)),
    )
    labelled = run_sql(LABELLED, sample_dir).to_pylist()
    assert {row["row_id"]: row["label"] for row in labelled} == {
        key: row["label"] for key, row in scored.items()
    }
    for row in scored.values():
        assert 0 < row["probability"] < 1 and row["prediction"] == (
            row["probability"] >= 0.5
        )
    test_rows = [row for row in labelled if scored[row["row_id"]]["split"] == "test"]
    model_auc = pairwise_auc(
        [(scored[row["row_id"]]["probability"], row["label"]) for row in test_rows]
    )
    assert model_auc >= momentum_auc(test_rows) - 0.05
    assert nightly["roc_auc"] == pytest.approx(model_auc)


def test_backtest_auc_is_close_to_momentum_baseline(spark, data_root):
    folds = collect_records(
        training.walk_forward_backtest(spark, str(data_root / "sf0.1"))
    )
    large_folds = [
        fold for fold in folds if min(fold["train_rows"], fold["test_rows"]) >= 20_000
    ]
    assert large_folds and all(
        fold["roc_auc"] >= fold["momentum_auc"] - 0.08 for fold in large_folds
    )


def make_history_with_interaction(spark):
    """Generate synthetic history where price tends to follow momentum at high volatility and reverse otherwise."""
    rng, price, rows = random.Random(5), 1000.0, []
    for row_id in range(1500):
        momentum = rng.gauss(0, 1)
        volatility = rng.random()
        features = {
            "avg_price_5m": price,
            "momentum_1m": momentum,
            "volatility_10m": volatility,
        }
        rows.append(
            {"row_id": row_id, "symbol": "A", "computed_at": at(row_id), **features}
        )
        price += (
            1 if ((momentum > 0) == (volatility > 0.3)) == (rng.random() < 0.85) else -1
        )
    return make_df(spark, rows, FEATURE_HISTORY_SCHEMA)


def test_early_stopping_respects_patience_and_keeps_best_round(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    params = boosting.BoostingParams()
    trained = jobs.train(
        make_history_with_interaction(spark),
        registry,
        jobs.TrainingRun(at(hours=1), params=params),
        True,
    )
    (run,), curve = collect_records(registry.runs.read()), collect_records(
        registry.learning_curves().orderBy("boost_round")
    )
    aucs = [row["roc_auc"] for row in curve if row["roc_auc"] is not None]
    best_round = aucs.index(max(aucs)) + 1
    assert len(aucs) == best_round + params.patience < len(curve) == params.max_trees
    assert [row["kept"] for row in curve] == [
        index < best_round for index in range(params.max_trees)
    ]

    model = boosting.load(spark, run["model_path"])
    test_rows = collect_records(
        trained.rows.filter("split = 'test'").withColumn("p", model.probability())
    )
    assert (model.tree_count, run["best_round"], run["best_auc"]) == (
        best_round,
        best_round,
        max(aucs),
    )
    assert pairwise_auc(
        [(row["p"], row["label"]) for row in test_rows]
    ) == pytest.approx(max(aucs))
    assert max(aucs) > momentum_auc(test_rows) + 0.1

    ranked = sorted(
        collect_records(registry.feature_importance()), key=itemgetter("position")
    )
    counts = {row["feature"]: row["splits"] for row in ranked}
    assert counts == model.split_counts() and counts["momentum_1m"] > 0
    assert list(counts) == sorted(
        MODEL_FEATURES, key=lambda name: (-counts[name], name)
    )
    assert [row["importance"] for row in ranked] == [
        count / sum(counts.values()) for count in counts.values()
    ]


def test_each_stump_uses_best_split_and_newton_step_with_shrinkage():
    rng = np.random.default_rng(6)
    features = rng.integers(8, size=(2, 400)).astype(float)
    targets = (rng.random(400) < features.sum(axis=0) / 16).astype(int)
    params = boosting.BoostingParams(
        max_depth=1, row_share=1, feature_share=1, learning_rate=0.5, min_leaf_rows=70
    )
    trainer = kernels.make_tree_trainer(
        ["a", "b"], 4, SimpleNamespace(**asdict(params))
    )
    nodes = trainer(
        pa.table(
            {"row_id": range(400), "a": features[0], "b": features[1], "label": targets}
        )
    ).to_pylist()

    expected_margins = np.full(400, np.log((targets.sum() + 1) / (401 - targets.sum())))
    actual_margins = np.zeros(400)
    for root, left, right in batched(nodes, 3):
        probs = 1 / (1 + np.exp(-expected_margins))
        left_masks = {
            (name, threshold): column <= threshold
            for name, column in zip("ab", features)
            for threshold in range(1, 6)
        }
        split_stats = {
            split: [
                ((targets - probs)[mask].sum(), (probs * (1 - probs))[mask].sum() + 1)
                for mask in (left_mask, ~left_mask)
            ]
            for split, left_mask in left_masks.items()
        }
        best_split = max(
            split_stats,
            key=lambda split: sum(grad**2 / hess for grad, hess in split_stats[split]),
        )
        assert (root["feature"], root["threshold"]) == best_split
        expected_margins += np.where(
            left_masks[best_split],
            *[0.5 * grad / hess for grad, hess in split_stats[best_split]],
        )
        actual_margins += np.where(
            left_masks[best_split], left["leaf_value"], right["leaf_value"]
        )
        assert actual_margins == pytest.approx(expected_margins)


def test_fit_handles_single_row(spark, tmp_path):
    df = make_df(spark, [{"row_id": 1}], FEATURE_HISTORY_SCHEMA).withColumn(
        "label", lit(1)
    )
    model = boosting.fit(df, str(tmp_path / "model")).model
    assert set(model.split_counts().values()) == {0}
    assert df.select(model.probability()).first()[0] > 0.5


def test_empty_history_yields_no_scores_and_zero_feature_importance(spark, tmp_path):
    write_table(tmp_path, "feature_history", [], FEATURE_HISTORY_SCHEMA)
    assert training.train_direction_model(spark, str(tmp_path)).isEmpty()
    assert training.best_round_training_job(spark, str(tmp_path)).isEmpty()
    importance_df = training.trained_feature_importance(spark, str(tmp_path))
    assert importance_df.select("splits", "importance").collect() == [(0, 0)] * 5


def test_nightly_run_fails_without_labelled_rows(spark, tmp_path):
    history_df = make_df(
        spark,
        [{"row_id": 1, "symbol": "A", "avg_price_5m": 1.0, "computed_at": at()}],
        FEATURE_HISTORY_SCHEMA,
    )
    with pytest.raises(NoTrainingRowsError):
        jobs.train_nightly(history_df, ModelRegistry(spark, str(tmp_path)))


def test_random_split_holds_out_lowest_draws_without_shuffle(spark, whole_and_split):
    ids = (col("id") % 3001).alias("row_id")
    labelled_df = (
        spark.range(3 * 3001)
        .select(ids)
        .withColumn("label", (col("row_id") % 3 == 0).cast("int"))
    )
    split_df = splits.split_at_random(labelled_df)
    assert "Exchange" not in split_df._jdf.queryExecution().executedPlan().toString()
    rows = collect_records(
        split_df.withColumn(
            "draw", deterministic_uniform("row_id", SEED, "split")
        ).orderBy("draw", "split")
    )
    for label, (test_count, train_count) in {0: (1200, 4800), 1: (601, 2402)}.items():
        assert [row["split"] for row in rows if row["label"] == label] == [
            "test"
        ] * test_count + ["train"] * train_count


def test_warm_start_matches_uninterrupted_boosting():
    rng = np.random.default_rng(8)
    features = rng.random((5, 2000))
    targets = (rng.random(2000) < features.mean(axis=0)).astype(int)
    sample = pa.table(
        {"row_id": range(2000), **dict(zip(MODEL_FEATURES, features)), "label": targets}
    )

    def train_trees(
        num_trees: int, existing_trees: kernels.LeafIndex | None = None
    ) -> list[tuple]:
        trainer = kernels.make_tree_trainer(
            MODEL_FEATURES,
            num_trees,
            SimpleNamespace(**asdict(boosting.BoostingParams())),
            existing_trees,
        )
        return [tuple(node.values()) for node in trainer(sample).to_pylist()]

    assert train_trees(4) + train_trees(
        9, TreeModel(train_trees(4)).index
    ) == train_trees(9)


def test_multiple_runs_label_once_and_exclude_future_rows(spark, tmp_path, monkeypatch):
    labelling_calls = []
    registry = ModelRegistry(spark, str(tmp_path))
    monkeypatch.setattr(
        jobs,
        "labelled_rows",
        lambda df: labelling_calls.append(df) or labels.labelled_rows(df),
    )
    runs = [
        jobs.TrainingRun(at(seconds), params=FAST_PARAMS) for seconds in (0, 500, 1000)
    ]
    jobs.train_and_register(make_history_with_interaction(spark), registry, runs)
    assert len(labelling_calls) == 1
    sample_counts = {
        run["as_of"]: (run["samples"], run["test_samples"])
        for run in collect_records(registry.runs.read())
    }
    assert sample_counts == {at(500): (500, 100), at(1000): (1000, 200)}
