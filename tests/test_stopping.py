"""Tests for learning curves against pairwise AUC, with and without range partitioning of each round's scores."""

import random

import pytest
from pyspark.sql.functions import col, rand

from tests.support import make_df, pairwise_auc
from tickloom.functions import kernels
from tickloom.model import stopping
from tickloom.model.stopping import AucCurve, learning_curve
from tickloom.model.trees import Node, TreeModel
from tickloom.schemas import MODEL_FEATURES
from tickloom.session import materialize

LABELLED_SCHEMA = ", ".join(
    [*(f"{name} double" for name in MODEL_FEATURES), "label int"]
)
STEPS = dict(zip(MODEL_FEATURES, (1.0, 0.5, -0.25)))
MODEL = TreeModel(
    node
    for tree, (name, leaf_value) in enumerate(STEPS.items())
    for node in (
        Node(tree, 0, name, 0.5, 1, 2),
        Node(tree, 1, leaf_value=0.0),
        Node(tree, 2, leaf_value=leaf_value),
    )
)


def test_auc_per_round_matches_pairwise_auc(spark, whole_and_split):
    rng = random.Random(4)
    rows = [
        {name: rng.choice([None, 0.5, 1.0]) for name in MODEL_FEATURES}
        for _ in range(150)
    ]
    rows = [
        row | {"label": int(rng.random() < 0.3 + 0.4 * (row[MODEL_FEATURES[0]] or 0))}
        for row in rows
    ]

    def compute_margin(row: dict, n_trees: int) -> float:
        return sum(
            leaf_value
            for name, leaf_value in list(STEPS.items())[:n_trees]
            if row[name] == 1.0
        )

    expected = [
        pairwise_auc([(compute_margin(row, n_trees), row["label"]) for row in rows])
        for n_trees in (1, 2, 3)
    ]
    curve = learning_curve(
        make_df(spark, rows, LABELLED_SCHEMA).repartition(3), MODEL, patience=2
    )
    assert list(curve.aucs) == pytest.approx(expected)


def test_single_class_gives_null_aucs_and_empty_input_gives_empty_curve(spark):
    assert learning_curve(
        make_df(spark, [{"label": 1}], LABELLED_SCHEMA), MODEL
    ) == AucCurve((None,) * 3)
    assert learning_curve(make_df(spark, [], LABELLED_SCHEMA), MODEL) == AucCurve()


@pytest.mark.parametrize("size", [3000, 12_000])
def test_scores_per_ranking_task_stay_bounded_as_input_grows(spark, monkeypatch, size):
    rng, nodes = random.Random(7), []
    for tree in range(30):
        nodes.append(Node(tree, 0, MODEL_FEATURES[tree % 5], rng.random(), 1, 2))
        nodes += [Node(tree, leaf, leaf_value=rng.random()) for leaf in (1, 2)]
    features = [
        rand(100 * seed).alias(name) for seed, name in enumerate(MODEL_FEATURES)
    ]
    labelled_df = materialize(
        spark.range(size).select(*features, (col("id") % 2).alias("label"))
    )
    expected_curve = learning_curve(labelled_df, TreeModel(nodes), patience=30)

    original_range_pairs = kernels.range_pairs
    range_sizes = []

    def range_pairs_with_size_check(score_counts):
        # Each task has its own copy of `range_sizes`.
        range_sizes.append(len(score_counts["scores"].combine_chunks().flatten()))
        if range_sizes[-1] > 1500 or sum(range_sizes) > 20_000:
            raise MemoryError(f"a task was given ranges of {range_sizes} scores")
        return original_range_pairs(score_counts)

    monkeypatch.setattr(kernels, "range_pairs", range_pairs_with_size_check)
    monkeypatch.setattr(stopping, "max_group_rows", lambda _: 500)
    monkeypatch.setattr(stopping, "_SCORES_PER_TASK", 10_000)
    assert learning_curve(labelled_df, TreeModel(nodes), patience=30) == expected_curve
