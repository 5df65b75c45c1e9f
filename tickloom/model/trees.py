"""Boosted tree models, stored as flat rows of nodes, and their scoring functions.

A model has thousands of nodes. A single CASE expression would exceed the JVM's method size limit for
compilation, so rows are scored with NumPy instead, one Arrow batch at a time. The trees are not
traversed: each feature value masks out a set of leaves, leaving one leaf per tree (based on
QuickScorer, Lucchese et al., SIGIR 2015).
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, pandas_udf, struct

from tickloom.functions import kernels
from tickloom.functions.numbers import null_to_zero
from tickloom.schemas import MODEL_FEATURES

ROOT = 0
_WORD_BITS = 64


class Node(NamedTuple):
    """A split node (left if `feature` <= `threshold`, else right), or a leaf if `feature` is None."""

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


class _Leaf(NamedTuple):
    """A leaf's value and its per-feature bounds: `above` (exclusive) and `up_to` (inclusive)."""

    above: np.ndarray
    up_to: np.ndarray
    value: float


class TreeModel:
    """A classifier whose log-odds of UP are the sum of the leaf values that a row reaches.

    Null features are imputed with 0 in both training and scoring.
    """

    def __init__(self, nodes: Iterable[Sequence]) -> None:
        self.nodes = [Node(*node) for node in nodes]
        nodes_by_tree = defaultdict(dict)
        for node in self.nodes:
            nodes_by_tree[node.tree][node.node] = node
        self.tree_count = len(nodes_by_tree)
        self.index = _build_leaf_index(
            [
                _collect_leaves(nodes_by_tree[tree_id])
                for tree_id in sorted(nodes_by_tree)
            ]
        )

    def first_trees(self, num_trees: int) -> "TreeModel":
        """Return the model truncated to its first `num_trees` trees."""
        tree_ids = set(sorted({node.tree for node in self.nodes})[:num_trees])
        return TreeModel(node for node in self.nodes if node.tree in tree_ids)

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each model feature."""
        counts = Counter(node.feature for node in self.nodes)
        return {name: counts[name] for name in MODEL_FEATURES}

    def probability(self) -> Column:
        """Return the probability of UP, computed from the model feature columns."""
        return probability_by_choice([self], lit(0))

    def staged_margins(self, rounds: slice = slice(None)) -> Column:
        """Return an array of the cumulative log-odds after each tree, optionally limited to `rounds`."""
        leaf_index = self.index

        @pandas_udf("array<double>")
        def predict_margins(features: pd.DataFrame) -> pd.Series:
            return pd.Series(
                list(kernels.tree_margins(leaf_index, features.to_numpy())[:, rounds])
            )

        return predict_margins(struct(*model_inputs()))


def probability_by_choice(models: Sequence[TreeModel], model_index: Column) -> Column:
    """Return the probability of UP from `models[model_index]`, or null if out of range. Rows are read once."""
    leaf_indexes = [model.index for model in models]

    @pandas_udf("double")
    def predict_margin(features: pd.DataFrame, model_indexes: pd.Series) -> pd.Series:
        margins = np.full(len(model_indexes), np.nan)
        for i, leaf_index in enumerate(leaf_indexes):
            row_mask = model_indexes.to_numpy() == i
            margins[row_mask] = kernels.tree_margins(
                leaf_index, features.to_numpy()[row_mask]
            )[:, -1]
        return pd.Series(margins)

    return 1 / (1 + exp(-predict_margin(struct(*model_inputs()), model_index)))


def model_inputs() -> list[Column]:
    """Return the model feature columns as doubles, with nulls replaced by 0."""
    return [null_to_zero(name).cast("double").alias(name) for name in MODEL_FEATURES]


def _collect_leaves(tree: dict[int, Node]) -> list[_Leaf]:
    unvisited, leaves = dict(tree), []
    unbounded = np.full(len(MODEL_FEATURES), np.inf)
    stack = [(ROOT, -unbounded, unbounded)]
    while stack:
        node_id, lower, upper = stack.pop()
        if node_id not in unvisited:
            raise ValueError(
                f"a stored tree is damaged: its node {node_id} is missing or is reached twice"
            )
        node = unvisited.pop(node_id)
        if node.feature is None:
            leaves.append(_Leaf(lower, upper, node.leaf_value))
            continue
        feature_mask = np.arange(len(MODEL_FEATURES)) == MODEL_FEATURES.index(
            node.feature
        )
        stack.append(
            (
                node.left_node,
                lower,
                np.where(feature_mask, np.minimum(upper, node.threshold), upper),
            )
        )
        stack.append(
            (
                node.right_node,
                np.where(feature_mask, np.maximum(lower, node.threshold), lower),
                upper,
            )
        )
    return leaves


def _build_leaf_index(trees: list[list[_Leaf]]) -> kernels.LeafIndex:
    words = [word for leaves in trees for word in batched(leaves, _WORD_BITS)]
    # Unused bits keep empty intervals, so they never match.
    lower = np.full((len(words), _WORD_BITS, len(MODEL_FEATURES)), np.inf)
    upper = lower.copy()
    leaf_values = np.zeros((len(words), _WORD_BITS + 1))
    for word_index, word in enumerate(words):
        used_bits = np.s_[word_index, : len(word)]
        lower[used_bits], upper[used_bits], leaf_values[used_bits] = zip(*word)

    thresholds, leaf_masks = [], []
    for feature_lower, feature_upper in zip(
        np.moveaxis(lower, -1, 0), np.moveaxis(upper, -1, 0)
    ):
        edges = np.union1d(np.union1d(feature_lower, feature_upper), [np.inf])
        in_bounds = (feature_lower < edges[:, None, None]) & (
            edges[:, None, None] <= feature_upper
        )
        thresholds.append(edges)
        leaf_masks.append(
            np.packbits(in_bounds, axis=-1, bitorder="little").view("<u8")[..., 0]
        )
    last_word_indexes = (
        np.cumsum([math.ceil(len(leaves) / _WORD_BITS) for leaves in trees]) - 1
    )
    return kernels.LeafIndex(thresholds, leaf_masks, leaf_values, last_word_indexes)
