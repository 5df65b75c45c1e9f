"""Early stopping: evaluate a model's ROC AUC after each boosting round until it stops improving."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tickloom.defaults import SEED
from tickloom.functions import kernels
from tickloom.model.trees import TreeModel, model_inputs
from tickloom.session import max_group_rows

PATIENCE = 20

_ROUND_SCORES_SCHEMA = "tree long, ups array<double>, downs array<double>"
_RANGE_SCORES_SCHEMA = (
    "tree long, range long, label long, scores array<double>, counts array<int>"
)
_RANGE_PAIRS_SCHEMA = "tree long, range long, ups long, downs long, pairs_won double"
_SAMPLES_PER_RANGE = 30
# Each (score, count) pair takes 12 bytes, so a ranking task holds about 50 MB.
_SCORES_PER_TASK = 4_000_000


@dataclass(frozen=True)
class AucCurve:
    """The ROC AUC after each boosting round. All values are None unless both classes are present."""

    aucs: tuple[float | None, ...] = ()

    @property
    def best_round(self) -> int:
        """The earliest round (1-based) with the highest AUC, or 0 if the curve is empty."""
        return 1 + max(
            range(len(self.aucs)), key=lambda i: self.aucs[i] or 0.0, default=-1
        )

    @property
    def best_auc(self) -> float | None:
        """The AUC of the best round."""
        return self.aucs[self.best_round - 1] if self.aucs else None

    def has_stalled(self, patience: int) -> bool:
        """Return True if the AUC has not improved in the last `patience` rounds."""
        return len(self.aucs) - self.best_round >= patience


def learning_curve(
    labelled: DataFrame,
    model: TreeModel,
    patience: int = PATIENCE,
    curve: AucCurve = AucCurve(),
) -> AucCurve:
    """Compute the AUC on all rows, in growing batches of rounds, until early stopping or the last tree.

    `labelled` should be materialized. Pass `curve` to resume after rounds that are already evaluated.
    """
    compute_aucs = (
        _aucs_by_round
        if labelled.count() <= max_group_rows(labelled.sparkSession)
        else _aucs_by_range
    )
    while (start := len(curve.aucs)) < model.tree_count:
        rounds = range(start, min(2 * start + patience, model.tree_count))
        round_aucs = sorted(compute_aucs(labelled, model, rounds).collect())
        if not round_aucs:
            break
        for _, auc in round_aucs:
            curve = AucCurve((*curve.aucs, auc))
            if curve.has_stalled(patience):
                return curve
    return curve


def _aucs_by_round(labelled: DataFrame, model: TreeModel, rounds: range) -> DataFrame:
    """Compute the AUC per round when a round's scores fit in one task. Rounds are ranked in parallel."""
    score_batches = partial(kernels.scores_by_round, index=model.index, rounds=rounds)
    scores = labelled.select(*model_inputs(), "label").mapInArrow(
        score_batches, _ROUND_SCORES_SCHEMA
    )
    return scores.groupBy("tree").applyInArrow(
        kernels.round_auc, "tree long, roc_auc double"
    )


def _aucs_by_range(labelled: DataFrame, model: TreeModel, rounds: range) -> DataFrame:
    """Compute the same AUCs as `_aucs_by_round` at any scale by range-partitioning each round's scores.

    Larger inputs increase the number of ranges and ranking tasks, not their size. Tied scores are
    pre-aggregated before the shuffle to avoid skew in early rounds, which have few distinct scores.
    """
    spark = labelled.sparkSession
    row_count = labelled.count()
    score_batches = partial(
        kernels.scores_by_range,
        index=model.index,
        cuts=_estimate_score_boundaries(labelled, model, rounds),
    )
    scores = labelled.select(*model_inputs(), "label").mapInArrow(
        score_batches, _RANGE_SCORES_SCHEMA
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count * len(rounds) / _SCORES_PER_TASK),
    )
    groups = scores.repartition(num_partitions, "tree", "range").groupBy(
        "tree", "range"
    )
    range_stats = groups.applyInArrow(kernels.range_pairs, _RANGE_PAIRS_SCHEMA)

    ups = col("ups").cast("double")
    downs = col("downs")
    downs_below = F.sum(downs).over(Window.partitionBy("tree").orderBy("range")) - downs
    pair_counts = range_stats.withColumn(
        "pairs_won", col("pairs_won") + ups * downs_below
    )
    return pair_counts.groupBy("tree").agg(
        try_divide(F.sum("pairs_won"), F.sum(ups) * F.sum(downs)).alias("roc_auc")
    )


def _estimate_score_boundaries(
    labelled: DataFrame, model: TreeModel, rounds: range
) -> dict[int, np.ndarray]:
    """Estimate per-round boundaries giving about `max_group_rows` scores per range. They do not affect the AUC."""
    max_rows = max_group_rows(labelled.sparkSession)
    step = min(_SAMPLES_PER_RANGE, max_rows)
    sample = labelled.select(*model_inputs()).sample(step / max_rows, SEED).toArrow()
    margins = kernels.tree_margins(
        model.index, np.column_stack([column.to_numpy() for column in sample.columns])
    )
    return {tree: np.unique(np.sort(margins[:, tree])[step::step]) for tree in rounds}
