"""Train the gradient-boosted direction model with early stopping.

Spark labels, splits and samples the rows, and evaluates every round on the full validation set. The trees
are trained on the bounded sample in a single task. Spark ML's boosting is not used because it runs a job
per level of each tree, applies no shrinkage to its first tree, and cannot stop early on AUC.
"""

from dataclasses import asdict, dataclass
from fractions import Fraction
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.defaults import SEED
from tickloom.functions import kernels
from tickloom.functions.numbers import deterministic_uniform
from tickloom.model import splits
from tickloom.model.stopping import PATIENCE, AucCurve, learning_curve
from tickloom.model.trees import ROOT, Node, TreeModel, model_inputs
from tickloom.schemas import MODEL_FEATURES, NODE_FIELDS
from tickloom.session import materialize


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for tree training and early stopping.

    Boosting stops once the validation ROC AUC has not improved for `patience` trees, or at `max_trees`.
    Inputs with more than `max_training_rows` labelled rows are randomly downsampled to about that size.
    `leaf_penalty` must be positive and regularizes the values of small leaves toward zero.
    """

    max_trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 6
    min_leaf_rows: int = 20
    leaf_penalty: float = 1.0
    row_share: float = 0.8
    feature_share: float = 0.8
    validation_share: float = 0.2
    patience: int = PATIENCE
    max_training_rows: int = 1_000_000
    seed: int = SEED


@dataclass(frozen=True)
class FitResult:
    """A model truncated at its best round, and the validation curve used to select that round."""

    model: TreeModel
    curve: AucCurve


def fit(
    training: DataFrame,
    model_path: str,
    params: BoostingParams = BoostingParams(),
    validation: DataFrame | None = None,
) -> FitResult:
    """Fit boosted trees to materialized, labelled rows, and save the trees up to the best round to a new path.

    If `validation` is omitted, a stratified holdout is used. If validation cannot distinguish between
    rounds, the first is selected. With no training rows, the model always predicts 0.5.
    """
    sample_fraction = params.max_training_rows / max(training.count(), 1)
    training = training.filter(
        deterministic_uniform("row_id", params.seed, "sample") < sample_fraction
    )
    if validation is None:
        holdout_fraction = Fraction(params.validation_share).limit_denominator()
        split_rows = splits.split_at_random(
            materialize(training.select("row_id", *MODEL_FEATURES, "label")),
            holdout_fraction,
        )
        training, validation = (
            split_rows.filter(col("split") == split)
            for split in (splits.TRAIN, splits.TEST)
        )
    result = _fit_with_early_stopping(training, validation, params)
    nodes = pa.Table.from_pylist([node._asdict() for node in result.model.nodes])
    training.sparkSession.createDataFrame(nodes, NODE_FIELDS).coalesce(1).write.parquet(
        model_path
    )
    return result


def load(spark: SparkSession, model_path: str) -> TreeModel:
    """Load a model from the node table saved by `fit`."""
    return TreeModel(sorted(spark.read.parquet(model_path).collect()))


def _fit_with_early_stopping(
    training: DataFrame, validation: DataFrame, params: BoostingParams
) -> FitResult:
    """Train a small ensemble first, since most runs stop early. Resume from its trees and curve if needed."""
    sample = training.select("row_id", *model_inputs(), "label").groupBy(lit("sample"))
    nodes, model, curve = [], None, AucCurve()
    for n_trees in sorted(
        {min(3 * params.patience, params.max_trees), params.max_trees}
    ):
        train_trees = kernels.make_tree_trainer(
            MODEL_FEATURES,
            n_trees,
            SimpleNamespace(**asdict(params)),
            model and model.index,
        )
        nodes += sample.applyInArrow(train_trees, NODE_FIELDS).collect()
        if not nodes:
            return FitResult(TreeModel([Node(0, ROOT, leaf_value=0.0)]), AucCurve())
        model = TreeModel(sorted(nodes))
        curve = learning_curve(validation, model, params.patience, curve)
        if curve.best_auc is None or curve.has_stalled(params.patience):
            break
    return FitResult(model.first_trees(max(curve.best_round, 1)), curve)
