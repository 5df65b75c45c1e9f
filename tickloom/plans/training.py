"""Queries that label and split the feature history, and train models on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.jobs import training
from tickloom.model import labels, splits
from tickloom.model.metrics import DECISION_THRESHOLD
from tickloom.model.registry import ModelRegistry
from tickloom.operators.timespan import get_latest_timestamp
from tickloom.schemas import MODEL_FEATURES
from tickloom.session import materialize
from tickloom.sources.files import create_scratch_dir
from tickloom.sources.inputs import read_table, read_tables


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set, labelled by whether the average price rises in the symbol's next feature row."""
    labelled_df = labels.labelled_rows(read_table(spark, data_dir, "feature_history"))
    return labelled_df.select(
        "row_id", "symbol", "computed_at", *MODEL_FEATURES, "next_avg_price", "label"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of UP labels, per symbol and overall."""
    return labels.label_balance(read_table(spark, data_dir, "feature_history"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split, stratified by label."""
    labelled_df = labels.labelled_rows(read_table(spark, data_dir, "feature_history"))
    return splits.split_at_random(materialize(labelled_df.select("row_id", "label")))


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chronological 80/20 split, flagging training rows whose label leaks data from the test period."""
    return splits.split_by_time(
        labels.labelled_rows(read_table(spark, data_dir, "feature_history"))
    )


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the direction model and return its predicted probability for every training and held-out row."""
    _, result = _train(spark, data_dir)
    scored_df = result.rows.select(
        "row_id", "label", "split", result.model.probability().alias("probability")
    )
    return scored_df.withColumn(
        "prediction", (col("probability") >= DECISION_THRESHOLD).cast("int")
    )


def trained_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the direction model and rank the features by the number of tree splits that use them."""
    registry, _ = _train(spark, data_dir)
    return registry.feature_importance().drop("run_id")


def best_round_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping on held-out AUC, save the best round's model, and return the learning curve."""
    registry, _ = _train(spark, data_dir, stop_on_test_rows=True)
    return registry.learning_curves().drop("run_id")


def nightly_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly training job against a copy of the registry and return the run summary."""
    history_df, versions_df, metrics_df = read_tables(
        spark, data_dir, "feature_history", "model_versions", "run_metrics"
    )
    return training.train_nightly(
        history_df,
        ModelRegistry(spark, create_scratch_dir(spark, "registry")).open(
            versions_df, metrics_df
        ),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each past night's model on the following day's data."""
    return training.backtest_nights(
        read_table(spark, data_dir, "feature_history"),
        create_scratch_dir(spark, "backtest"),
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether drift triggers retraining, and whether the challenger beats the champion on the drifted hour."""
    history_df, versions_df = read_tables(
        spark, data_dir, "feature_history", "model_versions"
    )
    return training.retrain_on_drift(
        history_df, versions_df, create_scratch_dir(spark, "retraining")
    ).drop("model_path")


def _train(
    spark: SparkSession, data_dir: str, stop_on_test_rows: bool = False
) -> tuple[ModelRegistry, training.TrainingResult]:
    history_df = read_table(spark, data_dir, "feature_history")
    registry = ModelRegistry(spark, create_scratch_dir(spark, "registry"))
    return registry, training.train(
        history_df,
        registry,
        training.TrainingRun(get_latest_timestamp(history_df, "computed_at")),
        stop_on_test_rows,
    )
