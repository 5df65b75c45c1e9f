"""Model registry storage: tables of versions, training runs and run metrics, plus model artifacts."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    from_json,
    get_json_object,
    isnotnull,
    lit,
    row_number,
    sequence,
    try_element_at,
)

from tickloom.functions.numbers import ratio_or_zero
from tickloom.model.promotion import GATE_DECISIONS_SCHEMA
from tickloom.schemas import MODEL_VERSIONS_SCHEMA, RUN_METRICS_SCHEMA
from tickloom.sources import files
from tickloom.sources.inputs import get_table_path
from tickloom.sources.tables import Table

TRAINING_RUNS_SCHEMA = (
    "run_id string, model_name string, as_of timestamp, params string, features array<string>, "
    "samples bigint, train_samples bigint, test_samples bigint, class_balance double, "
    "best_round int, best_auc double, learning_curve array<double>, feature_importance string, model_path string"
)


class ModelRegistry:
    """A folder-backed registry. Its table names match a data folder's, so reports can read it as one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.versions = self.table("model_versions", MODEL_VERSIONS_SCHEMA)
        self.metrics = self.table("run_metrics", RUN_METRICS_SCHEMA)
        self.runs = self.table("training_runs", TRAINING_RUNS_SCHEMA)
        self.decisions = self.table("gate_decisions", GATE_DECISIONS_SCHEMA)

    def table(self, name: str, schema: str) -> Table:
        """Return the registry table with the given name and schema."""
        return Table(self.spark, get_table_path(self.folder, name), schema)

    def open(
        self, versions: DataFrame | None = None, run_metrics: DataFrame | None = None
    ) -> Self:
        """Recover interrupted writes and seed any uninitialised tables from the given DataFrames."""
        for table in (self.versions, self.metrics, self.runs, self.decisions):
            table.recover()
        for table, seed_df in ((self.versions, versions), (self.metrics, run_metrics)):
            if seed_df is not None and not table.is_written():
                table.replace(seed_df)
        return self

    def new_model_path(self, run_id: str) -> str:
        """Return a unique model artifact path for one attempt of a run."""
        return files.make_unique_path(files.join_path(self.folder, "models"), run_id)

    def feature_importance(self) -> DataFrame:
        """Return each feature's split count, share of splits and rank for every logged run."""
        split_counts = explode(
            from_json("feature_importance", "map<string,bigint>")
        ).alias("feature", "splits")
        run_window = Window.partitionBy("run_id")
        importance_columns = {
            "importance": ratio_or_zero("splits", F.sum("splits").over(run_window)),
            "position": row_number().over(
                run_window.orderBy(desc("splits"), "feature")
            ),
        }
        return (
            self.runs.read()
            .select("run_id", split_counts)
            .withColumns(importance_columns)
        )

    def learning_curves(self) -> DataFrame:
        """Return the validation AUC (null after early stopping) and whether the tree was kept, per run and round."""
        max_trees = get_json_object("params", "$.max_trees").cast("int")
        boost_round = col("boost_round")
        rounds = self.runs.read().withColumn(
            "boost_round", explode(sequence(lit(1), max_trees))
        )
        return rounds.select(
            "run_id",
            boost_round,
            col("train_samples").alias("train_rows"),
            col("test_samples").alias("test_rows"),
            try_element_at("learning_curve", boost_round).alias("roc_auc"),
            (boost_round <= col("best_round")).alias("kept"),
        ).filter(isnotnull("best_auc"))
