"""End-to-end pipeline job: ingestion, live features, drift checks, retraining and serving."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, unix_micros

from tickloom.functions.times import EPOCH, HOUR, slot_start, to_micros
from tickloom.jobs.drift import DriftReportStore
from tickloom.jobs.training import TrainingRun, nightly_run_times, train_and_register
from tickloom.model import scoring, versions
from tickloom.model.boosting import BoostingParams
from tickloom.model.promotion import STARTUP_MICROS
from tickloom.model.registry import ModelRegistry
from tickloom.operators.timespan import get_latest_timestamp, get_time_bounds
from tickloom.session import run_concurrently
from tickloom.sources import files
from tickloom.sources.daily import TimeRange
from tickloom.sources.inputs import read_table, read_tables, get_table_path
from tickloom.streaming.features import LiveFeatures
from tickloom.streaming.ingest import TradeIngest
from tickloom.streaming.serving import PredictionServing


class LearningLoop:
    """Runs every pipeline stage on the tables in `data_dir` and writes all results under `output`.

    `messages` and `requests` name the streaming source tables. A model is trained for every night
    covered by the feature history, starting from `since` or the earliest feature row. Call `run_once`
    whenever new predictions are needed. Each stage tracks its own progress, so runs are incremental
    and a failed run is completed by the next one.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        messages: str = "trade_messages",
        requests: str = "api_requests",
        since: datetime | None = None,
        params: BoostingParams = BoostingParams(),
        min_improvement: float = 0.0,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.since = since
        self.params = params
        self.min_improvement = min_improvement
        self.ingest = TradeIngest(
            spark, get_table_path(data_dir, messages), files.join_path(output, "ingest")
        )
        self.live = LiveFeatures(
            spark, self.ingest.path("topic"), files.join_path(output, "live")
        )
        self.drift = DriftReportStore(spark, files.join_path(output, "drift"))
        self.registry = ModelRegistry(spark, files.join_path(output, "registry"))
        self.serving = _LoopServing(
            self, get_table_path(data_dir, requests), files.join_path(output, "serving")
        )

    def history(self) -> DataFrame:
        """Return the union of the input feature history and the live features."""
        input_history = read_table(self.spark, self.data_dir, "feature_history")
        return input_history.unionByName(self.live.offline.read().drop("origin"))

    def run_once(self) -> None:
        """Ingest new trades, run pending hourly drift checks and nightly training, and serve requests."""
        self.registry.open(
            *read_tables(self.spark, self.data_dir, "model_versions", "run_metrics")
        )
        self.ingest.drain()
        self.live.drain()
        run_concurrently(self.spark, self._check_new_hours, self._train_new_nights)
        self.serving.drain()

    def activity(self) -> DataFrame:
        """Summarise ticks, feature rows, drift, training and predictions for each hour with activity."""
        drift_aggs = {name: F.max(name) for name in ("drift_score", "drift_detected")}
        training_aggs = {
            "trained_version": F.max("version"),
            "trained_stage": max_by("new_stage", "version"),
        }
        serving_aggs = {
            "predictions": count("*"),
            "model_ver": max_by("model_ver", "logged_at"),
        }
        hourly_dfs = [
            _aggregate_hourly(self.live.ticks.read(), "ingest_ts", ticks=count("*")),
            _aggregate_hourly(self.history(), "computed_at", feature_rows=count("*")),
            _aggregate_hourly(self.drift.pooled.read(), "as_of", **drift_aggs),
            _aggregate_hourly(self.nightly_decisions(), "as_of", **training_aggs),
            _aggregate_hourly(
                self.serving.prediction_log.read(), "logged_at", **serving_aggs
            ),
        ]
        joined_df = reduce(
            lambda left, right: left.join(right, "hour_start", "full"), hourly_dfs
        )
        return joined_df.fillna(
            {"ticks": 0, "feature_rows": 0, "predictions": 0, "drift_detected": False}
        )

    def nightly_decisions(self) -> DataFrame:
        """Return the promotion decision for each `version` this loop trained, with its nightly run time in `as_of`."""
        runs = self.registry.versions.read().join(
            self.registry.runs.read(), ["model_name", "run_id"]
        )
        decisions = self.registry.decisions.read().withColumnRenamed(
            "challenger_version", "version"
        )
        return decisions.join(
            runs.select(*versions.VERSION_KEY, "as_of"), versions.VERSION_KEY
        )

    def _check_new_hours(self) -> None:
        self.drift.pooled.recover()
        self.drift.backfill(
            self.history(),
            since=get_latest_timestamp(self.drift.pooled.read(), "as_of"),
        )

    def _train_new_nights(self) -> None:
        history = self.history()
        min_ts, max_ts = get_time_bounds(history, "computed_at")
        run_times = nightly_run_times(
            get_latest_timestamp(
                self.nightly_decisions(), "as_of", default=self.since or min_ts
            ),
            max_ts,
        )
        runs = [
            TrainingRun(run_time, params=self.params)
            for run_time in run_times
            if run_time > min_ts
        ]
        train_and_register(history, self.registry, runs, self.min_improvement)


class _LoopServing(PredictionServing):
    """Serves predictions from the loop's features, switching to each new champion at its nightly run time.

    This prevents look-ahead bias: a request queued before that time is never scored by a model
    trained on later data.
    """

    def __init__(self, loop: LearningLoop, source: str, output: str) -> None:
        symbols_path, features_path = (
            get_table_path(loop.data_dir, name)
            for name in ("listed_symbols", "feature_history")
        )
        super().__init__(
            loop.spark,
            source,
            output,
            symbols_path,
            features_path,
            loop.registry.versions.path,
        )
        self.loop = loop

    def history(self, time_range: TimeRange) -> DataFrame:
        return (
            super()
            .history(time_range)
            .unionByName(self.loop.live.offline.during(time_range).drop("origin"))
        )

    def score(self, requests: DataFrame, time_range: TimeRange) -> DataFrame:
        promoted_df = self.loop.nightly_decisions().filter(
            col("new_stage") == versions.PRODUCTION
        )
        promotions = sorted(
            promoted_df.select(unix_micros("as_of"), "champion_version").collect()
        )
        versions_df = versions.filter_by_model(self.versions.read(), self.model_name)
        # Each promotion ends the previous champion's serving interval. The current champion serves the last interval.
        current_version = versions_df.agg(
            versions.highest_version(versions.PRODUCTION)
        ).first()[0]
        champions = [*(version for _, version in promotions), current_version]
        starts = [STARTUP_MICROS, *(ts for ts, _ in promotions)]
        range_start, range_end = (to_micros(ts - EPOCH) for ts in time_range)
        first_start = max(start for start in starts if start <= range_start)
        start_by_version = {
            version: start
            for version, start in zip(champions, starts)
            if first_start <= start <= range_end
        }
        models = versions.load_versions(
            versions_df.filter(col("version").isin(list(start_by_version)))
        )
        schedule = sorted(
            ((start_by_version[model.version], model) for model in models),
            key=lambda entry: entry[0],
        )
        return scoring.score_by_schedule(requests, "requested_at", schedule)


def _aggregate_hourly(rows: DataFrame, time: str, **aggregates: Column) -> DataFrame:
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return rows.groupBy(slot_start(time, HOUR).alias("hour_start")).agg(*agg_exprs)
