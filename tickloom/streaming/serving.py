"""Streaming jobs for request enrichment, prediction serving and scoring with model reloads.

The listed symbols, the feature table and the registry are reloaded for each micro-batch, so
changes to them take effect without a restart.
"""

import logging
import time
from abc import abstractmethod
from datetime import timedelta
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, map_from_arrays, when

from tickloom.defaults import MODEL_NAME, ONLINE_TTL
from tickloom.functions.numbers import null_to_zero, round_to
from tickloom.functions.times import EPOCH, to_micros
from tickloom.model import scoring
from tickloom.model.promotion import (
    STARTUP_MICROS,
    REFRESH_INTERVAL,
    build_reload_schedule,
)
from tickloom.model.versions import load_production, load_versions, filter_by_model
from tickloom.operators.timespan import get_time_bounds
from tickloom.schemas import (
    API_REQUESTS_SCHEMA,
    FEATURE_FIELDS,
    FEATURE_HISTORY_SCHEMA,
    FEATURES,
    MODEL_VERSIONS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    SCORE_FIELDS,
    STAGE_REQUESTS_SCHEMA,
)
from tickloom.session import cached, run_concurrently
from tickloom.sources.daily import DatePartitionedTable, TimeRange
from tickloom.sources.tables import Table
from tickloom.store import requests
from tickloom.store.online import OnlineStore
from tickloom.store.retrieval import get_served_features
from tickloom.streaming.runtime import (
    BatchStateTable,
    Watermark,
    BatchCounters,
    BatchStateValue,
    StreamJob,
)
from tickloom.streaming.store import FeatureRowJob

_ACCEPTED_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, symbol string"

log = logging.getLogger(__name__)


class ServingJob(StreamJob):
    """Scores predict requests into `responses` and `prediction_log`; requests for unlisted symbols go to `rejected`.

    Requests are scored by the Production model or, if none can be loaded, by the fallback rule. Features
    default to 0 if they are missing from the store at `features` or the store does not exist yet. Requests are
    processed in batches and have no individual latency, so `counters` records each batch's duration instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        symbols: str,
        features: str,
        versions: str,
        model_name: str = MODEL_NAME,
    ) -> None:
        super().__init__(spark, source, output)
        self.symbols = symbols
        self.features = features
        self.versions = Table(spark, versions, MODEL_VERSIONS_SCHEMA)
        self.model_name = model_name
        responses_schema = f"{_ACCEPTED_REQUESTS_SCHEMA}, found boolean, {SCORE_FIELDS}, features map<string,double>"
        self.responses = DatePartitionedTable(
            spark, self.path("responses"), responses_schema, dated_by="requested_at"
        )
        self.prediction_log = DatePartitionedTable(
            spark,
            self.path("prediction_log"),
            PREDICTION_LOG_SCHEMA,
            dated_by="logged_at",
        )
        self.rejected = DatePartitionedTable(
            spark,
            self.path("rejected"),
            requests.REJECTED_REQUESTS_SCHEMA,
            dated_by="requested_at",
        )
        self.counters = BatchCounters(spark, self.path("counters"), "batch_ms")

    @abstractmethod
    def with_features(self, requests_df: DataFrame, time_range: TimeRange) -> DataFrame:
        """Add feature columns to the requests in `time_range`, plus a `found` flag for successful lookups."""

    def score(self, requests_df: DataFrame, time_range: TimeRange) -> DataFrame:
        """Score the requests in `time_range`, which must already have their feature columns."""
        production_model = load_production(self.versions.read(), self.model_name)
        if production_model is None:
            log.warning(
                "%s holds no Production model to load, so the fallback rule answers",
                self.versions.path,
            )
        return scoring.score(requests_df, production_model)

    def stream(self, batch_size: int | None) -> DataFrame:
        return requests.filter_by_endpoint(
            self.read(API_REQUESTS_SCHEMA, batch_size), requests.PREDICT_ENDPOINT
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        symbols_df = self.spark.read.parquet(self.symbols)
        run_concurrently(
            self.spark,
            lambda: self._answer(
                requests.get_accepted_requests(batch_df, symbols_df), batch_id
            ),
            lambda: self.rejected.append(
                requests.get_rejected_requests(batch_df, symbols_df), batch_id
            ),
        )

    def outcomes(self) -> DataFrame:
        """Return every processed request with its HTTP status and, unless rejected, its prediction."""
        responses_df = self.responses.read().withColumn(
            "status", lit(HTTPStatus.OK.value)
        )
        rejected_status = lit(HTTPStatus.UNPROCESSABLE_ENTITY.value)
        rejected_df = self.rejected.read().select(
            "request_id", rejected_status.alias("status")
        )
        accepted_df = responses_df.select(
            "request_id", "status", "symbol", "found", *scoring.SCORE_COLUMNS
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)

    def _answer(self, requests_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        time_range = get_time_bounds(requests_df, "requested_at")
        scored_df = self.score(self.with_features(requests_df, time_range), time_range)
        rounded_features = [
            round_to(col(name).cast("double"), scoring.SCORE_DECIMALS)
            for name in FEATURES
        ]
        feature_map = map_from_arrays(lit(list(FEATURES)), array(*rounded_features))
        responses_df = self.responses.append(
            scored_df.withColumn("features", feature_map), batch_id
        )
        self.counters.record(
            batch_id, batch_ms=round((time.monotonic() - start_time) * 1000)
        )
        timing_cols = {
            "latency_ms": lit(None).cast("double"),
            "logged_at": col("requested_at"),
        }
        self.prediction_log.append(
            scoring.round_scores(responses_df).withColumns(timing_cols), batch_id
        )


class PredictionServing(ServingJob):
    """Serves predictions from the offline store, using features as of the request time, even on replay."""

    def history(self, time_range: TimeRange) -> DataFrame:
        """Return the feature rows computed in `time_range`."""
        return DatePartitionedTable(
            self.spark, self.features, FEATURE_HISTORY_SCHEMA, dated_by="computed_at"
        ).during(time_range)

    def with_features(self, requests_df: DataFrame, time_range: TimeRange) -> DataFrame:
        history_df = self.history((time_range[0] - ONLINE_TTL, time_range[1]))
        return get_served_features(requests_df, history_df).withColumn(
            "found", isnotnull("computed_at")
        )


class OnlineServing(ServingJob):
    """Serves predictions from an `OnlineStore` only, ignoring entries that had expired as of its latest entry."""

    def with_features(self, requests_df: DataFrame, time_range: TimeRange) -> DataFrame:
        joined_df = requests_df.join(
            OnlineStore(self.spark, self.features).live(), "symbol", "left"
        )
        return joined_df.withColumns(
            {
                "found": isnotnull("age_seconds"),
                **{name: null_to_zero(name) for name in FEATURES},
            }
        )


class RequestEnrichment(StreamJob):
    """Joins a request stream with a feature stream into `enriched`; both must be in event-time order.

    A request stays pending until the feature watermark passes its timestamp, so it does not matter
    which stream runs ahead. Spark's stream-stream join would pair each request with every
    feature row from the last two minutes before one could be selected.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        symbols: str,
        features: str,
        ttl: timedelta = ONLINE_TTL,
    ) -> None:
        super().__init__(spark, source, output)
        self.symbols = symbols
        self.features = features
        self.ttl = ttl
        schema = f"{_ACCEPTED_REQUESTS_SCHEMA}, computed_at timestamp, {FEATURE_FIELDS}"
        self.enriched = DatePartitionedTable(
            spark, self.path("enriched"), schema, dated_by="requested_at"
        )
        self._waiting = BatchStateTable(
            spark, self.path("state/requests"), _ACCEPTED_REQUESTS_SCHEMA
        )
        self._history = DatePartitionedTable(
            spark,
            self.path("state/features"),
            FEATURE_HISTORY_SCHEMA,
            dated_by="computed_at",
        )
        self._request_clock = Watermark(spark, self.path("state/request_clock"))
        self._feature_clock = Watermark(spark, self.path("state/feature_clock"))

    def stream(self, batch_size: int | None) -> DataFrame:
        requests_df = self.read(API_REQUESTS_SCHEMA, batch_size).drop(
            "client_id", "endpoint"
        )
        features_df = self.read(FEATURE_HISTORY_SCHEMA, batch_size, self.features)
        return requests_df.unionByName(features_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        _, request_watermark = self._request_clock.advance(
            batch_df, "requested_at", batch_id
        )
        _, feature_watermark = self._feature_clock.advance(
            batch_df, "computed_at", batch_id
        )
        symbols_df = self.spark.read.parquet(self.symbols)
        accepted_df = requests.get_accepted_requests(
            batch_df.filter(isnotnull("request_id")), symbols_df
        )
        requests_df = self._waiting.before(batch_id).unionByName(accepted_df)
        features_df = batch_df.filter(isnotnull("row_id"))
        self._history.append(
            features_df, batch_id, get_time_bounds(features_df, "computed_at")
        )
        min_time, max_time = get_time_bounds(requests_df, "requested_at")

        is_final = col("requested_at") < feature_watermark
        with cached(
            get_served_features(
                requests_df,
                self._history.during((min_time - self.ttl, max_time)),
                self.ttl,
            )
        ) as enriched_df:
            run_concurrently(
                self.spark,
                lambda: self.enriched.append(enriched_df.filter(is_final), batch_id),
                lambda: self.enriched.replace_undated(enriched_df.filter(~is_final)),
                lambda: self._waiting.save(requests_df.filter(~is_final), batch_id),
            )


class RefreshingScorer(FeatureRowJob):
    """Scores feature rows into `scores`, reloading the model as the registry changes.

    Rows must arrive in event-time order. Registry checks follow event time (see `promotion.build_reload_schedule`),
    so a replay scores each row with the same model version. The scorer never rolls back to a lower version.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        versions: str,
        stage_requests: str,
        model_name: str = MODEL_NAME,
        check_interval: timedelta = REFRESH_INTERVAL,
    ) -> None:
        super().__init__(spark, source, output)
        self.versions = Table(spark, versions, MODEL_VERSIONS_SCHEMA)
        self.stage_requests = Table(spark, stage_requests, STAGE_REQUESTS_SCHEMA)
        self.model_name = model_name
        self.check_interval = check_interval
        schema = (
            "row_id bigint, computed_at timestamp, version bigint, probability double"
        )
        self.scores = DatePartitionedTable(
            spark, self.path("scores"), schema, dated_by="computed_at"
        )
        self._loaded = BatchStateValue(spark, self.path("state/loaded_version"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        versions_df = filter_by_model(self.versions.read(), self.model_name)
        activation_times = self._turns(
            batch_df, versions_df, self._loaded.before(batch_id)
        )
        models = load_versions(
            versions_df.filter(col("version").isin(list(activation_times)))
        )
        scored_df = scoring.score_by_schedule(
            batch_df,
            "computed_at",
            [(activation_times[model.version], model) for model in models],
        )
        model_probability = when(isnotnull("version"), col("probability"))
        self.scores.append(
            scored_df.withColumn("probability", model_probability), batch_id
        )
        self._loaded.save(max(activation_times, default=None), batch_id)

    def _turns(
        self, batch_df: DataFrame, versions: DataFrame, loaded_version: int | None
    ) -> dict[int, int]:
        """Map each model version active during the batch to its activation time in epoch microseconds."""
        min_micros, max_micros = (
            to_micros(timestamp - EPOCH)
            for timestamp in get_time_bounds(batch_df, "computed_at")
        )
        schedule_df = build_reload_schedule(
            versions, self.stage_requests.read(), self.check_interval
        )
        activation_times = dict(
            schedule_df.filter(col("from_micros") <= max_micros)
            .select("version", "from_micros")
            .collect()
        )
        if loaded_version is not None:
            activation_times[loaded_version] = STARTUP_MICROS
        initial_version = max(
            (
                version
                for version, start in activation_times.items()
                if start <= min_micros
            ),
            default=STARTUP_MICROS,
        )
        return {
            version: start
            for version, start in activation_times.items()
            if version >= initial_version
        }
