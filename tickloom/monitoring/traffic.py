"""Hourly counts of served predictions and HTTP requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tickloom.functions.numbers import null_to_zero
from tickloom.functions.times import HOUR, slot_start
from tickloom.model.scoring import FALLBACK_TAG

PREDICTION_COUNTS_SCHEMA = "hour_start timestamp, symbol string, prediction string, predictions bigint, fallback_predictions bigint"


def hourly_predictions(log: DataFrame) -> DataFrame:
    """Count total and fallback predictions per hour, symbol and direction. Supports streaming input."""
    counts = log.groupBy(window("logged_at", "1 hour"), "symbol", "prediction").agg(
        count("*").alias("predictions"),
        count_if(col("model_ver") == FALLBACK_TAG).alias("fallback_predictions"),
    )
    return counts.select(col("window.start").alias("hour_start"), "*").drop("window")


def hourly_requests(access_log: DataFrame) -> DataFrame:
    """Count requests per hour, method, path and status (0 for aborted requests), with a running total."""
    hour_start = slot_start("logged_at", HOUR).alias("hour_start")
    grouped_requests = access_log.groupBy(
        hour_start, "method", "path", null_to_zero("status").alias("status")
    )
    series_window = Window.partitionBy("method", "path", "status").orderBy("hour_start")
    return grouped_requests.agg(count("*").alias("requests")).withColumn(
        "counter", F.sum("requests").over(series_window)
    )
