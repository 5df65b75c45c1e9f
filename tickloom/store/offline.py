"""The offline store: the full feature history and its export formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tickloom.functions.payloads import json_object
from tickloom.functions.times import iso_text
from tickloom.operators.picks import last_per_key
from tickloom.schemas import FEATURE_HISTORY_SCHEMA, FEATURES
from tickloom.sources.daily import DatePartitionedTable

ROW_ORDER = ("computed_at", "row_id")

# Values of the `origin` column, which records the type of job that wrote a row.
LIVE = "live"
PUSHED = "pushed"
BACKFILL = "backfill"


def open_offline_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the table of feature rows and their `origin`, written by both live jobs and backfills."""
    return DatePartitionedTable(
        spark,
        path,
        f"{FEATURE_HISTORY_SCHEMA}, origin string",
        "computed_at",
        ordered_by=ROW_ORDER,
    )


def with_origin(df: DataFrame, origin: str) -> DataFrame:
    """Add the `origin` column required by the offline table."""
    return df.withColumn("origin", lit(origin))


def get_latest_features(history: DataFrame) -> DataFrame:
    """Return the latest row for each symbol. Nulls are not forward-filled from older rows."""
    return last_per_key(history, ["symbol"], ROW_ORDER)


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep the last-written row per symbol and timestamp. `copies` is the row count before deduplication."""
    feature_rows = history.select("symbol", "computed_at", "row_id", *FEATURES)
    return last_per_key(
        feature_rows, ["symbol", "computed_at"], ["row_id"], copies=count("*")
    ).drop("row_id")


def encode_features(history: DataFrame) -> DataFrame:
    """Serialize feature rows as topic records keyed by symbol. Payload values round-trip exactly."""
    return history.select(
        col("row_id").alias("record_id"),
        col("computed_at").alias("ingest_ts"),
        col("symbol").alias("msg_key"),
        json_object(
            "symbol", *FEATURES, iso_text("computed_at").alias("computed_at")
        ).alias("payload"),
    )
