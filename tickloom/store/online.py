"""The online store: each symbol's latest feature row, served until it expires."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnull,
    lead,
    lit,
    map_filter,
    map_from_arrays,
)

from tickloom.defaults import ONLINE_TTL
from tickloom.functions.numbers import parse_number
from tickloom.functions.times import (
    iso_text,
    seconds_between,
    add_duration,
    time_bucket_index,
)
from tickloom.operators.timespan import get_latest_timestamp
from tickloom.schemas import FEATURES
from tickloom.sources.tables import Table
from tickloom.store.offline import get_latest_features

KEY_PREFIX = "features:"
KEY_VALUE_SCHEMA = "store_key string, fields map<string,string>, expires_at timestamp"

_ENTRY_SCHEMA = (
    f"symbol string, {', '.join(f'{name} double' for name in FEATURES)}, "
    "computed_at timestamp, expires_at timestamp, row_id bigint"
)


def cast_features_to_numeric(entries: DataFrame) -> DataFrame:
    """Parse string feature columns, as found in a store dump, into numbers. Unparseable values become null."""
    string_columns = [
        name for name, dtype in entries.dtypes if name in FEATURES and dtype == "string"
    ]
    return entries.withColumns(
        {name: parse_number(col(name)) for name in string_columns}
    )


def get_unexpired_entries(
    entries: DataFrame, now: datetime | None = None, ttl: timedelta = ONLINE_TTL
) -> DataFrame:
    """Return entries unexpired at `now` (default: latest `computed_at`), with numeric features and `age_seconds`."""
    now = now or get_latest_timestamp(entries, "computed_at")
    unexpired = cast_features_to_numeric(
        entries.filter(col("computed_at") >= now - ttl)
    )
    return unexpired.select(
        "symbol",
        *FEATURES,
        seconds_between("computed_at", lit(now)).alias("age_seconds"),
    )


def build_entries_from_history(
    history: DataFrame, now: datetime | None = None, ttl: timedelta = ONLINE_TTL
) -> DataFrame:
    """Return each symbol's latest offline row with its store key, expiry time and `live` flag as of `now`."""
    now = now or get_latest_timestamp(history, "computed_at")
    expires_at = add_duration("computed_at", ttl)
    return get_latest_features(history).select(
        concat(lit(KEY_PREFIX), "symbol").alias("store_key"),
        "symbol",
        *FEATURES,
        "computed_at",
        expires_at.alias("expires_at"),
        (expires_at >= now).alias("live"),
    )


def to_key_values(entries: DataFrame) -> DataFrame:
    """Convert keyed entries to key-value cache records, each with a string map of its non-null fields."""
    string_columns = {name: col(name).cast("string") for name in ("symbol", *FEATURES)}
    string_columns["computed_at"] = iso_text("computed_at")
    fields = map_from_arrays(lit(list(string_columns)), array(*string_columns.values()))
    non_null_fields = map_filter(fields, lambda _, value: value.isNotNull())
    return entries.select("store_key", non_null_fields.alias("fields"), "expires_at")


def find_expirations(writes: DataFrame, ttl: timedelta = ONLINE_TTL) -> DataFrame:
    """Find writes that are not refreshed within `ttl`, with their expiry time and the next write time, if any.

    Such a gap cannot fit inside a time bucket of length `ttl`, so only each bucket's first and last writes are sorted.
    """
    buckets = writes.groupBy("symbol", time_bucket_index("computed_at", ttl)).agg(
        F.min("computed_at").alias("first_write"),
        F.max("computed_at").alias("computed_at"),
    )
    gaps = buckets.select(
        "symbol",
        "computed_at",
        add_duration("computed_at", ttl).alias("expired_at"),
        lead("first_write")
        .over(Window.partitionBy("symbol").orderBy("first_write"))
        .alias("restored_at"),
    ).withColumn("outage_seconds", seconds_between("expired_at", "restored_at"))
    return gaps.filter(isnull("restored_at") | (col("outage_seconds") > 0))


class OnlineStore:
    """A table-backed online store. Upserts are idempotent and may arrive in any order."""

    def __init__(
        self, spark: SparkSession, path: str, ttl: timedelta = ONLINE_TTL
    ) -> None:
        self.table = Table(spark, path, _ENTRY_SCHEMA)
        self.ttl = ttl

    def seed(self, dump: DataFrame) -> None:
        """Initialize the store from a dump if it has never been written. Seeded entries have a null `row_id`."""
        if not self.table.is_written():
            self.table.replace(
                self._with_expiry(
                    cast_features_to_numeric(dump).withColumn("row_id", lit(None))
                )
            )

    def upsert(self, feature_rows: DataFrame) -> None:
        """Upsert the latest feature row for each symbol, unless the existing entry is newer."""
        updates = self._with_expiry(feature_rows).select(*self.table.columns)
        self.table.merge(
            updates, lambda existing: get_latest_features(existing.unionByName(updates))
        )

    def entries(self) -> DataFrame:
        """Return all entries, including expired ones."""
        return self.table.read()

    def live(self, now: datetime | None = None) -> DataFrame:
        """Return the entries that have not expired at `now`."""
        return get_unexpired_entries(self.entries(), now, self.ttl)

    def _with_expiry(self, df: DataFrame) -> DataFrame:
        return df.withColumn("expires_at", add_duration("computed_at", self.ttl))
