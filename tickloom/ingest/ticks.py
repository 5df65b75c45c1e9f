"""JSON encoding and decoding for the tick topic, and the rules for late and duplicate ticks."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tickloom.defaults import ALLOWED_DELAY
from tickloom.functions.numbers import null_to_zero, parse_number, truncate
from tickloom.functions.payloads import pushdown_barrier, json_object, with_json_fields
from tickloom.functions.times import is_within, iso_text, parse_iso
from tickloom.operators.picks import first_per_key
from tickloom.schemas import RAW_TICKS_SCHEMA
from tickloom.session import repartition_to_cores

UNKNOWN_SYMBOL = "UNKNOWN"
FEED_LABEL = "feed-live"
ARRIVAL_ORDER = ("ingest_ts", "tick_id")

TICK_FIELDS = "event_id string, symbol string, price double, volume bigint, bid double, ask double"
DECODED_TICKS_SCHEMA = f"{RAW_TICKS_SCHEMA}, time_defaulted boolean"
MALFORMED_RECORDS_SCHEMA = (
    "record_id bigint, ingest_ts timestamp, reason string, payload string"
)

_NUMERIC_FIELDS = ("price", "volume", "bid", "ask")
_PAYLOAD_FIELDS = ("event_id", "symbol", *_NUMERIC_FIELDS)


def encode_ticks(
    ticks: DataFrame, record_id_col: str, ingest_ts_col: str, source: str = FEED_LABEL
) -> DataFrame:
    """Serialize ticks as topic records keyed by symbol. Payload values round-trip exactly."""
    return ticks.select(
        col(record_id_col).alias("record_id"),
        col(ingest_ts_col).alias("ingest_ts"),
        col("symbol").alias("msg_key"),
        json_object(
            *_PAYLOAD_FIELDS,
            iso_text("event_ts").alias("timestamp"),
            lit(source).alias("source"),
        ).alias("payload"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Add each record's parsed fields (null if missing) and a rejection `reason` (null if well-formed)."""
    fields = col("members")
    typed_df = with_json_fields(repartition_to_cores(records)).withColumns(
        {name: parse_number(fields[name]) for name in _NUMERIC_FIELDS}
    )
    has_invalid_number = reduce(
        or_, [fields[name].isNotNull() & isnull(name) for name in _NUMERIC_FIELDS]
    )
    parsed_columns = pushdown_barrier(
        reason=when(fields.isNull(), "bad_json").when(has_invalid_number, "bad_number"),
        event_id=fields["event_id"],
        symbol=fields["symbol"],
        price=col("price"),
        volume=coalesce(fields["volume"].try_cast("bigint"), truncate(col("volume"))),
        bid=col("bid"),
        ask=col("ask"),
        event_ts=parse_iso(fields["timestamp"]),
    )
    return typed_df.select(*records.columns, parsed_columns)


def get_malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return malformed records with their rejection reason and original payload."""
    return parsed_df.filter(isnotnull("reason")).select(
        "record_id", "ingest_ts", "reason", "payload"
    )


def decode_ticks(parsed_df: DataFrame) -> DataFrame:
    """Convert well-formed parsed records to ticks, defaulting missing fields and using `record_id` as `tick_id`."""
    return parsed_df.filter(isnull("reason")).select(
        col("record_id").alias("tick_id"),
        coalesce("event_id", lit("")).alias("event_id"),
        coalesce("symbol", lit(UNKNOWN_SYMBOL)).alias("symbol"),
        *[null_to_zero(name).alias(name) for name in _NUMERIC_FIELDS],
        coalesce("event_ts", "ingest_ts").alias("event_ts"),
        "ingest_ts",
        isnull("event_ts").alias("time_defaulted"),
    )


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Return whether a tick was ingested more than `allowed_delay` after its event time.

    This depends only on the tick itself. A watermark would also depend on micro-batch boundaries.
    """
    return ~is_within("event_ts", "ingest_ts", allowed_delay)


def trade_dedup_key() -> Column:
    """Return the deduplication key: event time and event ID. Ticks without an event ID are always unique."""
    is_missing_id = isnull("event_id") | (col("event_id") == "")
    return struct(
        "event_ts",
        "event_id",
        when(is_missing_id, col("tick_id")).alias("anonymous_tick"),
    )


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Keep only the first arrival of each trade."""
    keyed_df = ticks.withColumn("anonymous_tick", trade_dedup_key()["anonymous_tick"])
    return first_per_key(
        keyed_df, ["event_ts", "event_id", "anonymous_tick"], ARRIVAL_ORDER
    ).select(*ticks.columns)
