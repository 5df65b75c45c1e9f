"""Exchange message parsing: separate trades from control and malformed messages, and convert them to ticks.

A trade is `{"data": {"s": symbol, "p": price, "q": quantity, "T": epoch ms, "t": trade number}}`.
Field names are case-sensitive, numbers may be quoted, and null fields are treated as missing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.numbers import (
    null_to_zero,
    parse_number,
    parse_whole_number,
    round_price,
    truncate,
)
from tickloom.functions.payloads import pushdown_barrier, with_json_fields
from tickloom.ingest.ticks import UNKNOWN_SYMBOL
from tickloom.session import repartition_to_cores

REJECTED_MESSAGES_SCHEMA = (
    "msg_id bigint, received_at timestamp, reason string, payload string"
)
CONTROL_MESSAGE = "no_data"

# Quantity-to-volume multipliers: the default, and overrides for symbols traded in smaller fractions.
DEFAULT_VOLUME_SCALE = 100
VOLUME_SCALES = {"KAVOQSD": 1000}
# The feed has no quotes, so bid and ask are synthesized with a one basis point spread around the price.
BID_FACTOR = 0.99995
ASK_FACTOR = 1.00005
# The last millisecond of the year 9999.
MAX_TRADE_MS = 253402300799999

_ENVELOPE_SCHEMA = "struct<data map<string,string>, end string>"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add each message's parsed trade fields and a rejection `reason` (null for valid trades)."""
    fields, data = col("members"), col("data")
    envelopes = with_json_fields(
        repartition_to_cores(messages), name="envelope", shape=_ENVELOPE_SCHEMA
    )
    envelopes = envelopes.withColumn("data", col("envelope.data"))
    # Reparse only the messages without trade data, to determine the rejection reason.
    envelopes = with_json_fields(envelopes, when(data.isNull(), col("payload")))
    typed_df = envelopes.withColumns(
        {
            "price": parse_number(data["p"]),
            "quantity": parse_number(data["q"]),
            "trade_ms": parse_whole_number(data["T"]),
        }
    )
    reason = (
        when(data.isNull() & fields.isNull(), "bad_json")
        .when(data.isNull() & fields["data"].isNull(), CONTROL_MESSAGE)
        .when(data.isNull(), "bad_data")
        .when(data["p"].isNotNull() & isnull("price"), "bad_price")
        .when(data["q"].isNotNull() & isnull("quantity"), "bad_quantity")
        .when(
            data["T"].isNotNull()
            & (isnull("trade_ms") | ~col("trade_ms").between(0, MAX_TRADE_MS)),
            "bad_time",
        )
    )
    parsed_columns = pushdown_barrier(
        reason=reason,
        symbol=data["s"],
        price=col("price"),
        quantity=col("quantity"),
        trade_ms=col("trade_ms"),
        trade_number=data["t"],
    )
    return typed_df.select("msg_id", "received_at", "payload", parsed_columns)


def get_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return rejected messages with their rejection reason and original payload."""
    return parsed_df.filter(isnotnull("reason")).select(
        "msg_id", "received_at", "reason", "payload"
    )


def to_ticks(
    parsed_df: DataFrame, volume_scales: Mapping[str, int] = VOLUME_SCALES
) -> DataFrame:
    """Convert parsed trades to ticks. A missing trade time or trade number falls back to `received_at`."""
    symbol = coalesce("symbol", lit(UNKNOWN_SYMBOL))
    price = null_to_zero("price")
    received_ms = unix_millis("received_at")
    scale = coalesce(
        *[when(symbol == name, scale) for name, scale in volume_scales.items()],
        lit(DEFAULT_VOLUME_SCALE)
    )
    return parsed_df.filter(isnull("reason")).select(
        "msg_id",
        concat_ws(
            "-", lit("B"), symbol, coalesce("trade_number", received_ms.cast("string"))
        ).alias("event_id"),
        symbol.alias("symbol"),
        price.alias("price"),
        greatest(truncate(null_to_zero("quantity") * scale), lit(1)).alias("volume"),
        round_price(price * BID_FACTOR).alias("bid"),
        round_price(price * ASK_FACTOR).alias("ask"),
        timestamp_millis(coalesce("trade_ms", received_ms)).alias("event_ts"),
        "received_at",
    )


def feed_counters(ticks: DataFrame) -> DataFrame:
    """Return each symbol's tick count, and the price and receipt time of its most recently received tick."""
    return ticks.groupBy("symbol").agg(
        count("*").alias("sent"),
        max_by("price", struct("received_at", "msg_id")).alias("last_price"),
        F.max("received_at").alias("last_received_at"),
    )
