"""Data quality reports for the tick feed: decoding issues, lateness and throughput."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    least,
    lit,
    max_by,
    timestamp_micros,
)

from tickloom.defaults import ALLOWED_DELAY
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    time_bucket_index,
    slot_start,
    to_micros,
)
from tickloom.ingest.ticks import ARRIVAL_ORDER, is_late, parse_records
from tickloom.operators.ordered import OrderedRows
from tickloom.operators.picks import last_per_key
from tickloom.session import materialize

# Consumer lag should stay below this many ticks.
BACKLOG_TARGET = 1000


def hourly_decode_stats(records: DataFrame) -> DataFrame:
    """Count deliveries, distinct records, and malformed or defaulted records per hour."""
    is_decoded = isnull("reason")
    quality_flags = {
        "malformed": ~is_decoded,
        "decoded": is_decoded,
        "no_event_id": is_decoded & isnull("event_id"),
        "no_symbol": is_decoded & isnull("symbol"),
        "no_price": is_decoded & isnull("price"),
        "no_volume": is_decoded & isnull("volume"),
        "no_quote": is_decoded & (isnull("bid") | isnull("ask")),
        "bad_timestamp": is_decoded & isnull("event_ts"),
    }
    flagged_df = parse_records(records).withColumns(
        {"hour_start": slot_start("ingest_ts", HOUR), **quality_flags}
    )
    delivery_counts = flagged_df.groupBy(
        "record_id", "hour_start", *quality_flags
    ).count()
    return delivery_counts.groupBy("hour_start").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("records"),
        *[count_if(name).alias(name) for name in quality_flags],
    )


def get_latest_trades(ticks: DataFrame) -> DataFrame:
    """Return each symbol's tick count and latest trade by event time, even if older trades arrived later."""
    latest_df = last_per_key(
        ticks.drop("volume"), ["symbol"], ["event_ts", *ARRIVAL_ORDER], ticks=count("*")
    )
    return latest_df.select(
        "symbol", "ticks", "event_id", "price", "bid", "ask", "event_ts"
    )


def lateness_stats(
    ticks: DataFrame, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Count late, early and out-of-order ticks per symbol, and report the maximum delays in seconds."""
    arrivals = OrderedRows(ticks, ["symbol"], ARRIVAL_ORDER).with_running_max(
        newest_seen=col("event_ts")
    )
    delay = seconds_between("event_ts", "ingest_ts")
    event_time_lag = seconds_between("event_ts", "newest_seen")
    return arrivals.groupBy("symbol").agg(
        count("*").alias("ticks"),
        count_if(event_time_lag > 0).alias("out_of_order"),
        count_if(is_late(allowed_delay)).alias("too_late"),
        count_if(delay < 0).alias("early"),
        F.max(delay).alias("max_delay_seconds"),
        F.max(event_time_lag).alias("max_behind_seconds"),
    )


def throughput(
    ticks: DataFrame, interval: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the tick count, rate and running total per symbol and ingestion time bucket."""
    buckets = ticks.groupBy(
        "symbol", slot_start("ingest_ts", interval).alias("slot_start")
    ).agg(count("*").alias("ticks"))
    return buckets.withColumns(
        {
            "ticks_per_second": col("ticks") / interval.total_seconds(),
            "processed": F.sum("ticks").over(
                Window.partitionBy("symbol").orderBy("slot_start")
            ),
        }
    )


def backlog(
    ticks: DataFrame, interval: timedelta = MINUTE, target: int = BACKLOG_TARGET
) -> DataFrame:
    """Compute consumer lag (ticks traded but not yet ingested) for every time bucket from first to last.

    Each tick contributes +1 at its event time and -1 at its ingestion time, so the backlog is a running
    sum over timestamps. A tick ingested before its event time adds no lag.
    """
    deltas = create_map(lit(1), least("event_ts", "ingest_ts"), lit(-1), "ingest_ts")
    events = ticks.select(explode(deltas).alias("change", "at"))
    first, last = events.agg(
        F.min(time_bucket_index("at", interval)),
        F.max(time_bucket_index("at", interval)),
    ).first()
    # Add a zero-delta event at the start of each bucket to carry the backlog forward.
    bucket_ids = (
        ticks.sparkSession.range(0)
        if first is None
        else ticks.sparkSession.range(first, last + 1)
    )
    bucket_starts = bucket_ids.select(
        lit(0).alias("change"),
        timestamp_micros(col("id") * to_micros(interval)).alias("at"),
    )
    net_changes = (
        events.unionByName(bucket_starts)
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") < 0).alias("ingested"),
        )
    )
    running_backlog = OrderedRows(
        materialize(net_changes), [], ["at"]
    ).with_running_sums(waiting=col("change"))
    buckets = running_backlog.groupBy(
        slot_start("at", interval).alias("slot_start")
    ).agg(
        F.sum("ingested").alias("ingested"),
        F.max("waiting_through").alias("peak_backlog"),
        max_by("waiting_through", "at").alias("closing_backlog"),
    )
    return buckets.withColumn("meets_target", col("peak_backlog") < target)
