"""Batch jobs for the trade feed and the tick archive."""

from pyspark.sql import DataFrame

from tickloom.ingest import trades
from tickloom.ingest.ticks import encode_ticks
from tickloom.sources import files
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic, open_topic


def quarantine_messages(messages: DataFrame, output: str) -> Table:
    """Write messages that produce no tick, with their rejection reason, to `quarantine` in `output`."""
    table = Table(
        messages.sparkSession,
        files.join_path(output, "quarantine"),
        trades.REJECTED_MESSAGES_SCHEMA,
    )
    table.replace(trades.get_rejected_messages(trades.parse_messages(messages)))
    return table


def replay_ticks(ticks: DataFrame, topic: str) -> Topic:
    """Publish archived ticks to a topic so that a consumer can reprocess them."""
    target = open_topic(ticks.sparkSession, topic)
    target.publish(encode_ticks(ticks, "tick_id", "ingest_ts"))
    return target
