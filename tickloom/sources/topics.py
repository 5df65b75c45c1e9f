"""Topics of keyed JSON records, backed by Kafka or a directory.

Both backends read and write rows of `schemas.TOPIC_RECORDS_SCHEMA`: the key is `msg_key`, the value
is `payload`, and `record_id` and `ingest_ts` give the record's position and ingestion time.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickloom.schemas import TOPIC_RECORDS_SCHEMA
from tickloom.sources.daily import DatePartitionedTable
from tickloom.sources.inputs import read_stream

# Kafka producer settings: wait for all replicas, retry, and send small compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "16384",
    "kafka.compression.type": "gzip",
}
_OFFSET_BITS = 48


@dataclass
class FileTopic:
    """A topic backed by Parquet files, which store each published batch in ingestion order."""

    spark: SparkSession
    path: str

    def publish(self, records_df: DataFrame, batch_id: int | None = None) -> None:
        """Append a micro-batch idempotently or, without a `batch_id`, overwrite the previous batch job's output."""
        if batch_id is None:
            self._table.replace_undated(records_df, "replay")
        else:
            self._table.append(records_df, batch_id)

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return self._table.read()

    def stream(self, batch_size: int | None, started_millis: int) -> DataFrame:
        """Stream the topic from its earliest record, with up to `batch_size` files per trigger."""
        return read_stream(
            self.spark, self.path, TOPIC_RECORDS_SCHEMA, batch_size, started_millis
        )

    @property
    def _table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            self.path,
            TOPIC_RECORDS_SCHEMA,
            "ingest_ts",
            ordered_by=["ingest_ts", "record_id"],
        )


@dataclass
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Redelivered records keep their ID."""

    spark: SparkSession
    servers: str
    name: str

    def publish(self, records_df: DataFrame, batch_id: int | None = None) -> None:
        """Publish a batch of records to the topic."""
        to_kafka(records_df).write.format("kafka").options(
            **self._connection, **PRODUCER_OPTIONS, topic=self.name
        ).save()

    def read(self) -> DataFrame:
        """Read all records retained in the topic."""
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self._connection, subscribe=self.name)
            .load()
        )

    def stream(self, batch_size: int | None, started_millis: int) -> DataFrame:
        """Stream the topic from its end offsets as of the job's first start, with up to `batch_size` records per trigger."""
        start_options = {
            "startingTimestamp": started_millis,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        reader = self.spark.readStream.format("kafka").options(
            **self._connection, **start_options, subscribe=self.name
        )
        if batch_size is not None:
            reader = reader.option("maxOffsetsPerTrigger", batch_size)
        return from_kafka(reader.load())

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "includeHeaders": "true"}


Topic = FileTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port/name`, otherwise a `FileTopic` for the directory at `uri`."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.lstrip("/"))
    return FileTopic(spark, uri)


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert topic records to Kafka sink rows, with the record ID and ingestion time in headers."""
    header_columns = {
        "record_id": col("record_id"),
        "ingest_micros": unix_micros("ingest_ts"),
    }
    headers = [
        struct(
            lit(name).alias("key"), column.cast("string").cast("binary").alias("value")
        )
        for name, column in header_columns.items()
    ]
    return records_df.select("msg_key", "payload", array(*headers)).toDF(
        "key", "value", "headers"
    )


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records. Without headers, the ID is derived from the partition and offset."""

    def get_header(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return get(matching_headers, 0)["value"].cast("string").try_cast("bigint")

    fallback_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return messages_df.select(
        coalesce(get_header("record_id"), fallback_id).alias("record_id"),
        coalesce(timestamp_micros(get_header("ingest_micros")), "timestamp").alias(
            "ingest_ts"
        ),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
