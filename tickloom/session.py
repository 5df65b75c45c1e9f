"""Spark session creation and execution helpers shared by the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tickloom.sources.files import join_path, create_scratch_dir, get_shared_dir

MAX_GROUP_ROWS_SETTING = "spark.tickloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
MAX_BROADCAST_ROWS = 250_000
MAX_CONCURRENT_ACTIONS = 4

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has min/max statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression takes longer than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch uses more generated classes than the default cache size of 100 and would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    app_name: str = "tickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the per-key row count above which an operator splits a group across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a large intermediate result as Parquet in the shared directory, where it survives executor loss.

    Downstream steps benefit from column pruning and can count rows from metadata alone.
    """
    spark = rows.sparkSession
    path = join_path(create_scratch_dir(spark, "step"), "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. This has less overhead than `materialize` for a small result."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint an aggregate for a join back to its input, broadcasting it if it has at most `max_rows` rows.

    The rows are counted because the planner cannot know the aggregate's size. A larger one uses
    a shuffle join, where adaptive query execution splits skewed partitions.
    """
    rows = checkpoint(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores)


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a scan to at most one partition per core, so the number of sketches to merge stays bounded."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
