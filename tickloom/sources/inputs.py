"""Batch and streaming readers for input tables."""

import json
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, regexp_extract, unix_millis
from pyspark.sql.types import StructType

from tickloom.schemas import require_columns
from tickloom.sources import files

# Batch partitions that are overwritten rather than appended; see `daily`.
PENDING = "pending"
REBUILT = "rebuilt"

MAX_REPARTITION_BYTES = 64 << 20


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    return files.join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so a missing column fails instead of reading as null."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_repartitioned(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes: int = MAX_REPARTITION_BYTES,
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it across all cores if it is small and has few files.

    A row group cannot be split, so such a table would leave most cores idle. Tables larger than
    `max_bytes` are never shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) <= num_cores
        and files.get_size_bytes(spark, get_table_path(data_dir, table_name))
        <= max_bytes
    ):
        return df.repartition(num_cores)
    return df


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from `data_dir`."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None,
    started_millis: int,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest files first, with up to `max_files` per trigger.

    Excludes pending rows, and days rebuilt since the stream first started, whose rows it has already consumed.
    """
    _validate_existing_schema(spark, path, schema)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_file(spark, path):
        # The streaming file source only accepts directories and globs, so match the file with a glob.
        parent_dir, file_name = posixpath.split(path)
        path = files.join_path(parent_dir, f"{{{file_name}}}")
    partition = regexp_extract("_metadata.file_path", "/batch=([a-z]+)/[^/]*$", 1)
    is_rewrite = (partition == REBUILT) & (
        unix_millis("_metadata.file_modification_time") > started_millis
    )
    return reader.parquet(path).filter((partition != PENDING) & ~is_rewrite)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a run's results, that can be evaluated without Python workers."""
    rows_json = json.dumps(rows, default=datetime.isoformat)
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name. Join it to a report to include names that have no data."""
    return create_literal_df(
        spark, [{column: name} for name in names], f"{column} string"
    )


def _validate_existing_schema(spark: SparkSession, path: str, schema: str) -> None:
    """Fail if existing files are missing declared columns, which a stream would read as nulls."""
    try:
        existing_df = spark.read.parquet(path, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    require_columns(existing_df, StructType.fromDDL(schema).names)
