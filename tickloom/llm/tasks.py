"""Helpers for running NumPy and Arrow code in Spark tasks, slicing batches to bound worker memory."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.frames import unique_column_name
from tickloom.sources import files

SLICE_BYTES = 1 << 21
SLICE_ROWS = 1024

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors via shared storage. A zipped package was already shipped at launch."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = (
        files.make_unique_path(
            files.create_scratch_dir(spark, "package"), _PACKAGE_DIR.name
        )
        + ".zip"
    )
    files.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(context)


def iter_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of non-null strings or bytes within both limits. Oversized values get their own."""
    offsets = np.concatenate([[0], pc.binary_length(values).to_numpy().cumsum()])
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, min(byte_limit_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def with_text_results(
    docs: DataFrame, compute: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute`, which returns them by name, to slices of whole texts.

    Only the `text` column is sent to Python. Result columns overwrite existing columns of the same name.
    """
    ship_package(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(compute(texts[row_slice]), arrow_schema)
            for row_slice in iter_slices(texts)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its results.
    text_udf = arrow_udf(process_batch, result_schema).asNondeterministic()
    temp_col = unique_column_name(docs)
    computed = docs.withColumn(temp_col, text_udf(sanitized_text()))
    return computed.withColumns(
        {name: col(temp_col)[name] for name in result_schema.names}
    ).drop(temp_col)
