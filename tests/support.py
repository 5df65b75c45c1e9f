"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2025, 3, 3, tzinfo=UTC)

# Columns rounded to six decimal places, where floating-point error can round a tie up or down.
_SIX_DECIMAL_COLUMNS = ("momentum_1m", "volatility_10m", "volatility")


def at(seconds: float = 0, *, hours: float = 0) -> datetime:
    """Return the timestamp at the given offset from the start of the test data."""
    return START + timedelta(seconds=seconds, hours=hours)


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings and a DDL schema. Mappings may omit columns."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(
    data_dir: Path | str, name: str, rows: Iterable[Mapping | Sequence], schema: str
) -> str:
    """Write rows as a Parquet table in `data_dir` and return its path."""
    path = Path(data_dir) / f"{name}.parquet"
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect a DataFrame's rows into a dictionary keyed by a column, which must be unique."""
    rows = collect_records(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def pairwise_auc(scores_and_labels: Sequence[tuple[float, int]]) -> float:
    """Compute the ROC AUC of (score, label) tuples by comparing every positive-negative pair."""
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.sql("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that a DataFrame's column names, column types and rows match a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that two results contain the same rows, in any order, within floating-point tolerance."""
    actual, expected = (
        collect_records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    normalized = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in values
    ]
    return (
        [str(value) for value in normalized if not isinstance(value, (float, dict))],
        [value for value in values if isinstance(value, float)],
    )


def _is_close(column: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-10,
            abs_tol=1.001e-6 if column in _SIX_DECIMAL_COLUMNS else 1e-12,
        )
    return actual == expected
