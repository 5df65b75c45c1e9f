"""Output tables: plain Parquet or JSON directories with idempotent writes, so retries never duplicate rows.

Each table supports one writer at a time. Any Spark job can read the directories directly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from tickloom.functions.times import utc_date
from tickloom.operators.timespan import DAY_COLUMN
from tickloom.sources import files

# Commit states of a table's most recent merge.
_STAGED = "staged"
_PUBLISHED = "published"

_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    },
}


@dataclass
class DirectoryDataset:
    """A directory-backed dataset with a declared schema, partitioned by the UTC date of `dated_by` if set."""

    spark: SparkSession
    path: str
    schema: str
    dated_by: str | None = None
    file_format: str = "parquet"

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return self._fields.names

    def read(self) -> DataFrame:
        """Read the declared columns of all rows. Return an empty DataFrame if the table was never written."""
        return self._scan(self.path).select(*self.columns)

    def _scan(self, root: str, partitions: list[str] | None = None) -> DataFrame:
        """Read all rows under `root`, or only the given `partitions`, including the day column if date-partitioned."""
        schema = f"{self.schema}, {DAY_COLUMN} date" if self.dated_by else self.schema
        if partitions == [] or not files.exists(self.spark, root):
            return self.spark.createDataFrame([], schema).limit(0)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**_FORMAT_OPTIONS[self.file_format])
        )
        return (
            reader.option("basePath", root).load(partitions)
            if partitions
            else reader.load(root)
        )

    def _shaped(self, df: DataFrame) -> DataFrame:
        df = df.to(self._fields)
        return (
            df.withColumn(DAY_COLUMN, utc_date(self.dated_by)) if self.dated_by else df
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema and rebalance by day into file-sized partitions, to avoid a file per task and day."""
        conformed_df = self._shaped(df)
        return (
            conformed_df.hint("rebalance", DAY_COLUMN)
            if self.dated_by
            else conformed_df
        )

    def _writer(self, conformed_df: DataFrame) -> DataFrameWriter:
        writer = self._plain_writer(conformed_df)
        return writer.partitionBy(DAY_COLUMN) if self.dated_by else writer

    def _plain_writer(self, df: DataFrame) -> DataFrameWriter:
        writer = (
            df.write.mode("overwrite")
            .format(self.file_format)
            .options(**_FORMAT_OPTIONS[self.file_format])
        )
        return writer.option("partitionOverwriteMode", "static")

    @property
    def _staging(self) -> str:
        return f"{self.path}.staged"

    @property
    def _state(self) -> str:
        return f"{self.path}.state"


class Table(DirectoryDataset):
    """A table that supports full overwrites and merges."""

    def read(self) -> DataFrame:
        """Read all rows, using the staged copy while a full-table merge is being published."""
        if not self.dated_by and self._is_staged():
            return self._scan(self._staging)
        return super().read()

    def is_written(self) -> bool:
        """Return whether at least one write has completed, by this class or an external writer."""
        names = files.list_entry_names(self.spark, self.path)
        has_data = "_temporary" not in names and any(
            not name.startswith(("_", ".")) for name in names
        )
        return has_data or "_SUCCESS" in names or self._is_staged()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.recover()
        self._writer(self._clustered(df)).save(self.path)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, replacing existing rows that match on `keys`."""
        df = df.select(*self.columns)
        self.merge(
            df,
            lambda existing_df: existing_df.join(
                df.select(*keys), list(keys), "anti"
            ).unionByName(df),
        )

    def merge(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the day partitions affected by `changes_df` with `merge_fn` applied to their existing rows.

        The merged rows are staged first, so a failure during the overwrite loses no data:
        `recover` runs at the start of every write and completes it.
        """
        self.recover()
        if not files.exists(self.spark, self.path):
            self.replace(merge_fn(self.read()))
            return
        existing_df = self._scan(self.path)
        if self.dated_by:
            affected_days = changes_df.agg(
                collect_set(utc_date(self.dated_by))
            ).first()[0]
            existing_df = existing_df.filter(col(DAY_COLUMN).isin(affected_days))
        self._writer(self._clustered(merge_fn(existing_df.select(*self.columns)))).save(
            self._staging
        )
        files.write_text(self.spark, self._state, _STAGED)
        self.recover()

    def recover(self) -> None:
        """Complete any merge that is fully staged but not yet published."""
        if self._is_staged():
            self._write_days(self._scan(self._staging))
            files.write_text(self.spark, self._state, _PUBLISHED)

    def _is_staged(self) -> bool:
        return (
            files.exists(self.spark, self._state)
            and files.read_text(self.spark, self._state) == _STAGED
        )

    def _write_days(self, conformed_df: DataFrame) -> None:
        self._writer(conformed_df).option("partitionOverwriteMode", "dynamic").save(
            self.path
        )
