"""Skew-resistant running aggregates and next-row lookups.

A window partitioned by symbol sorts all rows of a hot symbol in a single task. This module splits
the sort order using `RangeBoundaries` and partitions the window by key and range instead. State
from other ranges comes from a small table with one partial aggregate per key and range. It is added
to each range as a synthetic boundary ("edge") row, which is visible to the window function but
dropped from the output. Results match a standard window regardless of the range boundaries.

The input is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.functions.numbers import null_to_zero
from tickloom.operators.ranges import RANGE_COLUMN, RangeBoundaries

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedRows:
    """Window operations that add columns to `rows`, partitioned by `keys` and sorted by `order_cols`.

    Pass `boundaries` if they are cheaper to compute from another DataFrame, such as the input to an
    aggregation. In that case, `rows` must already have its ranges assigned from those boundaries.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        boundaries: RangeBoundaries | None = None,
    ) -> None:
        self._columns = rows.columns
        self._keys = keys
        self._order = order_cols
        self._ranges = boundaries or RangeBoundaries.of(rows, order_cols)
        self._rows = rows if boundaries else self._ranges.assign(rows)
        # Boundary rows have nulls in the order columns, so they sort first within their range.
        self._inside = Window.partitionBy(*keys, RANGE_COLUMN).orderBy(*order_cols)
        self._across = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)

    def with_running_sums(self, **exprs: Column) -> DataFrame:
        """Add `<name>_through` (inclusive running sum) and `<name>_total` (per-key total) for each expression."""
        inputs, edges, results = {}, {}, {}
        for name, expr in exprs.items():
            running_col = f"{name}_through"
            total_col = f"{name}_total"
            inputs[running_col] = inputs[total_col] = expr
            edges[running_col] = F.sum(running_col).over(
                self._across.rowsBetween(*_PRECEDING_FRAME)
            )
            edges[total_col] = F.sum(total_col).over(
                self._across.rowsBetween(*_UNBOUNDED_FRAME)
            ) - null_to_zero(total_col)
            results[running_col] = F.sum(running_col).over(
                self._inside.rowsBetween(*_CUMULATIVE_FRAME)
            )
            results[total_col] = F.sum(total_col).over(
                self._inside.rowsBetween(*_UNBOUNDED_FRAME)
            )
        return self._scan(inputs, F.sum, edges, results)

    def with_positions(self) -> DataFrame:
        """Add `position` (1-based row number within the key) and `key_rows` (row count for the key)."""
        counted_df = self.with_running_sums(_rows=lit(1))
        return counted_df.withColumnsRenamed(
            {"_rows_through": "position", "_rows_total": "key_rows"}
        )

    def with_running_max(self, **exprs: Column) -> DataFrame:
        """Add the running maximum of each expression, including the current row."""
        return self._accumulate(exprs, F.max, F.max)

    def with_last_known(self, **exprs: Column) -> DataFrame:
        """Forward-fill each expression with its last non-null value at or before the current row."""
        return self._accumulate(
            exprs,
            summary=lambda name: max_by(
                name, when(isnotnull(name), struct(*self._order))
            ),
            running=lambda name: last(name, ignorenulls=True),
        )

    def with_next(self, **exprs: Column) -> DataFrame:
        """Add each expression's value from the next row (`lead`), or null for a key's last row."""
        nulls_last_window = self._inside.orderBy(*map(asc_nulls_last, self._order))
        return self._scan(
            exprs,
            summary=lambda name: min_by(name, struct(*self._order)),
            edges={name: lead(name).over(self._across) for name in exprs},
            results={name: lead(name).over(nulls_last_window) for name in exprs},
        )

    def _accumulate(
        self,
        exprs: dict[str, Column],
        summary: Callable[[str], Column],
        running: Callable[[str], Column],
    ) -> DataFrame:
        edges = {
            name: running(name).over(self._across.rowsBetween(*_PRECEDING_FRAME))
            for name in exprs
        }
        results = {
            name: running(name).over(self._inside.rowsBetween(*_CUMULATIVE_FRAME))
            for name in exprs
        }
        return self._scan(exprs, summary, edges, results)

    def _scan(
        self,
        exprs: dict[str, Column],
        summary: Callable[[str], Column],
        edges: dict[str, Column],
        results: dict[str, Column],
    ) -> DataFrame:
        """Aggregate `exprs` per range with `summary`, build boundary rows with `edges`, then evaluate `results`."""
        df = self._rows.withColumns({**exprs, "_is_edge": lit(False)})
        if not self._ranges.is_single:
            range_summaries = df.groupBy(*self._keys, RANGE_COLUMN).agg(
                *[summary(name).alias(name) for name in exprs]
            )
            df = df.unionByName(
                range_summaries.withColumns({**edges, "_is_edge": lit(True)}),
                allowMissingColumns=True,
            )
        new_cols = [name for name in exprs if name not in self._columns]
        return (
            df.withColumns(results)
            .filter(~col("_is_edge"))
            .select(*self._columns, *new_cols)
        )
