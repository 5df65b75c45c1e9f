"""Build a suffix array over many integer sequences and find their longest previous factors.

The input has one row per element: its `symbol` (non-negative), its `position` (unique, and consecutive
within a sequence), its `sequence` (the position of that sequence's first element) and the sequence's
`length`. Suffixes never cross sequence boundaries.

Prefix doubling ranks the prefixes of 2, 4, 8... symbols, each from the ranks of its two halves. Only
distinct pairs are sorted, so even a very common prefix is a single row, and a sequence is dropped from
later rounds once the prefix length covers it. A suffix's sort key is its first symbol followed by the
second-half rank from each round. No step groups more than one sequence or one block of the array.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    get,
    lead,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from tickloom.llm.frames import union_all, with_ranks, with_running_total
from tickloom.llm.tasks import ship_package
from tickloom.session import materialize

BLOCK_ROWS = 1024

# Rank for positions past the end of a sequence. Sorts before all other ranks.
_END_SENTINEL = -1
_SWEEP_SCHEMA = "index long, position long, lcp long, shared long, open boolean"


def build_suffix_array(elements: DataFrame) -> DataFrame:
    """Return each suffix's `position`, `size`, `index` in sort order (0-based, ties broken by position),
    and `lcp`, the length of its longest common prefix with the preceding suffix.
    """
    sort_keys, rank_tables = _run_prefix_doubling(elements)
    numbered = with_running_total(
        sort_keys.withColumn("step", lit(1)), ["key", "position"]
    )
    suffixes = numbered.select(
        "position", "size", (col("total") - 1).alias("index"), "key"
    )
    previous = suffixes.select(
        (col("index") + 1).alias("index"), col("key").alias("previous")
    )
    return materialize(
        _compute_lcp(suffixes.join(previous, "index", "left"), rank_tables)
    )


def find_longest_previous_factors(
    suffixes: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each suffix's `position` and `shared`, the length of its longest prefix that also starts earlier.

    Suffixes with a common prefix form an LCP interval, represented by its earliest suffix. When two
    intervals merge, the later representative's longest previous factor is resolved. Blocks of the array
    are swept in parallel. Only representatives of intervals that touch a block boundary move on to the
    next level, which sweeps `block_rows` blocks at a time. Positions with no earlier match are omitted.
    """
    ship_package(suffixes.sparkSession)
    is_duplicate = col("lcp") == col("size")
    resolved = [
        suffixes.filter(is_duplicate).select("position", col("size").alias("shared"))
    ]
    pending = suffixes.filter(~is_duplicate).select(
        "index", "position", "lcp", lit(0).cast("long").alias("shared")
    )
    n_suffixes, span = suffixes.count(), block_rows
    while True:
        blocks = pending.withColumn("block", expr(f"index div {span}")).groupBy("block")
        swept = materialize(blocks.applyInArrow(_sweep_block, _SWEEP_SCHEMA))
        if span >= n_suffixes:
            return union_all([*resolved, swept.select("position", "shared")]).filter(
                col("shared") > 0
            )
        resolved.append(swept.filter(~col("open")).select("position", "shared"))
        pending = swept.filter("open").drop("open")
        span = span * block_rows


def _run_prefix_doubling(elements: DataFrame) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Return the suffix sort keys and, per prefix length, a table mapping each `rank` to the ranks of its halves."""
    max_length = elements.agg(F.max("length")).first()[0] or 0
    size = (col("sequence") + col("length") - col("position")).alias("size")
    prefixes = elements.select(
        "sequence", "position", "length", col("symbol").cast("long").alias("left")
    )
    key_parts = [
        prefixes.select(
            "position", size, lit(0).alias("span"), col("left").alias("name")
        )
    ]
    rank_tables = {}
    span = 1
    while span < max_length:
        right_rank = lead("left", span, _END_SENTINEL).over(
            Window.partitionBy("sequence").orderBy("position")
        )
        pairs = materialize(
            prefixes.filter(col("length") > span).withColumn("right", right_rank)
        )
        second_halves = pairs.select(
            "position", size, lit(span).alias("span"), col("right").alias("name")
        )
        key_parts.append(second_halves.filter(col("name") != _END_SENTINEL))
        span *= 2
        if span < max_length:
            unfinished = pairs.filter(col("length") > span)
            rank_tables[span] = with_ranks(
                unfinished.select("left", "right").distinct(), ["left", "right"]
            )
            ranked = unfinished.join(rank_tables[span], ["left", "right"])
            prefixes = ranked.select(
                "sequence", "position", "length", col("rank").alias("left")
            )
    sort_key = sort_array(collect_list(struct("span", "name")))["name"]
    return (
        union_all(key_parts).groupBy("position", "size").agg(sort_key.alias("key")),
        rank_tables,
    )


def _compute_lcp(
    adjacent_suffixes: DataFrame, rank_tables: dict[int, DataFrame]
) -> DataFrame:
    """Compute LCP lengths by finding the first mismatched ranks of adjacent keys and bisecting to single symbols."""
    mismatch_index = (
        array_position(
            zip_with("key", "previous", lambda a, b: a.eqNullSafe(b)), False
        ).cast("int")
        - 1
    )
    span = when(col("equal") > 0, expr("shiftleft(1L, equal - 1)")).otherwise(0)
    mismatches = materialize(
        adjacent_suffixes.withColumn("equal", mismatch_index).select(
            "position",
            "size",
            "index",
            when(col("equal") < 0, col("size")).otherwise(span).alias("lcp"),
            span.alias("span"),
            get("key", "equal").alias("a"),
            get("previous", "equal").alias("b"),
        )
    )
    pending = mismatches.limit(0)
    for length, rank_table in sorted(rank_tables.items(), reverse=True):
        pending = pending.unionByName(mismatches.filter(col("span") == length))
        for side in "ab":
            lookup = rank_table.withColumnsRenamed(
                {"rank": side, "left": f"{side}_left", "right": f"{side}_right"}
            )
            pending = pending.join(lookup, side, "left")
        left_matches = col("a_left") == col("b_left")
        next_ranks = {
            side: when(left_matches, col(f"{side}_right")).otherwise(
                col(f"{side}_left")
            )
            for side in "ab"
        }
        lcp = col("lcp") + when(left_matches, length // 2).otherwise(0)
        pending = pending.withColumns({**next_ranks, "lcp": lcp}).select(
            *mismatches.columns
        )
    return pending.unionByName(mismatches.filter(col("span") <= 1)).select(
        "position", "size", "index", "lcp"
    )


def _sweep_block(block: pa.Table) -> pa.Table:
    """Merge a block's LCP intervals bottom-up and flag unresolved suffixes as `open`."""
    block = block.sort_by("index")
    positions = block["position"].to_pylist()
    shared = block["shared"].to_pylist()
    lcp = block["lcp"].to_numpy()
    intervals = []
    for row, boundary_lcp in enumerate([*lcp.tolist(), -1]):
        while len(intervals) > 1 and intervals[-1][0] >= boundary_lcp:
            (depth, right), (outer_depth, left) = intervals.pop(), intervals.pop()
            earlier, later = (
                (left, right) if positions[left] < positions[right] else (right, left)
            )
            shared[later] = max(shared[later], depth)
            intervals.append((outer_depth, earlier))
        intervals.append((boundary_lcp, row))
    left_edge_lcp = np.minimum.accumulate(lcp)
    right_edge_lcp = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_open = np.maximum(left_edge_lcp, right_edge_lcp) > shared
    # The LCP of two consecutive open rows is the minimum LCP over the range between them.
    open_lcp = lcp.copy()
    open_lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    return pa.table(
        {
            "index": block["index"],
            "position": positions,
            "lcp": open_lcp,
            "shared": shared,
            "open": is_open,
        }
    )
