"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each round places many pieces at once:

1. New sequences are opened, up to a lower bound on the number that the longest pending pieces need.
2. Each sequence emits its gap (remaining capacity) as a candidate slot. It emits several slots if the longest
   pending piece would fit that many times, so that short pieces do not take a round each.
3. Slots and pieces are range-sorted together by descending size. In this order, the most recent unassigned
   slot is a piece's best fit: the smallest gap that holds it. When pieces compete for the same
   slot, the first in rank gets it and the next falls back to the previous slot.
4. Gaps shrink by the size of their assigned pieces, and unmatched pieces carry over to the next round.

The scan acts as a stack of slots whose depth is a running sum, so range partitions are processed in parallel
and a piece's slot is the preceding row at the same depth. Each depth has at most two rows per length, which
bounds group size even when many documents have the same length. The round count does not grow with the corpus.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    substring,
    when,
)

from tickloom.errors import InputError
from tickloom.llm.frames import (
    union_all,
    unique_column_name,
    with_lookup,
    with_running_total,
)
from tickloom.llm.tokenizing import ID_BYTES, with_token_ids
from tickloom.session import materialize

CAPACITY = 2048

# Change in the depth of the slot stack: a gap pushes and a piece pops.
_GAP, _PIECE = 1, -1


class _RoundPlan(NamedTuple):
    """Parameters for one packing round, derived from all pending pieces and open gaps."""

    shortest: int
    longest: int
    new_sequences: int
    max_offers: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full `text`, append `eos_token_id`, and split only documents longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`, encoded
    as unsigned little-endian 32-bit integers. Every row is processed, including duplicates and rows with a
    null `doc_id`. Null or empty text produces only the EOS token. Other columns are ignored.
    """
    tokenized_df = with_token_ids(
        docs.select("doc_id", "text"), tokenizer_path, eos_token_id
    )
    num_tokens = (F.length("ids") / ID_BYTES).cast("long")
    starts = posexplode(sequence(lit(0), num_tokens - 1, lit(capacity))).alias(
        "piece", "start"
    )
    ids = substring(
        "ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    length = least(num_tokens - col("start"), lit(capacity))
    return tokenized_df.select("*", starts).select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack(pieces_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset`, placing pieces contiguously in each sequence.

    Each `length` must be between 1 and `capacity`. Ties are broken by input order, duplicate rows are placed
    separately, and empty input returns no rows. Existing output columns are overwritten.
    """
    spark = pieces_df.sparkSession
    row_id_col = unique_column_name(pieces_df)
    indexed_df = materialize(
        pieces_df.withColumn(row_id_col, monotonically_increasing_id()),
        compression="zstd",
    )
    state_df = indexed_df.select(*_state(_PIECE, col(row_id_col), col("length")))
    placement_dfs = [
        spark.createDataFrame([], "id long, sequence_id long, offset long").limit(0)
    ]
    num_sequences = 0
    while plan := _plan_round(state_df, capacity):
        new_gaps_df = spark.range(
            num_sequences, num_sequences + plan.new_sequences
        ).select(*_state(_GAP, col("id"), lit(capacity)))
        num_sequences += plan.new_sequences
        round_df = materialize(
            _fill_gaps(
                _match_pieces_to_gaps(
                    _expand_gap_candidates(state_df.unionByName(new_gaps_df), plan)
                ),
                capacity,
            )
        )
        is_placed = (col("step") == _PIECE) & isnotnull("sequence_id")
        placement_dfs.append(
            round_df.filter(is_placed).select("id", "sequence_id", "offset")
        )
        state_df = round_df.filter(~is_placed).select("step", "id", "size")
    return with_lookup(
        indexed_df,
        union_all(placement_dfs),
        {"id": col(row_id_col)},
        lambda placement: {
            "sequence_id": placement["sequence_id"],
            "offset": placement["offset"],
        },
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated `ids` and start `offsets` of its pieces."""
    pieces = array_sort(collect_list(struct("offset", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", col("pieces.offset").alias("offsets"), ids.alias("ids")
    )


def _state(step: int, identifier: Column, size: Column) -> list[Column]:
    return [
        lit(step).alias("step"),
        identifier.alias("id"),
        size.cast("long").alias("size"),
    ]


def _plan_round(state_df: DataFrame, capacity: int) -> _RoundPlan | None:
    """Plan the next round from histograms of piece and gap sizes. Return None if no pieces are pending."""
    size = when(col("size").between(1, capacity), col("size")).otherwise(0)
    histograms = {step: np.zeros(capacity + 1, np.int64) for step in (_PIECE, _GAP)}
    for step, length, count in state_df.groupBy("step", size).count().collect():
        histograms[step][length] = count
    piece_counts = histograms[_PIECE]
    gap_counts = histograms[_GAP]
    if piece_counts[0]:
        raise InputError(
            f"{piece_counts[0]} pieces have no length from 1 to {capacity}"
        )
    if not piece_counts.any():
        return None
    shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    if 2 * longest > capacity:
        num_new_sequences = int(piece_counts[capacity // 2 + 1 :].sum())
    else:
        # For each length, the tokens in pieces at least that long minus the capacity of the gaps that could hold them.
        excess_tokens = ((piece_counts - gap_counts) * np.arange(capacity + 1))[
            : longest // 2 : -1
        ].cumsum()
        num_new_sequences = max(0, -(-int(excess_tokens.max()) // capacity))
    # Cap the slots per gap: `max_offers` from each gap that fits the longest piece is enough for every piece.
    num_large_gaps = max(1, num_new_sequences + int(gap_counts[longest:].sum()))
    return _RoundPlan(
        shortest,
        longest,
        num_new_sequences,
        max_offers=-(-int(piece_counts.sum()) // num_large_gaps),
    )


def _expand_gap_candidates(state_df: DataFrame, plan: _RoundPlan) -> DataFrame:
    num_slots = least(floor(col("size") / plan.longest), lit(plan.max_offers))
    copy_ids = sequence(lit(1), greatest(lit(1), when(col("step") == _GAP, num_slots)))
    return state_df.filter(col("size") >= plan.shortest).withColumn(
        "copy", explode(copy_ids)
    )


def _match_pieces_to_gaps(events_df: DataFrame) -> DataFrame:
    """Return one row per gap and piece, with its own or assigned `sequence_id` and `gap` (null for unmatched pieces)."""
    depths_df = with_running_total(
        events_df, [desc("size"), desc("step"), "id", "copy"], runs=["size", "step"]
    )
    is_gap = col("step") == _GAP
    depth_window = Window.partitionBy(col("total") + (~is_gap).cast("int")).orderBy(
        desc("size"), desc("step")
    )
    slot = when(
        is_gap, struct(col("id").alias("sequence_id"), col("size").alias("gap"))
    )
    matched_df = depths_df.withColumn(
        "offer", coalesce(slot, lag(slot).over(depth_window))
    )
    return matched_df.filter(col("copy") == 1).select("step", "id", "size", "offer.*")


def _fill_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each sequence's new pieces and set its gap size to the remaining capacity."""
    is_gap = col("step") == _GAP
    # Each unmatched piece gets its own window partition, and a gap sorts after its pieces.
    sequence_window = Window.partitionBy(
        "sequence_id", when(isnull("sequence_id"), col("id"))
    )
    used_tokens = F.sum(when(is_gap, 0).otherwise(col("size"))).over(
        sequence_window.orderBy("step", desc("size"), "id")
    )
    return matched_df.withColumn("left", col("gap") - used_tokens).select(
        "step",
        "id",
        when(is_gap, col("left")).otherwise(col("size")).alias("size"),
        "sequence_id",
        (capacity - col("left") - matched_df["size"]).alias("offset"),
    )
