"""NumPy kernels that run on executors, over batches that Spark has partitioned.

This module has no imports from the package and is pickled by value with the tasks, so executors
need NumPy, pandas and PyArrow but do not need the package installed.
"""

import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain, groupby
from operator import iand
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_STAT_COLUMNS = ("low", "high", "largest_gap", "last_gap", "area")

_TABLES_PER_BATCH = 64
_PASSES_PER_BATCH = 10_000
_ROWS_PER_RANKING = 60_000
_VALUES_PER_PACKING = 500_000
_MIN_COMMON_COUNT = 100
_WORDS_PER_BLOCK = 15_000
_BINS = 64
_NODES_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": pa.float64(),
    }
)


class _ThrottleTimeline:
    """A batch of throttle blocks concatenated into one timeline for vectorized traversal."""

    def __init__(self, blocks: pa.RecordBatch, gap: int, width: int) -> None:
        sizes = blocks["instants"].value_lengths().to_numpy()
        self.borders = np.concatenate([[0], sizes.cumsum()])
        self.block = np.repeat(np.arange(len(sizes)), sizes)
        self._shift = np.arange(len(sizes)) * width - blocks["start"].to_numpy()
        instants = blocks["instants"].flatten()
        positions = instants.field("at").to_numpy() + self._shift[self.block]
        order = positions.argsort()
        self.instants = instants.take(order)
        self._places = positions[order]
        next_idx = self._places.searchsorted(self._places + gap)
        self._next_pass = np.where(
            next_idx < self.borders[self.block + 1], next_idx, np.arange(len(order))
        )

    def first_from(self, times: np.ndarray) -> np.ndarray:
        """Return the index of each block's first instant at or after its `times` value, or the block's end if none."""
        return self._places.searchsorted(times + self._shift).clip(
            self.borders[:-1], self.borders[1:]
        )

    def walk(self, pass_idx: np.ndarray) -> Iterator[np.ndarray]:
        """Yield `pass_idx`, then the indices of each successive pass. Each index stops at its block's last pass."""
        yield pass_idx
        while not np.array_equal(pass_idx, pass_idx := self._next_pass[pass_idx]):
            yield pass_idx


def tabulate_crossings(
    batches: Iterator[pa.RecordBatch], gap: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Build a transition table per throttle block, mapping each possible first pass to the resulting last pass."""
    for blocks in batches:
        timeline = _ThrottleTimeline(blocks, gap, width)
        latest_entry = timeline.first_from(blocks["start"].to_numpy() + gap)
        entries = np.flatnonzero(
            np.arange(len(timeline.block)) <= latest_entry[timeline.block]
        )
        (exits,) = deque(timeline.walk(entries), maxlen=1)
        offsets, times = entries.searchsorted(
            timeline.borders
        ), timeline.instants.field("at")
        tables = [
            pa.ListArray.from_arrays(offsets, times.take(indices))
            for indices in (entries, exits)
        ]
        yield pa.record_batch(
            [blocks["symbol"], blocks["start"], *tables],
            ["symbol", "start", "entries", "exits"],
        )


def compose_crossings(
    batches: Iterator[pd.DataFrame], gap: int
) -> Iterator[pd.DataFrame]:
    """Compose the transition tables of each symbol and segment, sorted by start, keeping the first table's entries."""

    def compose_segment(tables: Iterator) -> tuple:
        first = next(tables)
        entries, exits = first.entries, first.exits
        if entries[-1] < first.start + gap:
            # The first block may be suppressed entirely, in which case the next one starts unthrottled.
            entries = np.append(entries, first.start + gap)
            exits = np.append(exits, first.start - gap)
        for table in tables:
            exits = _apply_transition_table(table, exits, gap)
        return first.symbol, first.start, entries, exits

    for rows in batched(
        map(compose_segment, _group_by_segment(batches)), _TABLES_PER_BATCH
    ):
        yield pd.DataFrame(rows, columns=["symbol", "start", "entries", "exits"])


def follow_crossings(
    batches: Iterator[pd.DataFrame], gap: int
) -> Iterator[pd.DataFrame]:
    """Propagate each segment's initial `last_pass` through its sorted transition tables.

    Yields the preceding pass for each table whose first entry falls within `gap` of that pass.
    """

    def find_carryover_passes(tables: Iterator) -> Iterator[tuple]:
        last_pass = None
        for table in tables:
            last_pass = table.last_pass if last_pass is None else last_pass
            if table.entries[0] < last_pass + gap:
                yield table.symbol, table.start, last_pass
            last_pass = int(_apply_transition_table(table, last_pass, gap))

    for rows in batched(
        chain.from_iterable(map(find_carryover_passes, _group_by_segment(batches))),
        _PASSES_PER_BATCH,
    ):
        yield pd.DataFrame(rows, columns=["symbol", "start", "last_pass"])


def _group_by_segment(batches: Iterator[pd.DataFrame]) -> Iterator[Iterator]:
    tables = chain.from_iterable(batch.itertuples() for batch in batches)
    return (
        group
        for _, group in groupby(tables, lambda table: (table.symbol, table.stretch))
    )


def _apply_transition_table(
    table: tuple, last_passes: np.ndarray | int, gap: int
) -> np.ndarray:
    """Map the last pass times before a transition table to the last pass times after it."""
    entry_idx = table.entries.searchsorted(last_passes + gap)
    return np.where(
        entry_idx < len(table.entries),
        table.exits.take(entry_idx, mode="clip"),
        last_passes,
    )


def find_passes(
    batches: Iterator[pa.RecordBatch], gap: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's passes with the row counts they cover, and its `last_pass` with the count it suppresses."""
    names = ["symbol", "at", "id", "rows"]
    for blocks in batches:
        timeline = _ThrottleTimeline(blocks, gap, width)
        entries = timeline.first_from(blocks["last_pass"].to_numpy() + gap)
        is_pass = np.zeros(len(timeline.block), dtype=bool)
        for indices in timeline.walk(entries[entries < timeline.borders[1:]]):
            is_pass[indices] = True
        pass_idx = np.flatnonzero(is_pass)
        block = timeline.block[pass_idx]
        passes = timeline.instants.take(pass_idx)
        ends = np.minimum(
            np.append(pass_idx, len(is_pass))[1:], timeline.borders[block + 1]
        )
        rows_before = np.concatenate(
            [[0], timeline.instants.field("rows").to_numpy().cumsum()]
        )
        row_counts = rows_before[ends] - rows_before[pass_idx]
        yield pa.record_batch(
            [
                blocks["symbol"].take(block),
                passes.field("at"),
                passes.field("id"),
                row_counts,
            ],
            names,
        )
        suppressed = rows_before[entries] - rows_before[timeline.borders[:-1]]
        null_ids = pa.nulls(len(blocks), pa.int64())
        yield pa.record_batch(
            [blocks["symbol"], blocks["last_pass"], null_ids, suppressed], names
        ).filter(suppressed > 0)


def pack_values(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Pack each coalesced batch into one row per key, with `slot`, `value` and `count` arrays.

    Only frequent values are worth pre-aggregating. The rest are emitted individually with a count of 1.
    """
    for table in _coalesce_batches(batches, _VALUES_PER_PACKING):
        is_common = pc.is_in(
            table["value"],
            pa.array(np.sort(table["value"].to_numpy())[::_MIN_COMMON_COUNT]),
        )
        common = (
            table.filter(is_common)
            .group_by(table.column_names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        rare = table.filter(pc.invert(is_common))
        counts = pa.concat_tables(
            [
                common,
                pa.table(
                    [*rare.columns, pa.repeat(1, len(rare))], schema=common.schema
                ),
            ]
        )
        list_aggs = [(name, "list") for name in ("slot", "value", "count_all")]
        packed = counts.group_by(keys, use_threads=False).aggregate(list_aggs)
        yield from packed.rename_columns([*keys, "slot", "value", "count"]).to_batches()


def make_range_comparator(keys: list[str], baseline: range, current: range) -> Callable:
    """Return a cogroup function that computes empirical CDF distances for each comparison within one value range."""

    def compare(packed: pa.Table, comparisons: pa.Table) -> pa.Table:
        unpacked = pa.table(
            {
                name: packed[name].combine_chunks().flatten()
                for name in ("slot", "value", "count")
            }
        )
        counts = unpacked.group_by(["slot", "value"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        by_value = np.argsort(counts["value"].to_numpy())
        values, slots, weights = (
            counts[name].to_numpy()[by_value] for name in ("value", "slot", "count_sum")
        )
        by_slot = np.argsort(slots)
        sorted_slots = slots[by_slot]
        bounds = np.array([baseline.start, baseline.stop, current.start, current.stop])
        range_stats = np.empty((comparisons.num_rows, len(RANGE_STAT_COLUMNS)))
        for stats_row, comparison in zip(range_stats, comparisons.to_pylist()):
            baseline_from, baseline_to, current_from, current_to = (
                sorted_slots.searchsorted(bounds + comparison["anchor"])
            )
            rows = np.sort(
                np.concatenate(
                    [
                        by_slot[baseline_from:baseline_to],
                        by_slot[current_from:current_to],
                    ]
                )
            )
            value = values[rows]
            weight = weights[rows]
            offset = slots[rows] - comparison["anchor"]
            in_baseline = (offset >= baseline.start) & (offset < baseline.stop)
            baseline_cdf = (
                comparison["baseline_below"] + (weight * in_baseline).cumsum()
            ) / comparison["baseline_n"]
            current_cdf = (
                comparison["current_below"] + (weight * ~in_baseline).cumsum()
            ) / comparison["current_n"]
            gaps = np.abs(baseline_cdf - current_cdf)
            widths = value[1:] - value[:-1]
            # Tied values form a single CDF step, so only the gap after the last one counts.
            largest_gap = (gaps[:-1] * (widths > 0)).max(initial=gaps[-1])
            stats_row[:] = (
                value[0],
                value[-1],
                largest_gap,
                gaps[-1],
                (gaps[:-1] * widths).sum(),
            )
        key_columns = {
            name: comparisons[name] for name in (*keys, "anchor", "current_n")
        }
        return pa.table(key_columns | dict(zip(RANGE_STAT_COLUMNS, range_stats.T)))

    return compare


def make_tree_trainer(
    features: Sequence[str],
    n_trees: int,
    settings: SimpleNamespace,
    warm_start: "LeafIndex | None" = None,
) -> Callable:
    """Return a grouped-map function that fits `n_trees` boosted trees to a sample and returns their nodes.

    The sample holds `features` and `label`. Each tree takes a Newton step on the logistic loss, scaled
    by the learning rate. The first tree also includes the base log-odds. If `warm_start` holds the first
    trees, already trained on the same sample, only the remaining trees are trained and returned.
    """

    def train(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("row_id", "ascending"), ("label", "ascending")])
        rng = np.random.default_rng(settings.seed)
        labels = sample["label"].to_numpy()
        quantiles = np.arange(1, _BINS + 1) / _BINS
        edges = {
            name: np.unique(
                np.quantile(sample[name].to_numpy(), quantiles, method="lower")
            )
            for name in features
        }
        bins = np.stack(
            [edges[name].searchsorted(sample[name].to_numpy()) for name in features]
        ).astype(np.uint8)
        base_margin = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        margins = np.full(len(labels), base_margin)
        nodes = []
        if warm_start:
            values = np.column_stack([sample[name].to_numpy() for name in features])
            for rows in np.array_split(
                np.arange(len(labels)), 1 + len(labels) // _ROWS_PER_RANKING
            ):
                margins[rows] = tree_margins(warm_start, values[rows])[:, -1]
        for tree in range(n_trees):
            in_bag = rng.random(len(labels)) < settings.row_share
            feature_subset = rng.permutation(len(features))[
                : max(1, round(settings.feature_share * len(features)))
            ]
            if warm_start and tree < len(warm_start.last_words):
                continue
            probs = 1 / (1 + np.exp(-margins))
            grad_stats = (
                np.stack([labels - probs, probs * (1 - probs), np.ones(len(labels))])
                * in_bag
            )
            splits, leaves, margin_updates = _grow_tree(
                bins[feature_subset], grad_stats, settings
            )
            margins += margin_updates
            for node, (column, split_bin) in splits.items():
                name = features[feature_subset[column]]
                nodes.append(
                    (
                        tree,
                        node,
                        name,
                        edges[name][split_bin],
                        2 * node + 1,
                        2 * node + 2,
                        None,
                    )
                )
            nodes += [
                (tree, node, *[None] * 4, value + base_margin * (tree == 0))
                for node, value in leaves.items()
            ]
        return pa.table(list(zip(*nodes)), schema=_NODES_SCHEMA)

    return train


def _grow_tree(
    bins: np.ndarray, grad_stats: np.ndarray, settings: SimpleNamespace
) -> tuple[dict, dict, np.ndarray]:
    """Grow a tree level by level from gradient, Hessian and row count histograms.

    Returns each split's column and last left bin, each leaf's value, and each row's margin update.
    """

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.leaf_penalty)

    def build_cumulative_histograms(
        rows: np.ndarray, nodes: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        cells = nodes * _BINS + bins.take(rows, axis=1)
        weights = grad_stats.take(rows, axis=1)
        histograms = [
            [np.bincount(column, weight, n_nodes * _BINS) for column in cells]
            for weight in weights
        ]
        return (
            np.reshape(histograms, (len(grad_stats), len(bins), n_nodes, _BINS))
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )

    n_rows, in_bag = bins.shape[1], grad_stats[2] > 0
    splits = {}
    leaves = {}
    margin_updates = np.zeros(n_rows)
    level_nodes, rows, node_idx = (
        np.array([0]),
        np.arange(n_rows),
        np.zeros(n_rows, np.int64),
    )
    left = build_cumulative_histograms(rows, node_idx, 1)
    for depth in range(settings.max_depth + 1):
        total = left[..., -1:]
        has_min_rows = np.minimum(left[2], total[2] - left[2]) >= max(
            settings.min_leaf_rows, 1
        )
        gains = (
            (score_node(left) + score_node(total - left) - score_node(total))
            * has_min_rows
        ).reshape(len(level_nodes), -1)
        column, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
        should_split = (gains.max(axis=1) > 0) & (depth < settings.max_depth)
        values = (
            settings.learning_rate
            * total[0, :, 0, 0]
            / (total[1, :, 0, 0] + settings.leaf_penalty)
        )
        splits |= zip(
            level_nodes[should_split].tolist(),
            zip(column[should_split], split_bin[should_split]),
        )
        leaves |= zip(level_nodes[~should_split].tolist(), values[~should_split])
        if not should_split.all():
            margin_updates[rows] = values.take(node_idx)
            active_idx = np.flatnonzero(should_split.take(node_idx))
            rows, node_idx = rows.take(active_idx), (should_split.cumsum() - 1).take(
                node_idx.take(active_idx)
            )
        if not should_split.any():
            break
        parents, column, split_bin = (
            left[:, should_split],
            column[should_split],
            split_bin[should_split],
        )
        goes_right = bins.take(
            (column * n_rows).take(node_idx) + rows
        ) > split_bin.take(node_idx)
        # Histogram subtraction: build only the smaller child's histogram and derive its sibling's from the parent.
        right_is_smaller = (
            2 * parents[2, np.arange(len(split_bin)), column, split_bin]
            > parents[2, :, 0, -1]
        )
        smaller_idx = np.flatnonzero(
            (goes_right == right_is_smaller.take(node_idx)) & in_bag.take(rows)
        )
        smaller_hist = build_cumulative_histograms(
            rows.take(smaller_idx), node_idx.take(smaller_idx), len(split_bin)
        )
        left = (parents - smaller_hist).repeat(2, axis=1)
        left[:, 2 * np.arange(len(split_bin)) + right_is_smaller] = smaller_hist
        level_nodes = (2 * level_nodes[should_split, None] + [1, 2]).ravel()
        node_idx = 2 * node_idx + goes_right
    return splits, leaves, margin_updates


class LeafIndex(NamedTuple):
    """Bitset index of boosted trees, with one bit per leaf. Each word belongs to a single tree.

    For each feature, `thresholds` splits its values into intervals, and `admitted` holds one row of
    words per interval: a bitmask of the leaves reachable by values in that interval.
    """

    thresholds: list[np.ndarray]
    admitted: list[np.ndarray]
    leaf_values: np.ndarray
    last_words: np.ndarray


def tree_margins(index: LeafIndex, features: np.ndarray) -> np.ndarray:
    """Return the cumulative margin (sum of leaf values) after each tree, for each row of `features`."""
    intervals = [
        thresholds.searchsorted(values)
        for values, thresholds in zip(features.T, index.thresholds)
    ]
    row_starts = np.arange(len(index.leaf_values)) * index.leaf_values.shape[1]
    margins = np.empty((len(features), len(index.last_words)))
    # Process rows in blocks that fit in the CPU cache.
    block_size = 1 + _WORDS_PER_BLOCK // (1 + len(index.leaf_values))
    for block in (
        slice(start, start + block_size)
        for start in range(0, len(features), block_size)
    ):
        leaf_mask = reduce(
            iand,
            (
                masks.take(indices[block], axis=0)
                for masks, indices in zip(index.admitted, intervals)
            ),
        )
        # One bit per tree remains set. An all-zero word maps to position 64, where the leaf value is 0.
        positions = np.bitwise_count(leaf_mask - np.uint64(1))
        margins[block] = (
            index.leaf_values.take(row_starts + positions)
            .cumsum(axis=1)
            .take(index.last_words, axis=1)
        )
    return margins


def scores_by_round(
    batches: Iterator[pa.RecordBatch], index: LeafIndex, rounds: range
) -> Iterator[pa.RecordBatch]:
    """Score each batch and yield one row per boosting round, with the margins split by `label` into UP and other."""
    for batch in batches:
        features = np.column_stack(
            [column.to_numpy() for column in batch.drop_columns("label").columns]
        )
        margins = tree_margins(index, features).T[rounds]
        is_up = batch["label"].to_numpy() == 1
        yield pa.record_batch(
            {
                "tree": rounds,
                "ups": list(margins[:, is_up]),
                "downs": list(margins[:, ~is_up]),
            }
        )


def round_auc(scores: pa.Table) -> pa.Table:
    """Compute ROC AUC for one round of `scores_by_round` output. Ties count as half; null unless both labels occur."""
    up_scores, down_scores = (
        np.sort(scores[name].combine_chunks().flatten().to_numpy())
        for name in ("ups", "downs")
    )
    concordant_pairs = (
        sum(
            int(down_scores.searchsorted(up_scores, side).sum())
            for side in ("left", "right")
        )
        / 2
    )
    auc = (
        concordant_pairs / (len(up_scores) * len(down_scores))
        if len(up_scores) and len(down_scores)
        else None
    )
    return pa.table(
        {"tree": scores["tree"][:1], "roc_auc": pa.array([auc], pa.float64())}
    )


def scores_by_range(
    batches: Iterator[pa.RecordBatch], index: LeafIndex, cuts: dict[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Score each coalesced batch and yield margin counts per round, label and range between the round's `cuts`."""
    for table in _coalesce_batches(batches, _ROWS_PER_RANKING):
        features = np.column_stack(
            [column.to_numpy() for column in table.drop_columns("label").columns]
        )
        for label in (0, 1):
            margins = tree_margins(index, features[table["label"].to_numpy() == label])
            if len(margins):
                yield from (
                    _count_scores_by_range(margins[:, tree], cuts[tree], tree, label)
                    for tree in cuts
                )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `rows` rows."""
    for first in batches:
        buffer, size = [first], len(first)
        while size < rows and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            size += len(batch)
        yield pa.Table.from_batches(buffer)


def _count_scores_by_range(
    margins: np.ndarray, cuts: np.ndarray, tree: int, label: int
) -> pa.RecordBatch:
    scores, counts = np.unique(margins, return_counts=True)
    offsets = np.unique(np.concatenate([[0], scores.searchsorted(cuts), [len(scores)]]))
    ranges = cuts.searchsorted(scores[offsets[:-1]], "right")
    list_columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (scores, counts.astype(np.int32))
    ]
    key_columns = [np.full(len(ranges), tree), ranges, np.full(len(ranges), label)]
    return pa.record_batch(
        [*key_columns, *list_columns], ["tree", "range", "label", "scores", "counts"]
    )


def range_pairs(counted: pa.Table) -> pa.Table:
    """Count `ups`, `downs` and concordant pairs for one round and range of `scores_by_range` output."""

    def get_sorted_scores(label: int) -> tuple[np.ndarray, np.ndarray]:
        label_rows = counted.filter(counted["label"].to_numpy() == label)
        scores, counts = (
            label_rows[name].combine_chunks().flatten().to_numpy()
            for name in ("scores", "counts")
        )
        order = scores.argsort()
        return scores[order], counts[order].astype(np.int64)

    (up_scores, up_counts), (down_scores, down_counts) = get_sorted_scores(
        1
    ), get_sorted_scores(0)
    cumulative_downs = np.concatenate([[0], down_counts.cumsum()])
    downs_below = (
        sum(
            cumulative_downs[down_scores.searchsorted(up_scores, side)]
            for side in ("left", "right")
        )
        / 2
    )
    totals = {
        "ups": [up_counts.sum()],
        "downs": [down_counts.sum()],
        "pairs_won": [(up_counts * downs_below).sum()],
    }
    return pa.table(
        {"tree": counted["tree"][:1], "range": counted["range"][:1], **totals}
    )
