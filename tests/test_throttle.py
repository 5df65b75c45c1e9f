"""Tests comparing the parallel throttle with a sequential reference implementation."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unix_micros

from tests.support import assert_same_rows, at, make_df, collect_records
from tickloom.functions import kernels
from tickloom.operators.throttle import TimeGrid, throttle

INTERVAL = timedelta(seconds=0.5)
SCHEMA = "symbol string, time timestamp, id bigint"


def test_matches_sequential_reference(spark, whole_and_split):
    rng = random.Random(3)
    seconds_by_symbol = {
        "never pauses": [rng.randrange(-100_000, 300_000) / 1000 for _ in range(8000)],
        "steady beat": [0.35 * step for step in range(1500)],
        "exactly the interval": [59, 59.5, 60, 60.499999, 60.5],
        "held back across a border": [59.9, 60.1, 60.2, 119.9, 240],
        "one instant": [7] * 50,
        "across hours and days": [
            3600 * hour + step * 0.3 for hour in (1, 2, 24, 48) for step in range(-9, 9)
        ],
    }
    events = [
        (symbol, at(second))
        for symbol, times in seconds_by_symbol.items()
        for second in times
    ]
    rows = [
        (*event, row_id) for row_id, event in enumerate(rng.sample(events, len(events)))
    ]

    expected = []
    for symbol, time, row_id in sorted(rows):
        if (
            expected
            and expected[-1]["symbol"] == symbol
            and time - expected[-1]["time"] < INTERVAL
        ):
            expected[-1]["suppressed"] += 1
        else:
            expected.append(
                {"id": row_id, "symbol": symbol, "time": time, "suppressed": 0}
            )
    assert_same_rows(
        throttle(make_df(spark, rows, SCHEMA), "time", "id", INTERVAL), expected
    )


def test_only_skewed_symbol_minute_is_split_into_smaller_blocks(spark, small_groups):
    events = [("dense", step / 10) for step in range(600)] + [
        ("dense", 60 + 6 * step) for step in range(10)
    ]
    events += [("calm", 6 * step) for step in range(10)]
    df = make_df(spark, [(symbol, at(second), 0) for symbol, second in events], SCHEMA)
    grid = TimeGrid.of(df, "time", INTERVAL)
    blocks = collect_records(
        grid.blocks(df.withColumns({"at": unix_micros("time"), "rows": lit(1)}))
    )
    assert max(len(block["instants"]) for block in blocks) <= 30
    unsplit_block_symbols = [
        block["symbol"]
        for block in blocks
        if block["end"] - block["start"] == grid.width
    ]
    assert sorted(unsplit_block_symbols) == ["calm", "dense"]
    assert len(grid.stretches) == 3


@settings(deadline=None, database=None)
@given(times=st.sets(st.integers(-40, 120), min_size=1), gap=st.integers(1, 10))
def test_throttle_kernels_find_all_emitted_rows(times, gap):
    expected = Counter()
    for time in sorted(times):
        last_emit = max(expected, default=time - gap)
        expected[time if time >= last_emit + gap else last_emit] += 2

    def propagate_last_emits(
        crossings_pdf: pd.DataFrame, level_widths: list[int]
    ) -> dict[int, int]:
        crossings_pdf, parent_emits = (
            crossings_pdf.assign(
                stretch=crossings_pdf["start"] // level_widths[0] if level_widths else 0
            ),
            {},
        )
        if level_widths:
            parent_emits = propagate_last_emits(
                pd.concat(
                    kernels.compose_crossings(
                        [crossings_pdf[:3], crossings_pdf[3:]], gap
                    )
                ),
                level_widths[1:],
            )
        crossings_pdf["last_pass"] = [
            parent_emits.get(start, start - gap) for start in crossings_pdf["start"]
        ]
        batches = kernels.follow_crossings([crossings_pdf[:3], crossings_pdf[3:]], gap)
        return {
            row.start: row.last_pass for batch in batches for row in batch.itertuples()
        }

    blocks = [
        {
            "symbol": "A",
            "start": start,
            "instants": [{"at": time, "id": time, "rows": 2} for time in block][::-1],
        }
        for start, block in groupby(sorted(times), lambda time: time // 10 * 10)
    ]
    (crossings,) = kernels.tabulate_crossings(
        [pa.RecordBatch.from_pylist(blocks)], gap, width=10
    )
    last_emit_before_block = propagate_last_emits(
        crossings.to_pandas(), level_widths=[20, 60]
    )
    seeded_blocks = [
        block
        | {
            "last_pass": last_emit_before_block.get(
                block["start"], block["start"] - gap
            )
        }
        for block in blocks
    ]
    actual = Counter()
    for row in pa.Table.from_batches(
        kernels.find_passes([pa.RecordBatch.from_pylist(seeded_blocks)], gap, 10)
    ).to_pylist():
        actual[row["at"]] += row["rows"]
    assert actual == expected


def test_interval_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        throttle(make_df(spark, [], SCHEMA), "time", "id", timedelta(0))
