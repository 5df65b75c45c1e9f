"""Tests for sliding windows against hand-computed cases and per-tick reference implementations."""

import random
import statistics
from collections import defaultdict, deque
from dataclasses import astuple
from datetime import timedelta
from fractions import Fraction

import pytest

from tests.support import at, make_df, collect_by_key
from tickloom.features.live import with_clock
from tickloom.features.windows import tick_features
from tickloom.ingest.ticks import ARRIVAL_ORDER
from tickloom.operators import moments
from tickloom.operators.sliding import WindowDurations, with_sliding_stats
from tickloom.schemas import FEATURES, RAW_TICKS_SCHEMA

STATS = ("short_mean", "medium_mean", "medium_count", "long_vwap", "long_std")

# Each case has input ticks as (second, price, volume) and the six expected features of the last tick.
WORKED_CASES = {
    "one tick": ([(0, 100.0, 500)], (100, 0, 100, 0, 1, 100)),
    "volume weighting": (
        [(0, 100.0, 1000), (1, 200.0, 2000)],
        (150, 0.333333, 166.6667, 50, 2, 200),
    ),
    "no volume": ([(0, 100.0, 0)], (100, 0, 0, 0, 1, 100)),
    "no price": ([(0, 0.0, 5), (1, 0.0, 5)], (0, 0, 0, 0, 2, 0)),
    "on the edge": ([(-300, 50.0, 1), (0, 100.0, 1)], (75, 0, 75, 25, 2, 100)),
    "just outside": ([(-600.000001, 50.0, 1), (0, 100.0, 1)], (100, 0, 100, 0, 1, 100)),
    "a spike that has left": (
        [(-700, 1e9, 2**31 - 1), (-1, 395201.71, 1), (0, 395201.71, 1)],
        (395201.71, 0, 395201.71, 0, 2, 395201.71),
    ),
}


def test_tick_features_match_hand_computed_values(spark):
    ticks, last_ids = [], {}
    for case, (trades, _) in WORKED_CASES.items():
        for second, price, volume in trades:
            last_ids[case] = len(ticks)
            ticks.append(
                (
                    len(ticks),
                    None,
                    case,
                    price,
                    volume,
                    None,
                    None,
                    at(second),
                    at(second),
                )
            )
    rows = collect_by_key(
        tick_features(make_df(spark, ticks, RAW_TICKS_SCHEMA)), "tick_id"
    )
    actual = {
        case: tuple(rows[tick_id][name] for name in FEATURES)
        for case, tick_id in last_ids.items()
    }
    assert actual == {case: features for case, (_, features) in WORKED_CASES.items()}


def random_ticks() -> list[dict]:
    """Generate ticks where about a third share one timestamp and a tenth arrive up to 15 minutes late."""
    rng = random.Random(11)
    ticks = []
    for tick_id in rng.sample(range(10**6), 600):
        second = (
            690
            if rng.random() < 0.33
            else rng.randrange(-20, 150) * 10 + rng.choice([0, 0, 0.5])
        )
        tick = {
            "tick_id": tick_id,
            "symbol": rng.choice("AAAAB"),
            "price": rng.choice(
                [0.0, 395201.71, *[round(rng.uniform(99, 101), 4) for _ in range(30)]]
            ),
            "volume": rng.choice([0, 1, 7, 2**31 - 1]),
            "event_ts": at(second),
            "ingest_ts": at(second + (rng.randrange(900) if rng.random() < 0.1 else 0)),
        }
        ticks.append(tick)
    return ticks


def reference_stats(
    short_window: list[dict], medium_window: list[dict], long_window: list[dict]
) -> tuple:
    total_volume = sum(tick["volume"] for tick in long_window)
    notional = sum(Fraction(tick["price"]) * tick["volume"] for tick in long_window)
    means = [
        statistics.fmean(tick["price"] for tick in window)
        for window in (short_window, medium_window)
    ]
    stddev = statistics.pstdev(tick["price"] for tick in long_window)
    return (
        *means,
        len(medium_window),
        float(notional / total_volume) if total_volume else 0.0,
        stddev,
    )


def assert_stats(result_df, expected: dict[int, tuple]) -> None:
    actual = collect_by_key(result_df, "tick_id")
    assert actual.keys() == expected.keys()
    for tick_id, row in actual.items():
        assert tuple(row[name] for name in STATS) == pytest.approx(
            expected[tick_id], rel=1e-11, abs=1e-11
        )


@pytest.mark.parametrize("seconds", [(60, 300, 600), (100, 150, 250)], ids=str)
def test_event_time_windows_match_brute_force(spark, whole_and_split, seconds):
    durations = WindowDurations(*(timedelta(seconds=length) for length in seconds))
    ticks = random_ticks()

    def get_window_ticks(tick: dict, duration: timedelta) -> list[dict]:
        start = tick["event_ts"] - duration
        end = tick["event_ts"]
        return [
            other
            for other in ticks
            if other["symbol"] == tick["symbol"] and start <= other["event_ts"] <= end
        ]

    ticks_df = make_df(spark, ticks, RAW_TICKS_SCHEMA).withColumns(
        moments.single_tick_moments()
    )
    assert_stats(
        with_sliding_stats(ticks_df, ["event_ts", "tick_id"], durations),
        {
            tick["tick_id"]: reference_stats(
                *(get_window_ticks(tick, duration) for duration in astuple(durations))
            )
            for tick in ticks
        },
    )


def test_live_windows_match_fifo_queue_reference(spark, whole_and_split):
    ticks = random_ticks()
    durations = astuple(WindowDurations())
    queues, expected = defaultdict(deque), {}
    for tick in sorted(ticks, key=lambda tick: (tick["ingest_ts"], tick["tick_id"])):
        windows = [queues[tick["symbol"], duration] for duration in durations]
        for window, duration in zip(windows, durations):
            window.append(tick)
            while tick["event_ts"] - window[0]["event_ts"] > duration:
                window.popleft()
        expected[tick["tick_id"]] = reference_stats(*windows)

    ticks_df = with_clock(make_df(spark, ticks, RAW_TICKS_SCHEMA)).withColumns(
        moments.single_tick_moments()
    )
    order_by = ["clock", *ARRIVAL_ORDER]
    assert_stats(with_sliding_stats(ticks_df, order_by, later_ties=False), expected)


def test_window_durations_must_be_ascending():
    with pytest.raises(ValueError, match="short to long"):
        WindowDurations(short=timedelta(hours=1))
