"""End-to-end pipeline tests, in a single run and in multiple runs over the same tables."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.support import at
from tickloom.jobs.training import nightly_run_times
from tickloom.model.boosting import BoostingParams

STREAM_TIME_COLUMNS = {
    "trade_messages": "received_at",
    "feature_history": "computed_at",
    "api_requests": "requested_at",
}


def test_nightly_run_times_exclude_both_bounds():
    assert nightly_run_times(at(hours=2), at(hours=50)) == [at(hours=26)]
    assert nightly_run_times(at(-1, hours=2), at(1, hours=26)) == [
        at(hours=2),
        at(hours=26),
    ]
    assert nightly_run_times(at(hours=3), at(hours=3)) == []
