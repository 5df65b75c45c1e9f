"""Tests that streaming results are consistent across incremental input, restarts and failed writes."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import at, make_df, collect_by_key, run_sql, write_table
from tickloom.schemas import PREDICTION_LOG_SCHEMA, TOPIC_RECORDS_SCHEMA
from tickloom.sources.inputs import read_table, get_table_path
from tickloom.streaming.features import LiveFeatures
from tickloom.streaming.monitoring import LatencyAlerts
from tickloom.streaming.runtime import Watermark


class IncrementalFileSource:
    """Writes a table to a source directory in chunks, optionally sorted by `sort_cols`."""

    def __init__(
        self, table_path: str, source_dir: Path, sort_cols: tuple[str, ...]
    ) -> None:
        rows = pq.read_table(table_path)
        self.rows = (
            rows.sort_by([(name, "ascending") for name in sort_cols])
            if sort_cols
            else rows
        )
        self.path = str(source_dir)
        self.delivered = 0
        source_dir.mkdir()

    def deliver_up_to(self, fraction: float) -> None:
        end = round(fraction * self.rows.num_rows)
        pq.write_table(
            self.rows[self.delivered : end],
            Path(self.path) / f"{self.delivered}-{end}.parquet",
        )
        self.delivered = end


class StreamTestHarness:
    """Runs streaming jobs on the edge-case tables and computes expected results with SQL."""

    def __init__(self, spark, data_dir: str, work_dir: Path) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.output = str(work_dir / "output")

    def table(self, name: str) -> str:
        return get_table_path(self.data_dir, name)

    def feed(self, name: str, *sort_cols: str) -> IncrementalFileSource:
        return IncrementalFileSource(self.table(name), self.folder / name, sort_cols)

    def sql(self, statement: str) -> list[dict]:
        return run_sql(statement, self.data_dir).to_pylist()

    def run_in_pieces(self, job_factory, source: IncrementalFileSource, **kwargs):
        """Process three chunks, each with a new job instance. The second run fails after writing and is retried."""
        for fraction in (0.45, 0.6, 1):
            source.deliver_up_to(fraction)
            if fraction == 0.6:
                fail_before_commit(
                    job_factory(self.spark, source.path, self.output, **kwargs)
                )
            job = job_factory(self.spark, source.path, self.output, **kwargs).drain()
        return job


def fail_before_commit(job) -> None:
    original_process = job.process

    def write_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("made-up failure")

    job.process = write_and_fail
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.drain()


def test_out_of_order_tick_is_archived_and_reported_but_excluded_from_windows(
    spark, tmp_path
):
    source = tmp_path / "topic"
    source.mkdir()
    for batch_id, batch in enumerate(
        [[("A", 1, 10), ("A", 5, 20)], [("A", 4, 999), ("B", 2, 7)], [("A", 63, 30)]]
    ):
        ticks = {
            second: json.dumps({"symbol": symbol, "price": price})
            for symbol, second, price in batch
        }
        payloads = [(second, at(second), None, tick) for second, tick in ticks.items()]
        write_table(source, str(batch_id), payloads, TOPIC_RECORDS_SCHEMA)
        job = LiveFeatures(spark, str(source), str(tmp_path / "output")).drain()
    rows = collect_by_key(job.offline.read(), "row_id")
    assert rows.keys() == {1, 2, 5, 63} and (
        rows[63]["avg_price_5m"],
        rows[63]["momentum_1m"],
    ) == (20, 0.2)
    assert (
        collect_by_key(job.gate.out_of_order.read(), "tick_id").keys() == {4}
        and job.ticks.read().count() == 5
    )
    assert job.gate.counters.totals() == {"used": 4, "late": 0, "out_of_order": 1}


def test_later_rows_clear_latency_alert(spark, tmp_path):
    source = tmp_path / "log"
    source.mkdir()
    alert_counts = []
    for name, latencies in (("slow", [100.0]), ("fast", [5.0] * 99)):
        write_table(
            source,
            name,
            [{"latency_ms": latency, "logged_at": at()} for latency in latencies],
            PREDICTION_LOG_SCHEMA,
        )
        alert_counts.append(
            LatencyAlerts(spark, str(source), str(tmp_path / "output"))
            .drain()
            .alerts.read()
            .count()
        )
    assert alert_counts == [1, 0]


def test_watermark_logs_out_of_order_rows(spark, tmp_path, caplog):
    watermark = Watermark(spark, str(tmp_path))
    for batch_id, seconds in enumerate([(5, 1), (5, 4, 3, 9)]):
        batch_df = make_df(
            spark, [(at(second),) for second in seconds], "time timestamp"
        )
        watermark_bounds = watermark.advance(batch_df, "time", batch_id)
    assert watermark_bounds == (at(5), at(9))
    assert caplog.messages == [
        "batch 1 has 2 rows out of time order, which may skew results"
    ]
