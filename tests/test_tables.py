"""Tests for output tables and topics: retries, partition overwrites and failure recovery."""

import os

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.support import at, make_df, collect_records, write_table
from tickloom.operators.timespan import get_time_bounds
from tickloom.schemas import TOPIC_RECORDS_SCHEMA
from tickloom.session import run_concurrently
from tickloom.sources import files
from tickloom.sources.daily import DatePartitionedTable
from tickloom.sources.tables import Table
from tickloom.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)

SCHEMA = "id bigint, time timestamp, note string"
MONDAY = at(0.000001, hours=23)
TUESDAY = at(hours=24)


def read_notes(table) -> list[tuple]:
    return sorted((row["id"], row["note"]) for row in collect_records(table.read()))


def test_unwritten_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, dated_by="time")
    assert not table.is_written()
    assert table.read().columns == ["id", "time", "note"]
    assert read_notes(table) == []


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, file_format):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, "time", file_format)
    table.upsert(
        make_df(
            spark, [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, TUESDAY, None)], SCHEMA
        ),
        ["id"],
    )
    monday_files = os.listdir(tmp_path / "table" / "day=2025-03-03")
    for _ in range(2):
        table.upsert(
            make_df(spark, [(2, TUESDAY, "new"), (4, TUESDAY, "d")], SCHEMA), ["id"]
        )
    assert read_notes(table) == [(1, "a"), (2, "new"), (3, None), (4, "d")]
    assert {row["time"] for row in collect_records(table.read())} == {MONDAY, TUESDAY}
    assert os.listdir(tmp_path / "table" / "day=2025-03-03") == monday_files


def make_populated_table(spark, path, *batches: list[tuple]) -> DatePartitionedTable:
    table = DatePartitionedTable(spark, str(path / "table"), SCHEMA, dated_by="time")
    for batch_id, batch in enumerate(batches):
        batch_df = make_df(spark, batch, SCHEMA)
        table.append(batch_df, batch_id, get_time_bounds(batch_df, "time"))
    return table


def test_replace_days_preserves_other_partitions_unless_before_cutoff(spark, tmp_path):
    table = make_populated_table(spark, tmp_path, [(1, MONDAY, "a"), (2, TUESDAY, "b")])
    table.replace_days(make_df(spark, [(3, TUESDAY, "c")], SCHEMA))
    assert read_notes(table) == [(1, "a"), (3, "c")]
    table.replace_days(
        make_df(spark, [(4, at(hours=48), "d")], SCHEMA), all_before=TUESDAY.date()
    )
    assert read_notes(table) == [(3, "c"), (4, "d")]
    assert spark.read.parquet(table.path).count() == 2


def test_compaction_failure_after_clearing_partition_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    table = make_populated_table(
        spark, tmp_path, [(1, MONDAY, "a")], [(2, MONDAY, "b"), (3, TUESDAY, "c")]
    )

    def clear_and_fail(partition_dir):
        make_df(spark, [], SCHEMA).write.parquet(
            f"{table.path}/{partition_dir}", mode="overwrite"
        )
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_rebuild", clear_and_fail)
        table.compact()
    late_df = make_df(spark, [(1, MONDAY, "again"), (4, MONDAY, "d")], SCHEMA)
    table.append_new(late_df, col("id"), (MONDAY, MONDAY), 2)
    table.compact()
    assert read_notes(table) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert len(table.read().inputFiles()) == 2


def test_far_future_row_does_not_break_batch_pruning(spark, tmp_path):
    batches = [[(row_id, at(10 * row_id), "")] for row_id in range(5)]
    batches[1].append((9, at(hours=24 * 9000), "far ahead"))
    result_df = make_populated_table(spark, tmp_path, *batches).during((at(35), at(45)))
    assert [row["id"] for row in collect_records(result_df)] == [4]
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "batch=1",
        "batch=4",
    }


def test_upsert_failure_after_clearing_table_causes_no_data_loss(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    table.replace(make_df(spark, [(1, MONDAY, "a")], SCHEMA))

    def clear_and_fail(_df):
        make_df(spark, [], SCHEMA).write.parquet(table.path, mode="overwrite")
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_write_days", clear_and_fail)
        table.upsert(make_df(spark, [(2, MONDAY, "b")], SCHEMA), ["id"])
    assert read_notes(table) == [(1, "a"), (2, "b")]
    table.upsert(make_df(spark, [(3, MONDAY, "c")], SCHEMA), ["id"])
    assert read_notes(table) == [(1, "a"), (2, "b"), (3, "c")]


def test_append_new_deduplicates_across_batches_and_is_idempotent_on_replay(
    spark, tmp_path
):
    table = DatePartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, dated_by="time"
    )
    batches = {
        0: [(1, MONDAY, "a")],
        1: [],
        2: [(0, at(), "late")],
        3: [(1, MONDAY, "again"), (2, TUESDAY, "b")],
    }
    for batch_id in (0, 1, 2, 3, 3):
        batch_df = make_df(spark, batches[batch_id], SCHEMA)
        table.append_new(
            batch_df, col("id"), get_time_bounds(batch_df, "time"), batch_id
        )
    assert read_notes(table) == [(0, "late"), (1, "a"), (2, "b")]


def test_upsert_preserves_externally_written_rows(spark, tmp_path):
    table = Table(
        spark, write_table(tmp_path, "table", [(1, MONDAY, "a")], SCHEMA), SCHEMA
    )
    table.upsert(make_df(spark, [(2, MONDAY, "b")], SCHEMA), ["id"])
    assert read_notes(table) == [(1, "a"), (2, "b")]


def test_pending_rows_are_replaced(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, dated_by="time"
    )
    table.replace_undated(make_df(spark, [(1, MONDAY, "a")], SCHEMA))
    assert read_notes(table) == [(1, "a")]
    table.replace_undated(make_df(spark, [], SCHEMA))
    assert read_notes(table) == []


def test_scratch_dirs_are_created_under_session_checkpoint_dir(spark):
    first, second = (files.create_scratch_dir(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(files.get_shared_dir(spark))


def test_scratch_scope_removes_only_its_own_dirs(spark):
    unscoped_dir = files.create_scratch_dir(spark, "test")
    with files.scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: files.create_scratch_dir(spark, "test")
        )
        assert files.exists(spark, scoped_dir)
    assert files.exists(spark, unscoped_dir) and not files.exists(spark, scoped_dir)


def test_open_topic_selects_backend_by_uri(spark):
    assert open_topic(spark, "kafka://a:9092,b:9092/ticks") == KafkaTopic(
        spark, "a:9092,b:9092", "ticks"
    )
    assert open_topic(spark, "hdfs:///topics/ticks") == FileTopic(
        spark, "hdfs:///topics/ticks"
    )


def test_kafka_record_ids_follow_offset_order_within_partition(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = [
        (b"A", b"{}", 0, 7, MONDAY),
        (None, "ö".encode(), 0, 8, MONDAY),
        (b"B", None, 1, 7, MONDAY),
    ]
    null_headers = lit(None).cast("array<struct<key string, value binary>>")
    first, second, third = collect_records(
        from_kafka(make_df(spark, messages, schema).withColumn("headers", null_headers))
    )
    assert first == {
        "record_id": 7,
        "ingest_ts": MONDAY,
        "msg_key": "A",
        "payload": "{}",
    }
    assert (second["record_id"], second["payload"]) == (8, "ö")
    assert third["record_id"] not in (7, 8)


def test_duplicate_kafka_sends_deserialize_to_identical_records(spark):
    sent_df = make_df(spark, [(5, MONDAY, "A", "{}")], TOPIC_RECORDS_SCHEMA)
    broker_metadata = {
        "partition": lit(1),
        "offset": explode(lit([7, 8])),
        "timestamp": lit(TUESDAY),
    }
    assert collect_records(
        from_kafka(to_kafka(sent_df).withColumns(broker_metadata))
    ) == 2 * collect_records(sent_df)
