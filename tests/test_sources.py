import re
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from shoptrail.sources.files import list_partitions
from shoptrail.sources.incremental import AppendTable, SharedTable, UpsertTable
from shoptrail.sources.keyvalue import TableStore
from shoptrail.sources.redis_store import RedisStore
from shoptrail.sources.results import ParquetResultStore, JdbcResultStore
from shoptrail.sources.schemas import (
    ACTIONS,
    BLOCKED_USERS,
    COLUMNS,
    COUNTERS,
    SchemaMismatch,
    enforce_schema,
)
from shoptrail.sources.topics import KafkaTopic, messages_from_records
from tests.compare import collect_sorted_rows
from tests.fake_redis import FakeRedis
from tests.tables import make_derby_jdbc_options, frame

COUNTS_SCHEMA = "key string, n bigint"
INCREMENTS_SCHEMA = "hash_name string, hash_field string, added bigint"


def get_input_dirs(df) -> set[str]:
    return {re.sub("-[0-9a-f]+", "", path.split("/")[-2]) for path in df.inputFiles()}


def test_enforce_schema_reports_all_missing_or_mistyped_columns(spark):
    raw_df = frame(spark, [], ACTIONS).drop("page_id").withColumn("city_id", F.lit("1"))
    with pytest.raises(
        SchemaMismatch, match="page_id .* missing; city_id .* is string"
    ):
        enforce_schema(raw_df, ACTIONS)


def test_enforce_schema_accepts_legacy_names_and_extra_columns(spark):
    raw_df = frame(spark, [], ACTIONS).withColumnRenamed("action_date", "date")
    assert enforce_schema(
        raw_df.withColumn("extra", F.lit(1)), ACTIONS
    ).columns == list(COLUMNS[ACTIONS])


def test_list_partitions_handles_special_characters_in_path(spark, tmp_path):
    table_dir = tmp_path / "a=1, b=2"
    assert list_partitions(spark, str(table_dir)) == []
    for name in ("batch=1", "snapshot-0f=12", "_temporary", "batch=3-ab"):
        (table_dir / name).mkdir(parents=True)
    partitions = list_partitions(spark, str(table_dir))
    assert sorted(partitions) == ["batch=1", "batch=3-ab", "snapshot-0f=12"]


def test_append_table_overwrites_replayed_batch_and_ignores_uncommitted_batch(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, row in [(0, ("a", 1)), (1, ("a", 2)), (1, ("a", 3))]:
        table.write(frame(spark, [row], COUNTS_SCHEMA), batch_id)
    uncommitted_writer = frame(spark, [("a", 4)], COUNTS_SCHEMA).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/batch=2")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 3)]


def test_append_table_compacts_incrementally(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.recent_batches = 1
    for batch_id in range(6):
        table.write(frame(spark, [("a", batch_id)], COUNTS_SCHEMA), batch_id)
        table.compact()
    assert collect_sorted_rows(table.read()) == [
        ("a", batch_id) for batch_id in range(6)
    ]
    assert get_input_dirs(table.read()) == {
        "snapshot=1",
        "snapshot=3",
        "batch=4",
        "batch=5",
    }


def test_small_batches_delete_from_large_batch_without_rewriting_it(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.recent_batches, table.span_width, table.small_bytes = 2, 3, 50_000
    table.upsert(spark.range(50_000).selectExpr("string(id) AS key", "id AS n"), 0)
    for batch_id in range(1, 8):
        table.upsert(
            frame(
                spark,
                [(str(batch_id), None, True)],
                f"{COUNTS_SCHEMA}, deleted boolean",
            ),
            batch_id,
        )
    assert table.read().count() == 50_000 - 7
    assert get_input_dirs(table.read()) == {
        "batch=0",
        "snapshot=4",
        "batch=5",
        "batch=6",
        "batch=7",
    }


def test_upsert_table_handles_replays_deletes_and_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.recent_batches, table.span_width = 2, 3
    table.upsert(frame(spark, [("kept", 7), ("gone", 1)], COUNTS_SCHEMA), 0)
    table.upsert(
        frame(spark, [("gone", None, True)], f"{COUNTS_SCHEMA}, deleted boolean"), 1
    )
    for batch_id in (2, 3, 3, 4, 5, 5):
        table.add(frame(spark, [("sum", 10)], COUNTS_SCHEMA), batch_id)
    assert collect_sorted_rows(table.read()) == [("kept", 7), ("sum", 40)]
    previous_df = table.read(before=5, among=frame(spark, [("sum",)], "key string"))
    assert collect_sorted_rows(previous_df) == [("sum", 30)]
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert len(input_dirs) <= 3 and any(
        name.startswith("snapshot") for name in input_dirs
    )


def test_upsert_table_compacts_on_demand_when_auto_compact_is_disabled(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], auto_compact=False
    )
    table.recent_batches = 1
    for batch_id in range(4):
        table.upsert(
            frame(
                spark, [("latest", batch_id), (f"only in {batch_id}", 0)], COUNTS_SCHEMA
            ),
            batch_id,
        )
    rows_before = collect_sorted_rows(table.read())
    assert not list(tmp_path.glob("*/snapshot*"))
    table.compact()
    assert get_input_dirs(table.read()) == {"snapshot=2", "batch=3"}
    assert (
        collect_sorted_rows(table.read()) == rows_before
        and ("latest", 3) in rows_before
    )


def test_shared_table_raises_when_concurrent_snapshot_may_miss_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SharedTable, "recent_batches", 1)
    slow_writer, fast_writer = (
        SharedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"]) for _ in range(2)
    )
    original_upsert = slow_writer.upsert

    def upsert_after_concurrent_writes(df, batch_id):
        for count in range(3):
            fast_writer.change(frame(spark, [("fast", count)], COUNTS_SCHEMA))
        original_upsert(df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="overtook"):
        patch.setattr(slow_writer, "upsert", upsert_after_concurrent_writes)
        slow_writer.change(frame(spark, [("slow", 1)], COUNTS_SCHEMA))
    slow_writer.change(frame(spark, [("slow", 1)], COUNTS_SCHEMA))
    assert collect_sorted_rows(fast_writer.read()) == [("fast", 2), ("slow", 1)]


@pytest.fixture(params=["tables", "redis"])
def store(request, spark, tmp_path):
    if request.param == "redis":
        return RedisStore(spark, partial(FakeRedis, str(tmp_path)))
    return TableStore(spark, str(tmp_path))


def test_store_upserts_deletes_and_looks_up_hash_fields(spark, store):
    assert collect_sorted_rows(store.entries("h")) == []
    entries = [("h", "a", "1"), ("h", "b", "2"), ("h", "华", ""), ("g", "a", "9")]
    store.put(frame(spark, entries, COUNTERS))
    store.put(frame(spark, [("h", "a", "5"), ("h", "b", None)], COUNTERS))
    assert collect_sorted_rows(store.entries("h")) == [("a", "5"), ("华", "")]
    lookup_keys_df = frame(spark, [("a",), ("a",), ("b",)], "hash_field string")
    assert collect_sorted_rows(store.entries("h", among=lookup_keys_df)) == [("a", "5")]


def test_store_increments_are_idempotent_per_writer_and_batch(
    spark, store, monkeypatch
):
    monkeypatch.setattr(SharedTable, "recent_batches", 2)

    def increment_counters(writer: str, batch_id: int) -> None:
        rows = [("h", field, 1) for field in ("old", "junk", "new", "new", "reset")]
        store.add(frame(spark, rows, INCREMENTS_SCHEMA), writer, batch_id)

    entries = [("h", "old", "007"), ("h", "junk", "-1"), ("h", "idle", "x")]
    store.put(frame(spark, entries, COUNTERS))
    for writer, batch_id in [("a", 0), ("b", 0), ("a", 0), ("a", 1)]:
        increment_counters(writer, batch_id)
    store.put(frame(spark, [("h", "reset", None)], COUNTERS))
    for writer, batch_id in [("a", 1), ("b", 1)]:
        increment_counters(writer, batch_id)
    expected = {"idle": "x", "junk": "4", "new": "8", "old": "11", "reset": "1"}
    assert dict(collect_sorted_rows(store.entries("h"))) == expected


def test_store_adds_removes_and_looks_up_set_members(spark, store):
    def make_users_df(*user_ids):
        return frame(spark, [(user_id,) for user_id in user_ids], BLOCKED_USERS)

    store.add_members("s", make_users_df("7", "07", "7", "8"))
    store.add_members("other", make_users_df("9"))
    store.remove_members("s", make_users_df("8", "never added"))
    assert collect_sorted_rows(store.members("s")) == [("07",), ("7",)]
    assert collect_sorted_rows(
        store.members("s", among=make_users_df("7", "7", "8", "9"))
    ) == [("7",)]


@pytest.mark.parametrize("kind", ["folder", "jdbc"])
def test_result_store_preserves_earlier_runs_and_ignores_duplicate_task_ids(
    spark, tmp_path, kind
):
    result_store = {
        "folder": ParquetResultStore(spark, str(tmp_path)),
        "jdbc": JdbcResultStore(spark, make_derby_jdbc_options()),
    }[kind]
    for task_id, count in (("first", 1), ("second", 2), ("first", 3)):
        result_store.append(
            "report", task_id, frame(spark, [("a", count), ("b", 0)], COUNTS_SCHEMA)
        )
    assert collect_sorted_rows(result_store.read("report", "first")) == [
        ("first", "a", 1),
        ("first", "b", 0),
    ]
    assert collect_sorted_rows(result_store.read("report", "second")) == [
        ("second", "a", 2),
        ("second", "b", 0),
    ]


def test_jdbc_result_store_appends_to_existing_table_by_column_position(spark):
    options = make_derby_jdbc_options()
    existing_df = frame(
        spark, [("old", "1", 1)], "taskId string, category string, clicks bigint"
    )
    column_types = "taskId VARCHAR(40), category VARCHAR(20)"
    existing_df.write.save(
        format="jdbc", **options, dbtable="top", createTableColumnTypes=column_types
    )
    result_store = JdbcResultStore(spark, options)
    result_store.append(
        "top", "new", frame(spark, [(7, 3)], "category_id bigint, click_count bigint")
    )
    assert collect_sorted_rows(result_store.read("top", "new")) == [("new", "7", 3)]


def test_kafka_subscription_starts_at_latest_offset_without_shared_consumer_group(
    spark,
):
    topic = KafkaTopic(
        spark, "broker:9092", "ads_log", {"maxOffsetsPerTrigger": "1000"}
    )
    assert topic.reader_options("latest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "1000",
        "subscribe": "ads_log",
        "startingOffsets": "latest",
    }


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    now = datetime(2024, 3, 28, tzinfo=UTC)
    records_df = frame(
        spark,
        [("1 华北 c u a".encode(), 0, 5, now), (None, 1, 5, now)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert collect_sorted_rows(messages_from_records(records_df)) == [
        (5, now, "1 华北 c u a"),
        (2**48 + 5, now, None),
    ]
