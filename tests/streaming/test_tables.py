import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rillworks.functions.times import HOUR, MINUTE
from rillworks.locations import Location
from rillworks.streaming.hourly_table import HourlyTable
from rillworks.streaming.past_events import EventHistory
from rillworks.streaming.tables import SEED_BATCH, LogTable, MergeTable, SnapshotTable
from tests.support.feeding import get_executed_plan, collect_sorted_rows

COUNTS_SCHEMA = "word string, cnt bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


@pytest.fixture
def counts(spark):
    def make_count_df(word, count):
        return spark.range(1).select(
            F.lit(word).alias("word"), F.lit(count).alias("cnt")
        )

    return make_count_df


def make_sum_table(location, batches_per_merge=3):
    table = MergeTable(
        location, COUNTS_SCHEMA, lambda df: df.groupBy("word").sum().toDF("word", "cnt")
    )
    table.batches_per_merge = batches_per_merge
    return table


def test_empty_table_has_schema_and_no_rows(folder):
    df = LogTable(folder, COUNTS_SCHEMA).read()
    assert df.dtypes == [("word", "string"), ("cnt", "bigint")] and df.isEmpty()


def test_batch_writes_are_idempotent(folder, counts):
    assert LogTable(folder, COUNTS_SCHEMA).write(counts("a", 1), 0)
    assert not LogTable(folder, COUNTS_SCHEMA).write(counts("a", 2), 0)
    assert collect_sorted_rows(LogTable(folder, COUNTS_SCHEMA).read()) == [("a", 1)]


def test_partially_written_batch_is_not_visible_to_readers(spark, folder, counts):
    table = LogTable(folder, COUNTS_SCHEMA)
    table.write(counts("a", 1), 0)
    with pytest.raises(PySparkException):
        table.write(
            counts("b", 1).union(counts("c", F.raise_error("planned failure"))), 1
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        spark.read.parquet(folder.path), "word", "cnt"
    )

    table.write(counts("b", 2), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]


def test_log_table_compacts_small_batches_from_current_run(spark, folder, counts):
    LogTable(folder, COUNTS_SCHEMA).write(counts("a", 0), 0)
    table = LogTable(folder, COUNTS_SCHEMA)
    table.batches_per_merge = 3
    for batch_id in range(1, 7):
        table.write(counts("a", batch_id), batch_id)

    expected = [("a", i) for i in range(7)]
    assert sorted(folder.names()) == ["batch=0", "batch=1..5", "batch=6"]
    assert (
        not table.write(counts("b", 1), 3)
        and collect_sorted_rows(table.read()) == expected
    )
    assert (
        collect_sorted_rows(spark.read.parquet(folder.path), "word", "cnt") == expected
    )


def test_hourly_table_recovers_from_crash_during_compaction(spark, folder, monkeypatch):
    def make_event_df(minute):
        return spark.range(1).select(
            F.timestamp_seconds(F.lit(60 * minute)).alias("ts")
        )

    def simulate_crash(*_):
        raise OSError("planned failure")

    def open_table():
        return HourlyTable(folder, "ts timestamp_ltz", "ts")

    table = open_table()
    table.write(make_event_df(1), 0)
    table.write(make_event_df(2), 1)
    for method_name in ("_draft", "_discard_own_except"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(LogTable, method_name, simulate_crash)
            open_table().write(make_event_df(61), 2)
        assert open_table().read().count() == 3
    for batch_id, minute in ((2, 61), (1, 2), (3, 3)):
        open_table().write(make_event_df(minute), batch_id)
    rows_per_file_df = open_table().read_with_origins().groupBy("file").count()
    assert collect_sorted_rows(rows_per_file_df, "count") == [(1,), (3,)]


def test_snapshot_table_expires_only_versions_from_current_run(folder, counts):
    SnapshotTable(folder, COUNTS_SCHEMA).write(counts("a", 0), 0)
    table = SnapshotTable(folder, COUNTS_SCHEMA)
    table.versions_kept = 2
    for batch_id in (1, 2, 9, 10):
        table.write(counts("a", batch_id), batch_id)
    assert table.batch_ids() == [0, 9, 10]
    assert collect_sorted_rows(table.read()) == [("a", 10)] and collect_sorted_rows(
        table.read(before=10)
    ) == [("a", 9)]


def test_compaction_preserves_current_and_previous_table_versions(folder, counts):
    table = make_sum_table(folder)
    for num_batches, batch_id in enumerate([SEED_BATCH, 0, 1, 4, 5, 6, 7, 9, 10], 1):
        table.write(counts("a", 1), batch_id)
        assert collect_sorted_rows(table.read()) == [("a", num_batches)]
        assert (
            sum(row.cnt for row in table.read(before=batch_id).collect())
            == num_batches - 1
        )

    assert "batch=-1" not in folder.names() and "batches=-1..10" in folder.names()
    assert not make_sum_table(folder).write(counts("a", 1), SEED_BATCH)


def test_small_batches_do_not_trigger_full_table_rewrite(spark, folder, counts):
    table = make_sum_table(folder, batches_per_merge=2)
    table.write(spark.range(20_000).selectExpr("string(id) AS word", "id AS cnt"), 0)
    for batch_id in range(1, 6):
        table.write(counts("7", 1), batch_id)
    assert {"batches=0..1", "batches=2..5"} <= set(folder.names())
    assert collect_sorted_rows(table.read_matching(counts("7", 0).select("word"))) == [
        ("7", 12)
    ]


def test_event_history_prunes_hours_outside_batch_time_range(spark, folder):
    def make_events_df(start_minute, stop_minute, step=1):
        minutes_df = spark.range(start_minute, stop_minute, step)
        return minutes_df.withColumn("ts", F.timestamp_seconds(F.col("id") * 60))

    history = EventHistory(folder, make_events_df(0, 0), "ts")
    history.add(make_events_df(0, 300, 30), 0)
    history.add(make_events_df(61, 62), 1)

    nearby_df = history.around(make_events_df(119, 120), "ts", MINUTE, before=1)
    assert collect_sorted_rows(nearby_df, "id") == [(60,), (90,), (120,), (150,)]
    assert "GreaterThanOrEqual(_hour,1), LessThanOrEqual(_hour,2)" in get_executed_plan(
        nearby_df
    )
    assert (
        history.around(make_events_df(0, 1), "ts", 2_000 * HOUR, before=2).count() == 11
    )
